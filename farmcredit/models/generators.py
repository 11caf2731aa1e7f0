"""Text generators that turn a prompt into advice. Runs on executors.

Jobs take a *factory*: a picklable zero-argument callable that creates a generator in each
task. A generator is called with a ``TextRequest`` and returns text or raises.
"""

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa

TEMPERATURE = 0.7
MAX_TOKENS = 400
ACCESS_KEY_ENV_VAR = "FARMCREDIT_GENERATOR_KEY"
_RETRYABLE_STATUSES = (429, 500, 502, 503, 504)


class TextRequest(NamedTuple):
    """A prompt with its application or farmer id and sampling settings."""

    key: int
    prompt: str
    temperature: float = TEMPERATURE
    max_tokens: int = MAX_TOKENS


Generator = Callable[[TextRequest], str]
GeneratorFactory = Callable[[], Generator]


class MissingAccessKeyError(LookupError):
    """Raised when the endpoint's access key is not set in the executor environment."""


class EndpointDownError(ConnectionError):
    """Raised instead of sending a request while the circuit breaker is open after consecutive failures."""


def post_json(call: urllib.request.Request, timeout_seconds: float) -> dict:
    """Send an HTTP request and return the parsed JSON response."""
    with urllib.request.urlopen(call, timeout=timeout_seconds) as response:
        return json.load(response)


@dataclass(frozen=True)
class ChatEndpoint:
    """A generator factory for a hosted language model with a chat-completions API.

    The access key is read from the executor environment, so it never appears in a query plan or log.
    Timeouts, connection errors and retryable HTTP statuses are retried with exponential backoff. Once
    ``patience`` consecutive requests exhaust their attempts, a per-task circuit breaker opens for
    ``rest_seconds``, so an unresponsive endpoint doesn't cause timeouts on every row.
    """

    url: str
    model: str
    transport: Callable[[urllib.request.Request, float], dict] = post_json
    attempts: int = 3
    backoff_seconds: float = 1.0
    timeout_seconds: float = 30.0
    patience: int = 5
    rest_seconds: float = 60.0

    def __call__(self) -> Generator:
        if ACCESS_KEY_ENV_VAR not in os.environ:
            raise MissingAccessKeyError(ACCESS_KEY_ENV_VAR)
        headers = {
            "Authorization": f"Bearer {os.environ[ACCESS_KEY_ENV_VAR]}",
            "Content-Type": "application/json",
        }
        failure_times = []

        def generate(request: TextRequest) -> str:
            if (
                len(failure_times) >= self.patience
                and time.monotonic() < max(failure_times, default=0) + self.rest_seconds
            ):
                raise EndpointDownError
            body = {
                "model": self.model,
                "messages": [{"role": "user", "content": request.prompt}],
                "temperature": request.temperature,
                "max_tokens": request.max_tokens,
            }
            try:
                response = self._post(
                    urllib.request.Request(self.url, json.dumps(body).encode(), headers)
                )
            except OSError as error:
                if _is_retryable(error):
                    failure_times.append(time.monotonic())
                raise
            failure_times.clear()
            return response["choices"][0]["message"]["content"]

        return generate

    def _post(self, call: urllib.request.Request, attempt: int = 1) -> dict:
        try:
            return self.transport(call, self.timeout_seconds)
        except OSError as error:
            if not _is_retryable(error) or attempt >= self.attempts:
                raise
        time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
        return self._post(call, attempt + 1)


def _is_retryable(error: OSError) -> bool:
    """Return whether an error may be transient: a network failure or a retryable HTTP status."""
    return (
        not isinstance(error, urllib.error.HTTPError)
        or error.code in _RETRYABLE_STATUSES
    )


def _classify_error(error: Exception) -> str:
    """Return the HTTP status or exception type. The message is omitted as it could leak the prompt or access key."""
    return (
        f"HTTP {error.code}"
        if isinstance(error, urllib.error.HTTPError)
        else type(error).__name__
    )


def _make_safe_generator(
    factory: GeneratorFactory,
) -> Callable[[TextRequest], tuple[str | None, str | None]]:
    """Create a generator that returns ``(reply, None)`` or ``(None, failure_reason)`` instead of raising."""
    try:
        generate = factory()
    except Exception as error:
        setup_failure = None, f"not set up: {_classify_error(error)}"
        return lambda request: setup_failure

    def safe_generate(request: TextRequest) -> tuple[str | None, str | None]:
        try:
            reply = generate(request) or ""
            return (
                (reply.encode().decode(), None)
                if reply.strip()
                else (None, "blank reply")
            )
        except Exception as error:
            return None, _classify_error(error)

    return safe_generate


def answer_prompts(
    batches: Iterator[pa.RecordBatch], factory: GeneratorFactory, threads: int
) -> Iterator[pa.RecordBatch]:
    """Replace the ``prompt`` column with ``reply`` and ``failure_reason``. The first column must be the key."""
    safe_generate = _make_safe_generator(factory)
    with ThreadPoolExecutor(threads) as pool:
        map_fn = pool.map if threads > 1 else map
        for batch in filter(len, batches):
            requests = map(
                TextRequest, batch.column(0).to_pylist(), batch["prompt"].to_pylist()
            )
            replies, reasons = (
                pa.array(column, pa.string())
                for column in zip(*map_fn(safe_generate, requests))
            )
            yield batch.drop_columns("prompt").append_column(
                "reply", replies
            ).append_column("failure_reason", reasons)
