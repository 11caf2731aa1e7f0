"""Helpers for extracting selected fields from a large JSON object. They run inside Spark tasks."""

import json
import re
from collections.abc import Sequence

_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]|[^"\[\]{}]++', re.DOTALL)
_MAX_INTEGER_CHARS = len(str(-(2**63)))


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_decode = json.JSONDecoder(
    parse_int=lambda digits: int(digits) if len(digits) <= _MAX_INTEGER_CHARS else None,
    parse_float=lambda digits: None,
    parse_constant=_reject_constant,
).decode


def _strip_nested_values(text: str) -> str:
    """Validate each nested value and replace it with ``[]``, so deep nesting cannot hit the recursion limit."""
    stack = [[]]
    for token in _TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 2:
            _decode("".join(stack.pop()))
            stack[-1].append("[]")
    if len(stack) > 2:
        raise ValueError("a bracket is never closed")
    return "".join(token for level in stack for token in level)


def extract_scalar_fields(text: str, field_names: Sequence[str]) -> str | None:
    """Return a JSON object containing only the named fields whose values are strings or short integers.

    Return None if the text is not a single valid JSON object.
    """
    try:
        parsed = _decode(_strip_nested_values(text))
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    return json.dumps(
        {
            name: parsed[name]
            for name in field_names
            if type(parsed.get(name)) in (str, int)
        }
    )
