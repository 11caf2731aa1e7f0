"""Generating advice with a text generator, falling back to rule-based text when there is no reply."""

import logging
import uuid
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farmcredit.models import generators
from farmcredit.sources.tables import Table
from farmcredit.sources.workspace import ship_library


@dataclass(frozen=True)
class Advisor:
    """A text generator and its execution settings.

    ``name`` is part of the cache key, so replies are never shared between generators. Each task
    runs ``threads`` concurrent requests. Replies are committed in ``instalments`` batches, so an
    interrupted job loses at most the batch in progress.
    """

    name: str
    factory: generators.GeneratorFactory
    threads: int = 1
    instalments: int = 1


def _read_cached_replies(reply_cache: Table) -> DataFrame:
    return reply_cache.read().filter("reply IS NOT NULL")


def _fetch_missing_replies(
    requests: DataFrame, key: str, advisor: Advisor, reply_cache: Table
) -> DataFrame:
    """Request the replies that aren't cached yet, append all results to the cache, and return the failures."""
    ship_library(requests.sparkSession)
    pending = requests.select(key, "fingerprint", "prompt")
    if reply_cache.exists():
        pending = pending.join(
            _read_cached_replies(reply_cache), [key, "fingerprint"], "left_anti"
        )
    fetch_replies = partial(
        generators.answer_prompts, factory=advisor.factory, threads=advisor.threads
    )
    schema = f"{key} bigint, fingerprint bigint, reply string, failure_reason string"
    results = []
    for batch_idx in range(advisor.instalments):
        batch = pending.filter(
            f"pmod(xxhash64({key}), {advisor.instalments}) = {batch_idx}"
        )
        results.append(
            reply_cache.append(
                batch.mapInArrow(fetch_replies, schema), uuid.uuid4().hex
            )
        )
    return reduce(DataFrame.union, results).filter("reply IS NULL")


def generate_advice(
    requests: DataFrame, key: str, advisor: Advisor | None, reply_cache: Table
) -> DataFrame:
    """Add ``reply``, ``failure_reason``, ``advice_source`` and ``advice`` to rows with ``prompt`` and ``fallback``.

    Replies cost money and are nondeterministic, so they are persisted to ``reply_cache`` before
    use. A later run resends only prompts that failed or have changed. Failure counts by reason
    are logged as a warning.
    """
    if advisor:
        requests = requests.withColumn(
            "fingerprint", F.xxhash64(F.lit(advisor.name), "prompt")
        )
        failures = _fetch_missing_replies(requests, key, advisor, reply_cache)
        if counts := dict(failures.groupBy("failure_reason").count().collect()):
            logging.getLogger(__name__).warning(
                "prompts that %s left unanswered: %s", advisor.name, counts
            )
        results = _read_cached_replies(reply_cache).union(failures)
        enriched = requests.join(results, [key, "fingerprint"], "left").drop(
            "fingerprint"
        )
    else:
        enriched = requests.withColumns(
            dict.fromkeys(["reply", "failure_reason"], F.lit(None).cast("string"))
        )
    source = F.expr("if(reply IS NULL, 'rules', 'generator')")
    return enriched.withColumns(
        {"advice_source": source, "advice": F.coalesce("reply", "fallback")}
    ).drop("fallback")
