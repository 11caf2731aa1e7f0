"""Credential detection and redaction. A trigram index selects the candidate rules for each text."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from farmcredit.llm.corpus import (
    repartition_if_small,
    prepare_workers,
    unpack_with_text,
    sanitized_text,
)
from farmcredit.llm.trigrams import (
    build_index,
    posting_key,
    search_index,
    build_trigram_query,
    get_query_trigrams,
)
from farmcredit.operators.joins import lookup_join
from farmcredit.sources.workspace import materialize_as_parquet

PLACEHOLDER = "[REDACTED]"

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_FINDINGS_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "redacted": pa.string()})


@dataclass(frozen=True)
class SecretRule:
    """Flags leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f][0-9a-f]{23,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,16}PRIVATE KEY-----"
        r"|(?:\s++[A-Za-z0-9+/=]{20,})*)",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{24,}=*"),
    SecretRule(
        "url_login",
        r"\b(?:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s:@/]++:[^\s@/]++@",
    ),
)


def _redact_spans(text: str, spans: Iterable[tuple[str, int, int]]) -> str:
    """Replace each group of overlapping spans with one placeholder. ``spans`` must be sorted by start."""
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Scan for secrets, returning each input row as a ``doc`` struct alongside its ``findings``."""
    prepare_workers(docs.sparkSession)
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    full_scan_rule_ids = [rule_id for rule_id, query in enumerate(queries) if not query]

    def scan_text(text: str, rule_ids: list[int] | None) -> tuple[list, str | None]:
        matches = sorted(
            (match.start(), rule_id, match.end())
            for rule_id in full_scan_rule_ids + (rule_ids or [])
            for match in patterns[rule_id].finditer(text)
            if len(match[rules[rule_id].group] or "") >= rules[rule_id].min_chars
        )
        spans = [(rules[rule_id].kind, start, end) for start, rule_id, end in matches]
        return spans, _redact_spans(text, spans) if spans else None

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def verify(texts: pa.Array, rule_ids: pa.Array) -> pa.Array:
        return pa.array(
            map(scan_text, texts.to_pylist(), rule_ids.to_pylist()), _FINDINGS_TYPE
        )

    candidates = materialize_as_parquet(
        search_index(
            build_index(docs, get_query_trigrams(queries)) if index is None else index,
            queries,
        )
    )
    keyed_docs = repartition_if_small(docs).select(
        posting_key().alias("key"), F.struct("*").alias("doc")
    )
    joined = lookup_join(
        keyed_docs, candidates, "key", row_id="spark_partition_id()"
    ).select("doc", "doc.text", "queries")
    return joined.select("doc", verify(sanitized_text(), "queries").alias("findings"))


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of every full match, sorted by start, then rule order.

    Offsets are in code points, and the end is exclusive. A rule runs only on its candidate rows from
    the trigram index, or on all rows if it has no required trigram. ``index`` may be a precomputed
    ``build_index`` result for the same rows.

    Null or empty text has no secrets, and long text is scanned in full. Each row gets its own result,
    even if ids are null or duplicated, and empty input returns no rows. Other columns are preserved; an
    existing ``secrets`` is replaced.
    """
    doc_with_secrets = F.col("doc").withField("secrets", F.col("findings.spans"))
    return (
        _scan_documents(docs, rules, index)
        .select(doc_with_secrets.alias("doc"))
        .select("doc.*")
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Replace ``find_secrets`` matches with ``PLACEHOLDER``, preserving all rows and columns. Null text stays null."""
    return unpack_with_text(
        _scan_documents(docs, rules, index), F.coalesce("findings.redacted", "doc.text")
    )
