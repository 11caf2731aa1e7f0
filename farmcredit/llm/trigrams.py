"""An inverted index of byte trigrams, with Boolean queries derived from regular expressions."""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from re import _constants as syntax
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farmcredit.llm.arrays.ragged import (
    to_arrow_lists,
    changes,
    mix64,
    from_arrow_binary,
)
from farmcredit.llm.corpus import repartition_if_small, prepare_workers, sanitized_text

# A text satisfies a query if, for every clause, it contains all trigrams of at least one of the clause's strings.
Clause = frozenset[bytes]
Query = list[Clause]

_INDEX_SCHEMA = "segment long, trigram int, postings array<long>"
_MAX_EXPANSIONS = 16
_EMPTY_STRING_CLAUSE = frozenset([b""])
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


def _concat_clauses(first: Clause | None, second: Clause | None) -> Clause | None:
    if first is None or second is None or len(first) * len(second) > _MAX_EXPANSIONS:
        return None
    return frozenset(prefix + suffix for prefix in first for suffix in second)


def _union_clauses(clauses: Iterable[Clause | None]) -> Clause | None:
    clauses = list(clauses)
    return None if None in clauses else frozenset().union(*clauses)


def _expand_literals(*sequence: tuple) -> Clause | None:
    """Return all strings a parsed sequence can match, lowercased, or None if there are too many or they are unknown."""
    if len(sequence) != 1:
        return reduce(
            _concat_clauses, map(_expand_literals, sequence), _EMPTY_STRING_CLAUSE
        )
    opcode, args = sequence[0]
    if opcode is syntax.LITERAL:
        return frozenset([chr(args).encode().lower()])
    if opcode is syntax.IN:
        return _union_clauses(map(_expand_literals, args))
    if opcode is syntax.BRANCH:
        return _union_clauses(_expand_literals(*branch) for branch in args[1])
    if opcode is syntax.SUBPATTERN and not args[1] & re.UNICODE:
        return _expand_literals(*args[3])
    if opcode in _REPEAT_OPCODES and args[1] <= 3:
        return _union_clauses(
            _expand_literals(*list(args[2]) * count)
            for count in range(args[0], args[1] + 1)
        )
    return (
        _EMPTY_STRING_CLAUSE
        if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)
        else None
    )


def _inner_clauses(opcode: object, args: tuple) -> Query:
    """Return the clauses required by a regex node that can't be expanded into literals."""
    if opcode is syntax.SUBPATTERN and not args[1] & re.UNICODE:
        return _extract_clauses(args[3])
    if opcode in _REPEAT_OPCODES and args[0] > 0:
        return _extract_clauses(args[2])
    if opcode is syntax.BRANCH and all(
        branches := [_extract_clauses(branch) for branch in args[1]]
    ):
        return [
            _union_clauses(
                max(clauses, key=lambda clause: min(map(len, clause)))
                for clauses in branches
            )
        ]
    return []


def _extract_clauses(sequence: Iterable[tuple]) -> Query:
    clauses, current = [], _EMPTY_STRING_CLAUSE
    for node in sequence:
        literals = _expand_literals(node)
        if extended := _concat_clauses(current, literals):
            current = extended
        else:
            clauses += [current] if literals else [current, *_inner_clauses(*node)]
            current = literals or _EMPTY_STRING_CLAUSE
    return [clause for clause in [*clauses, current] if min(map(len, clause)) >= 3]


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that matches an ASCII-mode pattern. Empty if no trigram is required."""
    return _extract_clauses(_parser.parse(pattern, re.ASCII))


def _extract_trigrams(literal: bytes) -> list[int]:
    return sorted(
        {
            int.from_bytes(literal[start : start + 3], "little")
            for start in range(len(literal) - 2)
        }
    )


def get_query_trigrams(queries: Iterable[Query]) -> list[int]:
    """Return the distinct trigrams referenced by the queries, sorted."""
    return sorted(
        {
            code
            for query in queries
            for clause in query
            for literal in clause
            for code in _extract_trigrams(literal)
        }
    )


def posting_key() -> Column:
    """Return the hash that identifies a row in posting lists. Collisions only add false-positive candidates."""
    return F.xxhash64("doc_id", "text")


def build_index(docs: DataFrame, trigrams: Sequence[int] | None = None) -> DataFrame:
    """Build an inverted index with one ``postings`` list per corpus ``segment`` and ``trigram``.

    A segment is one batch of rows, so posting lists don't grow with the corpus. ASCII letters are lowercased.
    A full index can be stored and reused for any later rule; for a single scan, pass only the ``trigrams`` it needs.
    """
    prepare_workers(docs.sparkSession)

    def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_indexed = np.zeros(2**24, bool)
        is_indexed[slice(None) if trigrams is None else list(trigrams)] = True
        for batch in batches:
            (data, offsets), keys = (
                from_arrow_binary(pc.ascii_lower(batch["text"])),
                batch["key"].to_numpy(),
            )
            codes = (
                np.ndarray(len(data), "<u4", np.pad(data, (0, 3)), strides=(1,))
                & 0xFFFFFF
            )
            starts = np.flatnonzero(is_indexed[codes])
            rows = np.searchsorted(offsets, starts, side="right") - 1
            entries = np.sort(
                (codes[starts].astype(np.int64) << 32 | rows)[
                    starts + 3 <= offsets[rows + 1]
                ]
            )
            entries = entries[changes(entries)]
            group_starts = np.flatnonzero(changes(entries >> 32))
            yield pa.record_batch(
                {
                    "segment": np.full(len(group_starts), mix64(keys).sum()).view(
                        np.int64
                    ),
                    "trigram": (entries[group_starts] >> 32).astype(np.int32),
                    "postings": to_arrow_lists(
                        keys[entries & 0xFFFFFFFF],
                        np.append(group_starts, len(entries)),
                    ),
                }
            )

    keyed_df = repartition_if_small(
        docs.select(posting_key().alias("key"), sanitized_text().alias("text"))
    )
    # Sort so that a retried task produces the same segments.
    return keyed_df.sortWithinPartitions("key").mapInArrow(
        index_segments, _INDEX_SCHEMA
    )


def _query_to_sql(query: Query) -> str:
    """Translate a query into a SQL expression that intersects and unions a segment's posting lists."""

    def nest_calls(function: str, operands: Iterable[str]) -> str:
        return reduce(lambda first, second: f"{function}({first}, {second})", operands)

    def literal_to_sql(literal: bytes) -> str:
        postings = (
            f"try_element_at(postings, {code})" for code in _extract_trigrams(literal)
        )
        return f"coalesce({nest_calls('array_intersect', postings)}, array())"

    return nest_calls(
        "array_intersect",
        (
            nest_calls("array_union", map(literal_to_sql, sorted(clause)))
            for clause in query
        ),
    )


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return the ``key`` of each row that satisfies a non-empty query, with the indices of the matching ``queries``."""
    filtered_df = index.filter(F.col("trigram").isin(get_query_trigrams(queries)))
    entries_df = filtered_df.repartition("segment").dropDuplicates(
        ["segment", "trigram"]
    )
    postings_by_trigram = F.map_from_entries(
        F.collect_list(F.struct("trigram", "postings"))
    )
    segments_df = entries_df.groupBy("segment").agg(
        postings_by_trigram.alias("postings")
    )
    matching_keys = F.array(
        *(F.expr(_query_to_sql(query)) if query else F.array() for query in queries)
    )
    query_keys_df = segments_df.select(
        F.posexplode(matching_keys.cast("array<array<long>>")).alias("query", "keys")
    )
    hits_df = query_keys_df.select("query", F.explode("keys").alias("key"))
    return hits_df.groupBy("key").agg(F.collect_set("query").alias("queries"))
