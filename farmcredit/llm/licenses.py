"""License detection using conditional compression.

A text block that contains a license compresses better when that license's template is used as the
compression dictionary. The templates with the highest savings are then verified word by word, because
compression can't distinguish licenses that differ only in a version number or a "not". The scan emits
only candidate blocks, so a document with many blocks is distributed across tasks.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from farmcredit.llm.corpus import (
    repartition_if_small,
    prepare_workers,
    get_shuffle_partitions,
    sanitized_text,
)
from farmcredit.llm.license_templates import (
    CATEGORIES,
    LICENSE_KEYWORD_PATTERN,
    TEMPLATES,
    LicenseTemplate,
)
from farmcredit.llm.wordings import (
    normalize_for_compression,
    build_compressor,
    find_template_matches,
)

_ROW_KEY = ("doc_id", "text_hash")
_KEYWORD_CONTEXT_CHARS = 160
_MIN_SAVINGS_RATIO = 0.25
_BLOCKS_TYPE = pa.list_(pa.struct({"block_start": pa.int64(), "block": pa.string()}))
_WORDS_TYPE = pa.list_(pa.string())
_OCCURRENCE_FIELDS = {
    "start": "int64",
    "end": "int64",
    "similarity": "double",
    "missing_words": _WORDS_TYPE,
    "added_words": _WORDS_TYPE,
}
_OCCURRENCES_TYPE = pa.list_(pa.struct(_OCCURRENCE_FIELDS))


def _iter_keyword_blocks(
    text: str, keyword_pattern: str, overlap: int
) -> Iterator[tuple[int, str]]:
    spans = []
    for match in re.finditer(keyword_pattern, text, re.IGNORECASE):
        if not spans or match.start() - _KEYWORD_CONTEXT_CHARS > spans[-1][1]:
            spans.append([max(match.start() - _KEYWORD_CONTEXT_CHARS, 0), 0])
        spans[-1][1] = match.end() + _KEYWORD_CONTEXT_CHARS
    for span_start, span_end in spans:
        for start in range(
            span_start, max(span_end - overlap, span_start + 1), overlap
        ):
            yield start, text[start : min(start + 2 * overlap, span_end)]


def extract_candidate_blocks(
    docs: DataFrame, keyword_pattern: str, overlap: int
) -> DataFrame:
    """Extract each ``block`` of text around keyword matches, deduplicated per id and text.

    Long spans are split into blocks that overlap by ``overlap`` characters.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf(from_arrow_type(_BLOCKS_TYPE))
    def extract_blocks(texts: pa.Array) -> pa.Array:
        matching_texts = pc.if_else(
            pc.match_substring_regex(texts, keyword_pattern, ignore_case=True),
            texts,
            "",
        )
        return pa.array(
            [
                list(_iter_keyword_blocks(text, keyword_pattern, overlap))
                for text in matching_texts.to_pylist()
            ],
            _BLOCKS_TYPE,
        )

    texts = repartition_if_small(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    )
    blocks = texts.select(
        *_ROW_KEY, F.inline(extract_blocks(sanitized_text()))
    ).distinct()
    # Blocks are small but expensive to process, so Spark's size-based partitioning would create too few tasks.
    return blocks.repartition(
        get_shuffle_partitions(docs.sparkSession), *_ROW_KEY, "block_start"
    )


def rank_candidate_templates(
    blocks: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return one row per block and candidate ``template`` index, with ``saved_bytes`` and its ``rank`` by savings.

    A template is a candidate if it saves at least ``_MIN_SAVINGS_RATIO`` of what it saves on its own text.
    The threshold is relative so that a long license doesn't mask a short notice next to it.
    """

    @F.arrow_udf("array<int>")
    def score_templates(texts: pa.Array) -> pa.Array:
        baseline_compressor = build_compressor()
        template_compressors = [
            build_compressor(template.text) for template in templates
        ]

        def compute_savings(text: str) -> list[int]:
            baseline_size = len(
                baseline_compressor.compress(content := normalize_for_compression(text))
            )
            return [
                baseline_size - len(compressor.compress(content))
                for compressor in template_compressors
            ]

        thresholds = _MIN_SAVINGS_RATIO * np.diag(
            [compute_savings(template.text) for template in templates]
        )
        savings = np.array(list(map(compute_savings, texts.to_pylist())), np.int32)
        return pa.array(list(savings * (savings >= thresholds)))

    indexed_savings = "transform(savings, (saved, template) -> struct(-saved AS sort_key, template, saved AS saved_bytes))"
    ranked = blocks.withColumn("savings", score_templates("block")).selectExpr(
        "*",
        f"posexplode(sort_array(filter({indexed_savings}, entry -> entry.saved_bytes > 0))) AS (place, winner)",
    )
    return ranked.selectExpr(
        *blocks.columns, "winner.template", "winner.saved_bytes", "place + 1 AS rank"
    )


def _verify_template_matches(
    candidates: DataFrame, templates: Sequence[LicenseTemplate], min_similarity: float
) -> DataFrame:
    """Return one row per verified occurrence of a candidate template in a block."""

    @F.arrow_udf(from_arrow_type(_OCCURRENCES_TYPE))
    def find_matches(blocks: pa.Array, template_indices: pa.Array) -> pa.Array:
        pairs = zip(
            blocks.to_pylist(),
            (templates[index].text for index in template_indices.to_pylist()),
        )
        return pa.array(
            [list(find_template_matches(*pair, min_similarity)) for pair in pairs],
            _OCCURRENCES_TYPE,
        )

    return candidates.select("*", F.inline(find_matches("block", "template"))).select(
        *_ROW_KEY,
        F.get(F.lit([template.license for template in templates]), "template").alias(
            "license"
        ),
        F.get(F.lit([template.category for template in templates]), "template").alias(
            "category"
        ),
        *(
            (F.col("block_start") + F.col(name)).alias(name)
            for name in ("start", "end")
        ),
        "saved_bytes",
        "rank",
        "similarity",
        "missing_words",
        "added_words",
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Scan each full ``text`` and return one row per license notice.

    Documents are identified by ``doc_id`` and ``text_hash``, the ``xxhash64`` of the text. Each notice has
    a ``license``, a ``category``, ``start`` and exclusive ``end`` offsets in code points, ``saved_bytes``,
    and its ``similarity``, ``missing_words`` and ``added_words`` relative to the template. Overlapping
    notices are resolved by greatest similarity-weighted length, then by best rank.
    ``keyword_pattern`` must match in every template, at least once every 300 characters.

    Null or empty texts have no notices. Ids may be null or duplicated; notices from rows with the same
    id and text are reported once. Empty input returns no rows, and other columns are ignored.
    """
    overlap = (
        2 * max(len(template.text) for template in templates)
        + 2 * _KEYWORD_CONTEXT_CHARS
    )
    notices = _verify_template_matches(
        rank_candidate_templates(
            extract_candidate_blocks(docs, keyword_pattern, overlap), templates
        ),
        templates,
        min_similarity,
    )
    with_priority = notices.withColumn(
        "claim", F.expr("struct((start - `end`) * similarity AS weight, rank, start)")
    )
    nearby_window = (
        Window.partitionBy(*_ROW_KEY)
        .orderBy("start")
        .rangeBetween(-2 * overlap, 2 * overlap)
    )
    with_nearby_notices = with_priority.withColumn(
        "rivals", F.collect_list(F.struct("start", "end", "claim")).over(nearby_window)
    )
    is_superseded = F.expr(
        "exists(rivals, rival -> rival.start < `end` AND start < rival.end AND rival.claim < claim)"
    )
    return (
        with_nearby_notices.where(~is_superseded)
        .drop("rank", "claim", "rivals")
        .dropDuplicates([*_ROW_KEY, "start"])
    )


def most_restrictive_category(categories: Column) -> Column:
    """Return the most restrictive category in an array, or null if there is none."""
    order = F.lit(list(CATEGORIES))
    ranks = F.transform(categories, lambda category: F.array_position(order, category))
    return F.get(order, F.array_max(ranks).cast("int") - 1)
