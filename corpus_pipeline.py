"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns and updates ``n_chars`` when ``text`` changes.
All stages return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from farmcredit.llm.corpus import repartition_and_materialize_if_small
from farmcredit.llm.jobs import TRAINING_VOCABULARY, read_documents, with_checksums
from farmcredit.llm.lines import apply_line_dedup
from farmcredit.llm.near_duplicates import drop_near_duplicates
from farmcredit.llm.packing import pack_documents
from farmcredit.llm.quality import drop_low_quality_documents
from farmcredit.llm.secret_scan import redact_secrets
from farmcredit.llm.tokenizer.vocabulary import vocabulary_path
from farmcredit.sources.workspace import scratch_folder, materialize_as_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text. IDs are ignored."""
    return drop_low_quality_documents(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in three or more documents, and drop documents left with no words as a result.

    Documents with no lines removed are unchanged, even if their text is null or empty. Rows with the
    same ID count as one document, as do all rows with a null ID.
    """
    return apply_line_dedup(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with five-word shingle similarity of at least 0.8, keeping the smallest ID per group.

    Null IDs sort last, duplicate rows are kept once, and texts with no words are never grouped.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder. No rows are dropped, and null text stays null."""
    return redact_secrets(docs)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the document segments with their IDs.

    Null or empty text is encoded as just the end token. Only the ``doc_id`` and ``text`` columns are used.
    """
    return with_checksums(pack_documents(docs, vocabulary_path(TRAINING_VOCABULARY)))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    *upstream_stages, (_, last_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        docs = repartition_and_materialize_if_small(
            read_documents(spark, sf_dir), scratch_dir
        )
        for _, stage in upstream_stages:
            docs = materialize_as_parquet(stage(spark, docs, sf_dir), scratch_dir)
        return materialize_as_parquet(last_stage(spark, docs, sf_dir))
