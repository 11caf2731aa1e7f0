"""Jobs that run each corpus operator on a full table, given a Spark session and a data directory.

Jobs report long texts and token id lists as digests. The underlying operators return the full values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farmcredit.llm.arrays.minhash import Similarity
from farmcredit.llm.corpus import attach_findings, sanitized_text
from farmcredit.llm.encoding import decode_tokens, encode_texts
from farmcredit.llm.licenses import find_licenses, most_restrictive_category
from farmcredit.llm.lines import deduplicate_lines
from farmcredit.llm.near_duplicates import find_near_duplicates
from farmcredit.llm.neighbours import build_vector_index, find_nearest_neighbours
from farmcredit.llm.packing import pack_documents
from farmcredit.llm.quality import with_quality_report
from farmcredit.llm.secret_scan import find_secrets
from farmcredit.llm.substrings import drop_repeated_passages
from farmcredit.llm.token_counts import count_tokens
from farmcredit.llm.tokenizer.vocabulary import vocabulary_path
from farmcredit.sources.raw import raw_path

MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAINING_VOCABULARY = "byte_bpe_50k.json"
BASE_SECRET_KINDS = ("assign", "access", "hex")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, which has at least the columns ``doc_id`` and ``text``."""
    return spark.read.parquet(raw_path(data_dir, "documents"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _format_spans(spans: Column | str, label_field: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(
                ":", span[label_field], span["start"], span["end"]
            ),
        ),
        ",",
    )


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the multilingual vocabulary, then decode the resulting token ids."""
    vocabulary_file = vocabulary_path(MULTILINGUAL_VOCABULARY, tokenizer_dir)
    return decode_tokens(
        encode_texts(_read_texts(spark, data_dir), vocabulary_file), vocabulary_file
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on every document. ``base_failed`` flags those that are too short or repetitive."""
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return with_quality_report(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(f"quality.counts.{name}" for name in count_fields),
        F.arrays_overlap(
            "quality.failed", F.lit(["n_words", "repeat_word_share"])
        ).alias("base_failed"),
        "quality.kept",
        F.array_join("quality.failed", ",").alias("failed_rules"),
    )


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    token_limit: int = 1024,
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those with more than ``token_limit`` tokens."""
    return count_tokens(
        _read_texts(spark, data_dir),
        vocabulary_path(TRAINING_VOCABULARY, tokenizer_dir),
    ).select(
        "doc_id",
        F.octet_length(sanitized_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > token_limit).alias("over_limit"),
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credential spans in every document, with counts and a digest for those in ``BASE_SECRET_KINDS``."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        F.sha2(_format_spans(filter_secrets(*BASE_SECRET_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans("secrets", "kind").alias("spans"),
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, their spans, and the most restrictive license category."""
    docs = _read_texts(spark, data_dir)
    differing_words = F.flatten(
        F.concat("notices.missing_words", "notices.added_words")
    )
    notice = F.struct(
        "start", "end", "license", "category", "missing_words", "added_words"
    )
    findings = (
        find_licenses(docs)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(notice).alias("notices"))
    )
    docs_with_notices = attach_findings(docs, findings, "notices")
    return docs_with_notices.withColumn(
        "notices", F.sort_array(F.coalesce("notices", F.array()))
    ).select(
        "doc_id",
        F.size("notices").cast("long").alias("n_notices"),
        F.array_join(F.sort_array(F.array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
        most_restrictive_category(F.col("notices.category")).alias("category"),
        _format_spans("notices", "license").alias("spans"),
        F.size(differing_words).cast("long").alias("n_differing_words"),
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed pieces so that consumers can verify the token ids."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, grouped by lexical similarity, and return one row per piece."""
    pieces = pack_documents(
        _read_texts(spark, data_dir),
        vocabulary_path(TRAINING_VOCABULARY, tokenizer_dir),
    )
    return with_checksums(pieces).drop("token_ids")


def dedup_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 20-word passage that also occurs earlier in the corpus."""
    return drop_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "deduplicated.n_words",
        "deduplicated.n_removed",
        F.sha2("deduplicated.kept_text", 256).alias("kept_sha256"),
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 20 or more characters found in at least three documents, keeping them only in the last."""
    return deduplicate_lines(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    similarity: Similarity = Similarity(shingle_words=3, threshold=0.85),
) -> DataFrame:
    """Cluster near-duplicate documents by shingle similarity, and keep the first of each cluster."""
    return find_near_duplicates(_read_texts(spark, data_dir), similarity)


def search_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 50, k: int = 5
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    embeddings = spark.read.parquet(raw_path(data_dir, "embeddings"))
    return find_nearest_neighbours(
        build_vector_index(embeddings),
        embeddings.filter(F.col("vec_id") % query_every == 0),
        k,
    )
