"""Corpus pipeline: language filtering, near-deduplication, decontamination, secret redaction and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes the full output of
the previous stage. All but the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from speclink.llm import decontamination, language, near_duplicates, pieces, secret_scan
from speclink.llm.batches import sanitize_text
from speclink.llm.queries import read_table
from speclink.operators.checkpoints import materialize, replace_checkpoint


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a profile per ``lang`` value and drop rows whose text matches no profile, is null or has no letters."""
    return language.filter_known_languages(docs, language.fit_language_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a five-word shingle similarity threshold of 0.8, keeping the smallest id in each cluster.

    Rows with no words or no id are not clustered and are kept. Rows that share an id are reduced to one.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which at least 5% of the words overlap the ``benchmark`` table. Rows with no words are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No rows are dropped, and null text stays null.

    The scanner treats each document as a repository and its source as the owner.
    """
    findings = secret_scan.find_secrets(
        docs, repository_column="doc_id", owner_column="source"
    )
    return secret_scan.redact_secrets(docs, findings).withColumn(
        "n_chars", length("text").cast("long")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode text as EOS-terminated ``token_ids`` and flag whether it round-trips. Null text is treated as empty."""
    texts = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        sha2(sanitize_text("text"), 256).alias("text_sha256"),
    )
    return pieces.encode_and_decode(texts, pieces.load_model()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (sha2("decoded", 256) == col("text_sha256")).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("secret_scan", redact_secrets),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet for the next stage.

    Each checkpoint is deleted once the next is complete, so at most two are on disk at a time.
    """
    first_stage, *remaining_stages = (stage for _, stage in STAGES)
    docs = materialize(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for stage in remaining_stages:
        docs = replace_checkpoint(stage(spark, docs, sf_dir), docs)
    return docs
