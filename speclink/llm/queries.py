"""Queries that run each operator with its production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from speclink.defaults import RUN_TIME
from speclink.llm import (
    decontamination,
    embeddings,
    language,
    near_duplicates,
    pieces,
    secret_scan,
    urls,
)
from speclink.llm.minhash import MinHash
from speclink.llm.toxicity.classifier import score_toxicity, train_toxicity_model
from speclink.llm.web_archives import reader, writer
from speclink.sources import files

SITE_RULES = (
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def _joined_sha256(values: Column, separator: str) -> Column:
    return sha2(array_join(values.cast("array<string>"), separator), 256)


def tokenizer_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document with a trailing EOS and decode it. Return the token count and digests of the ids and text."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode_and_decode(texts, pieces.load_model(model_path)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _joined_sha256(col("token_ids"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using profiles fitted without the 25% ``held_out`` split."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    profiles = language.fit_language_profiles(documents.filter("NOT held_out"))
    return language.identify_languages(documents, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page using the site rules, falling back to URL keywords if no rule matches."""
    classified = urls.classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )


def list_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end`` spans of the full match, including any assigned name.

    Each document is treated as a repository, with its source as the owner.
    """
    documents = read_table(spark, data_dir, "documents")
    findings = secret_scan.find_secrets(
        documents, repository_column="doc_id", owner_column="source"
    )

    def count_spans(field: str, value: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    def format_spans(spans: Column) -> Column:
        return transform(
            spans,
            lambda span: concat_ws(":", span["kind"], span["match_start"], span["end"]),
        )

    return secret_scan.with_secret_spans(
        documents.select("doc_id", "text"), findings
    ).select(
        "doc_id",
        *(count_spans("kind", kind) for kind in ("assign", "access", "hex")),
        _joined_sha256(
            format_spans(F.filter("spans", lambda span: span["base"])), ","
        ).alias("base_sha256"),
        array_join(format_spans(col("spans")), ",").alias("spans"),
        *(
            count_spans("verdict", verdict)
            for verdict in (
                secret_scan.LIVE,
                secret_scan.EXAMPLE,
                secret_scan.PLACEHOLDER,
            )
        ),
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the labels of the 20% ``held_out`` split."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a word-bigram Jaccard similarity of at least 0.8."""
    return near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def find_similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9."""
    return embeddings.group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark and summarize the matching items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.measure_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _joined_sha256(col("item_ids"), ",").alias("items_sha256"),
        "contaminated",
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read the packages back and return each page's metadata."""
    folder = files.output_folder(spark, output_dir)
    packages = writer.write_packages(
        read_table(spark, data_dir, "pages"), folder, captured=RUN_TIME
    )
    records = reader.read_records(reader.read_index(packages))
    metadata = records.select(
        "page_id",
        "record_type",
        "record_id",
        "refers_to",
        "payload_bytes",
        "payload_digest",
    )
    return reader.resolve_revisits(metadata).selectExpr(
        "bigint(page_id) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(original_page_id) AS refers_to",
    )
