"""Read WACZ packages without extracting them: list packages, list members, read the index, then read records.

Each step returns a DataFrame. Filter the index by URL, timestamp, MIME type or status to fetch only matching records.
Reads are partitioned by byte range, so many tasks can read one large package. A corrupt package fails the job with
an error naming it; nothing is skipped silently. Inputs with no packages or no records produce empty DataFrames.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    expr,
    format_string,
    from_json,
    get,
    lit,
    raise_error,
    regexp_replace,
    split,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speclink.llm.skew import salted_lookup_join
from speclink.llm.web_archives.records import REVISIT, decode_record
from speclink.llm.web_archives.storage import qualify_path, resolve_filesystem
from speclink.llm.web_archives.zip_directory import (
    GZIP,
    STORED,
    ZipMember,
    inflate,
    read_directory,
    stream_member,
)
from speclink.operators.checkpoints import materialize
from speclink.operators.joins import union_by_name
from speclink.sources import files
from speclink.sources.tables import read_table

MANIFEST = "packages.parquet"

_MEMBER_SCHEMA = (
    "package string, name string, method int, start long, size long, crc long"
)
_ENTRY_SCHEMA = "url string, mime string, status string, digest string, filename string, offset string, length string"
_RECORD_SCHEMA = """package string, start long, record_type string, record_id string, refers_to string,
    page_id string, url string, date string, http_status int, http_head string, stated_digest string,
    payload_digest string, payload_bytes long, payload binary"""
_ARCHIVE_PATH_PATTERN = r"^archive/.*\.warc(\.gz)?$"
_INDEX_PATH_PATTERN = r"^indexes/.*\.cdxj?(\.gz)?$"

# Records starting in the same byte range go to one task. Their reads are coalesced unless the gap is too large.
_RANGE_BYTES = 1 << 20
_MAX_GAP_BYTES = 1 << 14
_BATCH_BYTES = 8 << 20


@contextmanager
def _opened(package: str) -> Iterator[pa.NativeFile]:
    file_system, path = resolve_filesystem(package)
    try:
        with file_system.open_input_file(path) as file:
            yield file
    except (ValueError, struct.error, zlib.error) as error:
        raise ValueError(f"{package} can't be read: {error}") from error


def list_packages(spark: SparkSession, directory: str) -> DataFrame:
    """List ``package`` paths from the directory's manifest, or all .wacz and .zip files if it has no manifest."""
    if files.exists(spark, f"{directory}/{MANIFEST}"):
        manifest_df = read_table(spark, f"{directory}/{MANIFEST}")
        return manifest_df.select(
            concat(lit(f"{qualify_path(spark, directory)}/"), "name").alias("package")
        )
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    return files_df.select(col("path").alias("package")).where(
        col("package").rlike(r"(?i)\.(wacz|zip)$")
    )


def list_members(packages_df: DataFrame) -> DataFrame:
    """List the ``name``, compression ``method``, ``start`` and ``size`` of each member per distinct ``package``."""
    schema = to_arrow_schema(StructType.fromDDL(_MEMBER_SCHEMA))

    def read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package in chain.from_iterable(
            batch["package"].to_pylist() for batch in batches
        ):
            with _opened(package) as file:
                rows = [
                    {"package": package, **member._asdict()}
                    for member in read_directory(file)
                ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    paths_df = _repartition_reads(
        packages_df.select("package").dropna(), "package"
    ).distinct()
    return paths_df.mapInArrow(read_members, _MEMBER_SCHEMA)


def _repartition_reads(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so AQE doesn't coalesce partitions of small but I/O-heavy rows."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _read_index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        package, partial_line = row.pop("package"), b""
        with _opened(package) as file:
            chunks = stream_member(file, ZipMember(**row))
            for chunk in chain(
                inflate(chunks, GZIP) if row["name"].endswith(".gz") else chunks,
                [b"\n"],
            ):
                *lines, partial_line = (partial_line + chunk).split(b"\n")
                yield pa.record_batch(
                    {
                        "package": pa.repeat(package, len(lines)),
                        "line": pa.array(lines, pa.binary()),
                    }
                )


def _require_indexes(members_df: DataFrame) -> None:
    has_member = {
        pattern: bool_or(col("name").rlike(pattern))
        for pattern in (_ARCHIVE_PATH_PATTERN, _INDEX_PATH_PATTERN)
    }
    unindexed = (
        members_df.groupBy("package")
        .agg(
            (
                has_member[_ARCHIVE_PATH_PATTERN] & ~has_member[_INDEX_PATH_PATTERN]
            ).alias("lacks")
        )
        .where("lacks")
        .first()
    )
    if unindexed:
        raise ValueError(f"{unindexed.package} can't be read: it has no index")


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return one row per index entry with ``url``, ``timestamp``, ``mime``, ``status``, ``digest`` and ``member``.

    ``start`` and ``length`` give the record's byte range within its ``package``. This requires WARC files to be
    stored without ZIP compression, as the WACZ format specifies; indexes may be compressed.
    """
    members_df = materialize(list_members(packages_df))
    _require_indexes(members_df)
    indexes_df = _repartition_reads(
        members_df.where(col("name").rlike(_INDEX_PATH_PATTERN)), "package", "name"
    )
    entries_df = materialize(
        indexes_df.mapInArrow(_read_index_lines, "package string, line binary")
        .select("package", split(col("line").cast("string"), " ", 3).alias("parts"))
        .where(col("parts")[0].rlike(r"^[^!\s]"))
        .withColumn("entry", from_json(get("parts", 2), _ENTRY_SCHEMA))
        .select("package", get("parts", 1).alias("timestamp"), "entry.*")
        .withColumn(
            "name", concat(lit("archive/"), regexp_replace("filename", "^archive/", ""))
        )
        .withColumns(
            {
                col_name: col(col_name).try_cast("long")
                for col_name in ("status", "offset", "length")
            }
        )
    )
    joined_df = salted_lookup_join(
        entries_df, members_df, ["package", "name"], "offset", "left"
    )
    is_valid = expr(
        f"method = {STORED} AND offset >= 0 AND length > 0 AND offset + length <= size"
    )
    error_msg = format_string(
        "%s can't be read: an index entry for %s is in no stored WARC file",
        "package",
        "name",
    )
    start = (
        when(is_valid, expr("start + offset"))
        .otherwise(raise_error(error_msg))
        .alias("start")
    )
    metadata_cols = ["url", "timestamp", "mime", "status", "digest"]
    return joined_df.select(
        "package", col("name").alias("member"), start, "length", *metadata_cols
    )


def _fetch_record_bytes(
    file: pa.NativeFile, entries: list[dict]
) -> Iterator[tuple[int, bytes]]:
    """Yield the start offset and bytes of each sorted entry in a range, coalescing nearby entries into one read."""
    runs: list[list[tuple[int, int]]] = []
    for start, length in map(itemgetter("start", "length"), entries):
        if not runs or start - runs[-1][-1][1] > _MAX_GAP_BYTES:
            runs.append([])
        runs[-1].append((start, start + length))
    for run in runs:
        run_start = run[0][0]
        data = file.read_at(max(end for _, end in run) - run_start, run_start)
        yield from (
            (start, data[start - run_start : end - run_start]) for start, end in run
        )


def read_records(index_df: DataFrame) -> DataFrame:
    """Deduplicate the given index entries and fetch their records.

    ``payload_digest`` and ``payload_bytes`` are computed from the fetched ``payload``, while ``stated_digest``
    comes from the record header. All three payload columns are null for revisits; see ``resolve_revisits``.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for (package, _), range_entries in groupby(
            entries, itemgetter("package", "range")
        ):
            with _opened(package) as file:
                for start, data in _fetch_record_bytes(file, list(range_entries)):
                    rows.append(
                        {"package": package, "start": start, **decode_record(data)}
                    )
                    buffered_bytes += len(data) + (rows[-1]["payload_bytes"] or 0)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    ranges_df = index_df.selectExpr(
        "package", "start", "length", f"start DIV {_RANGE_BYTES} AS range"
    )
    sorted_df = (
        _repartition_reads(ranges_df, "package", "range")
        .distinct()
        .sortWithinPartitions("package", "start")
    )
    return sorted_df.mapInArrow(read_partition, _RECORD_SCHEMA)


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Populate each revisit's payload columns and ``original_page_id`` from the record it refers to.

    These columns stay null if that record isn't in the input. The input is materialized first, so drop ``payload``
    beforehand unless it is needed.
    """
    records_df = materialize(records_df.drop("original_page_id"))
    payload_cols = [
        name
        for name in ("payload_digest", "payload_bytes", "payload")
        if name in records_df.columns
    ]
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    non_revisits_df = records_df.where(~is_revisit)
    originals_df = non_revisits_df.selectExpr(
        "record_id AS refers_to", "page_id AS original_page_id", *payload_cols
    )
    originals_df = originals_df.dropna(subset="refers_to").dropDuplicates(["refers_to"])
    return union_by_name(
        non_revisits_df,
        salted_lookup_join(
            records_df.where(is_revisit).drop(*payload_cols),
            originals_df,
            ["refers_to"],
            "record_id",
            "left",
        ),
    )
