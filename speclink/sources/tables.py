"""Read and write Parquet source tables and the intermediate tables passed between jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from speclink.operators.columns import collect_pivot_values, require_columns
from speclink.sources import editions, files
from speclink.sources.parquet import WRITE_OPTIONS, read_parquet
from speclink.sources.schemas import COLUMN_MAPS, WORKBOOK_COLUMNS, Source

# Spark writes this marker last. The option enables it even on clusters that disable it by default.
_SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def source_path(data_dir: str, source: Source) -> str:
    """Return the path of a source's Parquet file or directory."""
    return f"{data_dir}/{source.name}.parquet"


def latest_source_path(
    spark: SparkSession, data_dir: str, source: Source, edition_dirs: Iterable[str]
) -> str:
    """Return the source's path in the first of ``edition_dirs`` that contains it, falling back to ``data_dir``."""
    paths = (source_path(edition_dir, source) for edition_dir in edition_dirs)
    return next(
        (path for path in paths if files.exists(spark, path)),
        source_path(data_dir, source),
    )


def read_source(
    spark: SparkSession,
    data_dir: str,
    source: Source,
    edition_dirs: Iterable[str] | None = None,
) -> DataFrame:
    """Read a source with its declared schema from the latest edition that contains it, falling back to ``data_dir``.

    ``edition_dirs`` pins the editions to search. A missing column raises an error, because Spark would fill it
    with nulls and linkage treats nulls as equal.
    """
    search_dirs = (
        editions.iter_published(spark, data_dir)
        if edition_dirs is None
        else edition_dirs
    )
    path = latest_source_path(spark, data_dir, source, search_dirs)
    require_columns(source.columns, spark.read.parquet(path).columns, path)
    return read_parquet(spark, path, source.schema)


def read_column_map(
    spark: SparkSession, data_dir: str, map_name: str
) -> dict[str, str]:
    """Return the named mapping from old column names to new ones."""
    entries = read_source(spark, data_dir, COLUMN_MAPS).filter(
        col("map_name") == map_name
    )
    return dict(collect_pivot_values(entries.select("names_raw", "names_tidy")))


def read_workbook_headings(
    spark: SparkSession, data_dir: str, source: Source
) -> dict[str, str]:
    """Return a mapping from each of a source's workbook headers to its column name, in column order."""
    entries = read_source(spark, data_dir, WORKBOOK_COLUMNS).filter(
        col("source") == source.name
    )
    return {
        header: name
        for _, header, name in sorted(
            collect_pivot_values(entries.select("column_no", "names_raw", "names_tidy"))
        )
    }


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a table or CSV directory has the ``_SUCCESS`` marker of a completed write."""
    return files.exists(spark, f"{path}/{_SUCCESS_MARKER}")


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite a Parquet table, optionally partitioned by an integer column, and read it back."""
    df.write.options(**WRITE_OPTIONS, **SUCCESS_MARKER_OPTIONS).parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    if partition_by and not any(
        "=" in name for name in files.list_names(df.sparkSession, path)
    ):
        # Spark writes no partitions for an empty DataFrame. Add an empty one so that readers can infer the schema.
        df.limit(0).drop(partition_by).write.parquet(f"{path}/{partition_by}=0")
    return read_parquet(df.sparkSession, path, df.schema)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, raising ``FileNotFoundError`` if it is missing or partially written."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"There is no completely written table at {path}")
    return read_parquet(spark, path)
