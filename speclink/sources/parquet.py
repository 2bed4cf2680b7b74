"""Parquet write options and input partition sizing."""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from speclink.sources import files

# Rows are up to 20x larger in memory than on disk, so sorts would spill at Spark's default of 128 MB per task.
BYTES_PER_TASK = 16 * 2**20

WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(BYTES_PER_TASK)}


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table in partitions of about ``BYTES_PER_TASK`` or less, as far as its row groups allow.

    Spark sizes input partitions using the config of the session that read the table. Large tables are therefore
    read in a cloned session and passed back through a global temp view, leaving the caller's config unchanged.
    """
    df = (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    num_partitions = math.ceil(files.total_size(spark, path) / BYTES_PER_TASK)
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return df
    read_session = clone_session(
        spark, {"spark.sql.files.minPartitionNum": num_partitions}
    )
    return transfer_to_session(read_session.read.schema(df.schema).parquet(path), spark)


def clone_session(
    spark: SparkSession, overrides: Mapping[str, int | str]
) -> SparkSession:
    """Create a new session with the given session's config and apply ``overrides`` to it."""
    new_session = spark.newSession()
    for key, value in (
        *(spark.conf.getAll.items() - new_session.conf.getAll.items()),
        *overrides.items(),
    ):
        new_session.conf.set(key, value)
    return new_session


def transfer_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Return the DataFrame bound to another session of the same application."""
    view_name = f"speclink_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
