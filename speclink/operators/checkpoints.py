"""Truncate lineage by writing checkpoint tables that survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from speclink.sources import files
from speclink.sources.parquet import (
    BYTES_PER_TASK,
    WRITE_OPTIONS,
    transfer_to_session,
    read_parquet,
    clone_session,
)

# For smaller buckets, file and task overhead outweighs the benefit of avoiding a shuffle.
LEAST_ROWS_PER_BUCKET = 50_000

_MAX_SINGLE_TASK_ROWS = 500_000
_CHECKPOINT_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCRATCH_SCOPE: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def materialize(df: DataFrame) -> DataFrame:
    """Compute the rows once, into a new Parquet table under ``spark.checkpoint.dir``, and return that table.

    Unlike ``DataFrame.checkpoint``, a table lets later steps read only the columns they need and tells the
    optimizer its true size. The table is removed when the application ends, or earlier by ``discard``.
    """
    spark = df.sparkSession
    path = files.new_temp_path(spark, "scratch")
    df.write.options(**WRITE_OPTIONS).parquet(path, mode="errorifexists")
    return _register_checkpoint(read_parquet(spark, path, df.schema), path)


def should_bucket(df: DataFrame) -> bool:
    """Return whether a materialized table has enough rows to justify ``materialize_bucketed`` for its aggregates."""
    return df.count() >= LEAST_ROWS_PER_BUCKET * _num_buckets(df)


def _num_buckets(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize a DataFrame already shuffled by ``key`` as a bucketed table, so joins on that key skip the shuffle.

    Each shuffle partition becomes a single-file bucket, and a task combines several only up to ``BYTES_PER_TASK``.
    The catalog entry is dropped as soon as the table has been loaded.
    """
    spark = df.sparkSession
    path = files.new_temp_path(spark, "scratch")
    table_name = f"speclink_{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    options = {
        **WRITE_OPTIONS,
        "path": file_system.makeQualified(hadoop_path).toString(),
    }
    size_configs = (
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.files.maxPartitionBytes",
    )
    write_session = clone_session(spark, dict.fromkeys(size_configs, BYTES_PER_TASK))
    transfer_to_session(df, write_session).write.bucketBy(_num_buckets(df), key).sortBy(
        key
    ).saveAsTable(table_name, "parquet", **options)
    try:
        return _register_checkpoint(
            transfer_to_session(write_session.table(table_name), spark), path
        )
    finally:
        write_session.sql(f"DROP TABLE {table_name}")


def _register_checkpoint(checkpoint_df: DataFrame, path: str) -> DataFrame:
    file_system, hadoop_path = files.resolve_hadoop_path(
        checkpoint_df.sparkSession, path
    )
    file_system.deleteOnExit(hadoop_path)
    _CHECKPOINT_DIRS[checkpoint_df] = path
    _SCRATCH_SCOPE.get([]).append(checkpoint_df)
    return checkpoint_df


def drop_checkpoint(checkpoint_df: DataFrame) -> None:
    """Delete a checkpoint returned by ``materialize``. Call this only when nothing will read it again."""
    spark = checkpoint_df.sparkSession
    path = _CHECKPOINT_DIRS.pop(checkpoint_df)
    files.remove_owned_folder(spark, path)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, drop all checkpoints created within the block, including those created by concurrent actions."""
    checkpoints: list[DataFrame] = []
    token = _SCRATCH_SCOPE.set(checkpoints)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        for checkpoint_df in checkpoints:
            if checkpoint_df in _CHECKPOINT_DIRS:
                drop_checkpoint(checkpoint_df)


def replace_checkpoint(df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's state, then drop the checkpoint it was computed from."""
    checkpoint_df = materialize(df)
    drop_checkpoint(previous_df)
    return checkpoint_df


def materialize_counts(counts_df: DataFrame) -> DataFrame:
    """Materialize counts, coalescing a small result to one partition so it can be summed without a shuffle."""
    checkpoint_df = materialize(counts_df)
    return (
        checkpoint_df.coalesce(1)
        if checkpoint_df.count() <= _MAX_SINGLE_TASK_ROWS
        else checkpoint_df
    )
