"""Path utilities for any Hadoop-compatible file system: local disk, HDFS or an object store."""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
from functools import cache
from pathlib import Path
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

_LOCAL_ROOT_LOCK = threading.Lock()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


class FileInfo(NamedTuple):
    """A file's name, size in bytes and modification time in epoch milliseconds."""

    name: str
    size: int
    modified: int


def list_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """List the files at a file or directory path, non-recursively and sorted by name. Empty if the path is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    file_statuses = (status for status in statuses if status.isFile())
    return sorted(
        FileInfo(
            status.getPath().getName(), status.getLen(), status.getModificationTime()
        )
        for status in file_statuses
    )


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under the path, which may be a glob."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.globStatus(hadoop_path) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def remove_owned_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller named and wrote in this run."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    fs.delete(hadoop_path, True)


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="speclink-", ignore_cleanup_errors=True)


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder that ends with the program.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    with _LOCAL_ROOT_LOCK:
        return Path(_local_root().name).as_uri()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_root(spark).rstrip('/')}/speclink-{label}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path under the shared directory."""
    if output_dir:
        return output_dir
    temp_dir = new_temp_path(spark, "output")
    logger.info("Writing outputs to %s", temp_dir)
    return temp_dir
