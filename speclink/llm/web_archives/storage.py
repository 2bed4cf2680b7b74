"""Access files on shared storage from within Spark tasks."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

from speclink.sources import files


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the scheme and authority to a path so it resolves identically on every executor."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))
