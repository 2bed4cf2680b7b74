"""Scale the number of shuffle partitions with input size to keep tasks small."""

from __future__ import annotations

import math
import re

from pyspark.sql import SparkSession

from speclink.sources.parquet import BYTES_PER_TASK, clone_session

# The largest shuffle is about twice the sources' on-disk size, so this keeps its partitions near ``BYTES_PER_TASK``.
BYTES_PER_PARTITION = BYTES_PER_TASK // 2

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# When set, AQE uses this instead of spark.sql.shuffle.partitions.
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_PARTITION_SIZE_KEYS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.files.maxPartitionBytes",
)
_UNITS = ("", "k", "m", "g", "t", "p")


def get_session_for_size(spark: SparkSession, size_bytes: int) -> SparkSession:
    """Return a session tuned for tables of ``size_bytes`` on disk, or ``spark`` itself for small tables.

    With a fixed number of shuffle partitions, partition size grows with the input until every sort and join spills
    to disk. Large tables therefore get a session with a partition count proportional to their size, coalesced
    only up to ``BYTES_PER_TASK``. Finer-grained settings in ``spark`` are preserved, and it is never modified.
    """
    required_partitions = math.ceil(size_bytes / BYTES_PER_PARTITION)
    current_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    )
    if required_partitions <= min(
        current_partitions, spark.sparkContext.defaultParallelism
    ):
        return spark
    size_overrides = {
        key: min(_parse_bytes(spark.conf.get(key)), BYTES_PER_TASK)
        for key in _PARTITION_SIZE_KEYS
    }
    return clone_session(
        spark,
        {
            **size_overrides,
            **dict.fromkeys(
                (_SHUFFLE_PARTITIONS_KEY, _INITIAL_PARTITIONS_KEY),
                max(required_partitions, current_partitions),
            ),
        },
    )


def _parse_bytes(value: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", value.strip().lower()).groups()
    return int(number) * 1024 ** _UNITS.index(unit)
