"""Hash functions for composite keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnull, xxhash64


def null_safe_hash(*columns: Column | str) -> Column:
    """Compute a 64-bit hash of the columns that is sensitive to null positions; ``xxhash64`` alone skips nulls."""
    return xxhash64(*columns, *map(isnull, columns))
