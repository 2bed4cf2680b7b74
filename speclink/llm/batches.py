"""Helpers for running vectorized code on Arrow batches in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

# Vectorized code uses tens of bytes of memory per byte of text, so batches are processed in slices of about this size.
SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 64


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows of the given sizes into contiguous slices, each at most ``limit`` bytes larger than its first row."""
    slice_ids = np.cumsum(sizes.astype(np.int64) + _BYTES_PER_ROW) // limit
    offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return map(slice, offsets, offsets[1:])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to Arrow-style offsets: the start of each segment, then the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def make_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from field arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sanitize_text(text: Column | str) -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a key for joining results back to their row, even if the id is null or shared with another text."""
    return F.struct(
        col(id_column).alias("id"),
        xxhash64(sanitize_text(text_column)).alias("text_hash"),
    )


def apply_arrow_udf(
    function: Callable[..., pa.Array], schema: str, *inputs: Column | str
) -> Column:
    """Apply ``function`` to the input columns as an Arrow UDF.

    Marking it nondeterministic stops the optimizer from duplicating the call in every filter on its result.
    """
    return arrow_udf(function, schema).asNondeterministic()(*inputs)


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], schema: str, text: Column | str
) -> Column:
    """Apply ``function`` to sanitized text as an Arrow UDF, one slice of rows at a time. Texts are never split."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        return pa.concat_arrays(
            [
                function(texts[chunk])
                for chunk in slice_by_size(pc.binary_length(texts).to_numpy())
            ]
        )

    return apply_arrow_udf(apply_in_slices, schema, sanitize_text(text))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing existing columns with the same names."""
    temp_col = unused_column_name(df, "fields")
    temp_df = df.withColumn(temp_col, struct)
    return temp_df.withColumns(
        {name: col(temp_col)[name] for name in temp_df.schema[temp_col].dataType.names}
    ).drop(temp_col)
