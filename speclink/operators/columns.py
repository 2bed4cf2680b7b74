"""Multi-column operations: string cleaning, packing, renaming and reordering."""

from __future__ import annotations

from collections.abc import Callable, Container, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    nullif,
    replace,
    substring_index,
)

# Separator and escape characters within a packed value become two-character sequences. A lone escape encodes null.
_SEPARATOR, _ESCAPE = "\x1f", "\x1b"
_ESCAPE_SEQUENCES = ((_ESCAPE, f"{_ESCAPE}e"), (_SEPARATOR, f"{_ESCAPE}s"))


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def map_text_columns(
    df: DataFrame,
    transform: Callable[[str], Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``transform`` to the given columns, or to every string column by default."""
    return df.withColumns(
        {name: transform(name) for name in columns or text_columns(df)}
    )


def trim_and_nullify(
    df: DataFrame, null_tokens: Sequence[str] = (), columns: Sequence[str] | None = None
) -> DataFrame:
    """Trim spaces and tabs, then replace empty strings and ``null_tokens`` with null.

    Tabs are rare, and trimming only spaces is several times faster, so each value is first checked for a tab.
    """
    columns = columns or text_columns(df)
    null_literals = ", ".join(map(repr, ("", *null_tokens)))
    trimmed = {
        name: expr(rf"if(contains({name}, '\t'), btrim({name}, ' \t'), trim({name}))")
        for name in columns
    }
    nullified = {
        name: expr(f"if(array_contains(array({null_literals}), {name}), NULL, {name})")
        for name in columns
    }
    return df.withColumns(trimmed).withColumns(nullified)


def _flag_bits(df: DataFrame) -> dict[str, int]:
    return dict(
        zip((name for name, dtype in df.dtypes if dtype == "boolean"), range(0, 64, 2))
    )


def pack_flags(df: DataFrame) -> DataFrame:
    """Pack up to 32 boolean columns into one bigint, so each takes two bits in a shuffle instead of eight bytes."""
    offsets = _flag_bits(df)
    terms = (
        f"shiftleft(ifnull(bigint(`{name}`) + 1, 0), {bit})"
        for name, bit in offsets.items()
    )
    return df.withColumn("_flags", expr(" | ".join(["0L", *terms]))).drop(*offsets)


def unpack_flags(df: DataFrame, original: DataFrame) -> DataFrame:
    """Reverse ``pack_flags(original)`` on a derived DataFrame, keeping the original columns adjacent and in order."""
    offsets = _flag_bits(original)
    flags = {
        name: expr(f"boolean(nullif(shiftright(_flags, {bit}) & 3, 0) - 1)")
        for name, bit in offsets.items()
    }
    flags_index = df.columns.index("_flags")
    leading_columns = (
        name for name in df.columns[:flags_index] if name not in original.columns
    )
    return df.withColumns(flags).select(
        *leading_columns, *original.columns, *df.columns[flags_index + 1 :]
    )


def _pack_cell(name: str) -> Column:
    value = col(name)
    for char, escaped in _ESCAPE_SEQUENCES:
        value = replace(value, lit(char), lit(escaped))
    return coalesce(value, lit(_ESCAPE))


def _unpack_cell(packed: str, position: int) -> Column:
    value = nullif(
        substring_index(substring_index(packed, _SEPARATOR, position), _SEPARATOR, -1),
        lit(_ESCAPE),
    )
    for char, escaped in reversed(_ESCAPE_SEQUENCES):
        value = replace(value, lit(escaped), lit(char))
    return value


def pack_text(df: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Pack each group of string columns into one column named after the group.

    Packed values are equal if and only if all their fields are. Packing avoids the offset, length and padding
    that a shuffle adds to every field, which for short strings cost about as much as the data.
    Column pruning can't apply within a group, so only group columns that are used together.
    """
    packed = {
        group: concat_ws(_SEPARATOR, *map(_pack_cell, names))
        for group, names in groups.items()
    }
    return df.withColumns(packed).drop(
        *(name for names in groups.values() for name in names)
    )


def unpack_text(df: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Reverse ``pack_text``, expanding each group in place. A null group from an outer join unpacks to all nulls."""
    unpacked = {
        group: [
            _unpack_cell(group, position).alias(name)
            for position, name in enumerate(names, 1)
        ]
        for group, names in groups.items()
    }
    return df.select(
        *(column for name in df.columns for column in unpacked.get(name, [name]))
    )


def require_columns(
    required: Iterable[str], available: Container[str], source_name: str
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{source_name} lacks the columns {missing}")


def rename_columns(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Rename every column using ``column_map``. Raise a ``ValueError`` if any column is unmapped."""
    require_columns(df.columns, column_map, "The column map")
    return df.toDF(*(column_map[name] for name in df.columns))


def move_columns_to_front(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move the given columns to the front, preserving the order of the rest."""
    return df.select(*columns, *(name for name in df.columns if name not in columns))


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Make data-derived column names unique, ignoring case, by appending underscores to duplicates."""
    unique: dict[str, str] = {}
    for name in names:
        while name.lower() in unique:
            name += "_"
        unique[name.lower()] = name
    return list(unique.values())


def collect_pivot_values(values: DataFrame) -> list[Row]:
    """Collect one row per pivot column. Raise a ``ValueError`` if the count exceeds ``spark.sql.pivotMaxValues``."""
    max_values = int(values.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = values.take(max_values + 1)
    if len(rows) > max_values:
        raise ValueError(
            f"{values.columns} would make more than {max_values} columns; see spark.sql.pivotMaxValues"
        )
    return rows
