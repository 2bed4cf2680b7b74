"""CSV I/O for users and external systems, with RFC 4180 quoting, verbatim strings and second-precision timestamps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import spark_partition_id

from speclink.operators.columns import (
    pack_text,
    rename_columns,
    require_columns,
    trim_and_nullify,
    unpack_text,
)
from speclink.sources.schemas import Source
from speclink.sources.tables import SUCCESS_MARKER_OPTIONS

_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Null is written as an empty field and an empty string as "". The reader distinguishes them only if
# nullValue is non-empty, so use a sentinel of Unicode noncharacters, which don't occur in real text.
_UNUSED_NULL_MARKER = chr(0xFDD0) + chr(0xFDD1)

# Multiline CSV files aren't splittable, so each file is read by a single task.
MAX_ROWS_PER_FILE = 250_000


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        **_DIALECT, multiLine="true", nullValue=_UNUSED_NULL_MARKER, mode="FAILFAST"
    )


def _range_sort(
    df: DataFrame, order_by: Sequence[Column | str], carried_text: Sequence[str] = ()
) -> DataFrame:
    """Sort into range partitions, breaking ties by input partition ID so that equal keys don't skew one task."""
    if carried_text:
        column_groups = {"_carried": carried_text}
        return unpack_text(
            _range_sort(pack_text(df, column_groups), order_by), column_groups
        ).select(*df.columns)
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    headings: Mapping[str, str] | None = None,
    one_file: bool = False,
    carried_text: Sequence[str] = (),
) -> DataFrame:
    """Overwrite a directory of CSV files and return a DataFrame that reads them back.

    With ``order_by``, the output is range-partitioned, so reading the files in name order gives the global order.
    ``headings``, if given, must map every column to a header; otherwise nothing is written. The returned
    DataFrame has the original column names and types. ``one_file`` is for small aggregates, such as counts per
    day or category, that aren't worth sampling for range partitioning. ``carried_text`` lists string columns
    outside the sort key, which are packed into a single column for the shuffle.
    """
    sorted_df = df.coalesce(1) if one_file else df
    if order_by:
        sorted_df = (
            sorted_df.sortWithinPartitions(*order_by)
            if one_file
            else _range_sort(df, order_by, carried_text)
        )
    output_df = sorted_df if headings is None else rename_columns(sorted_df, headings)
    output_df.write.options(
        **_DIALECT, **SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE
    ).csv(path, mode="overwrite")
    return _reader(df.sparkSession).schema(output_df.schema).csv(path).toDF(*df.columns)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as string columns named by the header row."""
    return _reader(spark).csv(path)


def read_export(
    spark: SparkSession,
    path: str,
    source: Source,
    headings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a source's CSV files with its declared schema. ``headings`` maps CSV headers to column names.

    The read fails on an unmapped header, a missing column, a malformed line, or a file whose header differs
    from the first file's. Columns that are mapped but not declared in the source schema are dropped.
    As with workbooks, values that can't be cast to the column's type become null.
    """
    header_df = read_csv(spark, path)
    column_names = (
        header_df if headings is None else rename_columns(header_df, headings)
    ).columns
    require_columns(source.columns, column_names, path)
    df = (
        _reader(spark)
        .schema(header_df.schema)
        .csv(path, enforceSchema=False)
        .toDF(*column_names)
    )
    non_string_columns = [
        name for name, dtype in source.columns.items() if dtype != "string"
    ]
    if non_string_columns:
        df = trim_and_nullify(df, source.null_tokens, non_string_columns)
    return df.selectExpr(
        *(
            f"try_cast({name} AS {dtype}) AS {name}"
            for name, dtype in source.columns.items()
        )
    )
