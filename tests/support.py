"""Shared test helpers."""

from __future__ import annotations

import csv
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from speclink.sources.schemas import SOURCES, Source
from speclink.statements import Statements
from tests.awkward import to_arrow_table


def make_source_df(spark: SparkSession, source: Source, *rows: dict) -> DataFrame:
    """Create a DataFrame of raw source rows. ``row_no`` defaults to each row's position."""
    if "row_no" in source.columns:
        rows = tuple({"row_no": position, **row} for position, row in enumerate(rows))
    return spark.createDataFrame(to_arrow_table(source, list(rows)), source.schema)


def to_multiset(rows: DataFrame | Sequence[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats so that summation order doesn't affect comparisons."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in collected_rows
    )


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    """Assert that two multisets are equal, showing up to three unexpected and three missing rows on failure."""
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def read_csv_folder(folder: str | Path) -> tuple[list[str], list[list[str]]]:
    """Read the header and data rows from a folder of CSV files, independently of Spark's CSV reader."""
    header, rows = [], []
    for part_path in sorted(Path(folder).glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as file:
            header, *part_rows = csv.reader(file)
        rows += part_rows
    return header, rows


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final adaptive plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_rows_per_task(df: DataFrame) -> int:
    """Return the maximum number of rows produced by any task in the final stage."""
    return max(
        Counter(
            row[0] for row in df.select(spark_partition_id(), "*").collect()
        ).values()
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of shuffle bytes it writes."""

    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def text_cells_xml(values: Iterable[str | None]) -> str:
    """Return the XML for the inline string cells of one worksheet row."""
    return "".join(
        f'<c t="inlineStr"><is><t>{escape(text or "")}</t></is></c>' for text in values
    )


def write_workbook(path: Path, *rows: str, properties: str = "") -> None:
    """Write an XLSX workbook with the given rows of cell XML and two shared strings."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    sheets_xml = '<sheets><sheet r:id="b"/></sheets>'
    rows_xml = "".join(f"<row>{cells}</row>" for cells in rows)
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{relationships_ns}">{properties}{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships><Relationship Id="a" Type="{relationships_ns}/sharedStrings" Target="strings.xml"/>'
            f'<Relationship Id="b" Type="{relationships_ns}/worksheet" Target="/xl/data.xml"/></Relationships>'
        ),
        "xl/strings.xml": f"<sst {main_xmlns}><si><t> 007_x000D_\n</t></si><si><r><t>N</t></r><r><t>A</t></r></si></sst>",
        "xl/data.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as workbook:
        for name, content in parts.items():
            workbook.writestr(name, content)


class SqlResults:
    """Reference results of the SQL statements for one data directory, computed lazily and cached in DuckDB."""

    def __init__(self, data_dir: str, statements: Statements | None = None) -> None:
        self._statements = statements or Statements()
        self._connection = duckdb.connect()
        self._computed: set[str] = set()
        for name in SOURCES:
            self._connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(
                name
            )

    def table(self, name: str) -> duckdb.DuckDBPyRelation:
        for step in self._statements.steps(name):
            if step not in self._computed:
                self._connection.execute(
                    f"CREATE TABLE {step} AS {self._statements[step]}"
                )
                self._computed.add(step)
        return self._connection.table(name)

    def rows(self, name: str, *columns: str) -> list[tuple]:
        return (
            self.table(name)
            .select(", ".join(f'"{column}"' for column in columns))
            .fetchall()
        )

    def assert_equals(self, name: str, df: DataFrame) -> None:
        """Assert that ``df`` matches the named statement's result, comparing only the columns in ``df``."""
        assert_same_rows(to_multiset(df), to_multiset(self.rows(name, *df.columns)))
