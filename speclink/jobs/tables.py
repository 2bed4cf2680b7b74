"""Tables that a build publishes for downstream jobs, laid out for partition pruning and data skipping.

The specimen and master tables are partitioned by month received and sorted by specimen. The master keeps native
nulls, dates and numeric ids to allow predicate pushdown in reports; it is converted to text only for export.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from speclink.functions.controls import counts_in_reports
from speclink.plans.specimens.table import reportable_specimens
from speclink.sources import editions
from speclink.sources.tables import read_table, write_table

SPECIMEN_TABLE = "wide_specimens"
ORDER_TABLE = "clean_orders"
MASTER_TABLE = "master_build"
PATIENT_TABLE = "patient_ids"

_MONTH_COLUMN = "month_received"
_SORT_KEYS = {SPECIMEN_TABLE: "lims_id", MASTER_TABLE: "specimen_number"}


@dataclass(frozen=True)
class BuildTables:
    """Reader and writer for one version of the build's tables, stored in the ``edition`` directory."""

    spark: SparkSession
    edition: str
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def latest(cls, spark: SparkSession, tables_dir: str) -> BuildTables:
        """Return the tables from the latest successful build or update in ``tables_dir``."""
        version_dir = next(editions.iter_published(spark, tables_dir), None)
        if version_dir is None:
            raise FileNotFoundError(
                f"No build has published its tables in {tables_dir}"
            )
        return cls(spark, version_dir)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table to an unpublished version and return the stored table."""
        path = f"{self.edition}/{name}"
        if name in _SORT_KEYS:
            with_month_df = df.withColumn(
                _MONTH_COLUMN,
                expr("ifnull(year(date_received) * 100 + month(date_received), 0)"),
            )
            sorted_df = with_month_df.sortWithinPartitions(
                _MONTH_COLUMN, _SORT_KEYS[name]
            )
            self._opened[name] = write_table(
                sorted_df, path, partition_by=_MONTH_COLUMN
            )
        else:
            self._opened[name] = write_table(df, path)
        return self.read(name)

    def read(
        self, name: str, received_range: tuple[date, date] | None = None
    ) -> DataFrame:
        """Read a table, optionally filtering ``date_received`` to the inclusive ``received_range``."""
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, f"{self.edition}/{name}")
        df = self._opened[name]
        if received_range:
            month_range = (day.year * 100 + day.month for day in received_range)
            df = df.filter(
                col(_MONTH_COLUMN).between(*month_range)
                & col("date_received").between(*received_range)
            )
        return df.drop(_MONTH_COLUMN)

    def reportable_specimens(
        self, received_range: tuple[date, date] | None = None
    ) -> DataFrame:
        """Return the specimens included in reports."""
        return reportable_specimens(self.read(SPECIMEN_TABLE, received_range))

    def reportable_master(self) -> DataFrame:
        """Return the master rows included in reports."""
        return self.read(MASTER_TABLE).filter(counts_in_reports(str.upper))
