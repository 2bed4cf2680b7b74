"""Build the derived tables from a directory of source tables. Entry point for both queries and jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from speclink.concurrency import run_in_parallel
from speclink.defaults import RUN_TIME
from speclink.operators.checkpoints import (
    should_bucket,
    materialize,
    materialize_bucketed,
)
from speclink.operators.columns import require_columns
from speclink.plans.intake import cleaning
from speclink.plans.linkage import links
from speclink.plans.master import assembly, patients
from speclink.plans.specimens import runs, table
from speclink.sources import editions, files
from speclink.sources.schemas import (
    CANCELLATIONS,
    CODE_LABELS,
    LAB_RESULTS,
    PORTAL_ORDERS,
    REQUESTS,
    Source,
)
from speclink.sources.sizing import get_session_for_size
from speclink.sources.tables import latest_source_path, read_column_map, read_source


@dataclass(frozen=True)
class Linkage:
    """Record linkage inputs (cleaned requests, orders and specimens, all cheap to re-read) and their outputs."""

    requests: DataFrame
    orders: DataFrame
    specimens: DataFrame

    @cached_property
    def pairs(self) -> DataFrame:
        """All linked pairs, materialized on first access."""
        return links.linked_pairs(self.requests, self.orders, self.specimens)

    @cached_property
    def patient_ids(self) -> DataFrame:
        """The assigned patient ids, materialized on first access."""
        return patients.patient_ids(self.specimens)

    def prepare_master(self) -> None:
        """Compute the linked pairs and patient ids in parallel."""
        run_in_parallel(
            self.specimens.sparkSession, lambda: self.pairs, lambda: self.patient_ids
        )

    def unmatched_requests(self) -> DataFrame:
        """Return active requests that have no link."""
        return links.unmatched_requests(self.requests, self.pairs)

    def unmatched_specimens(self) -> DataFrame:
        """Return patient specimens that have no link."""
        return links.unmatched_specimens(self.specimens, self.pairs)

    def master_rows(self) -> DataFrame:
        """Return the master rows with all request and specimen columns."""
        return assembly.master_rows(self.pairs, self.requests, self.specimens)

    def numbered_master_rows(self) -> DataFrame:
        """Return the master rows with their ``covid_id``."""
        self.prepare_master()
        return patients.numbered_master_rows(
            self.pairs, self.requests, self.specimens, self.patient_ids
        )

    def master(
        self, code_labels: DataFrame, run_time: datetime, patient_ids: bool = True
    ) -> DataFrame:
        """Build the typed master table. ``patient_ids=False`` omits ``covid_id`` and skips patient id assignment."""
        rows = self.numbered_master_rows() if patient_ids else self.master_rows()
        return assembly.build_typed_master(rows, code_labels, run_time)


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of the sources in a data directory; tables ingested later are not visible."""

    spark: SparkSession
    data_dir: str
    _editions: list[str] = field(default_factory=list, init=False, repr=False)

    def __post_init__(self) -> None:
        self._editions.extend(editions.iter_published(self.spark, self.data_dir))

    @cached_property
    def session(self) -> SparkSession:
        """The session used to read the sources, so that downstream shuffles are tuned to the input size."""
        growing_sources = (LAB_RESULTS, REQUESTS, PORTAL_ORDERS, CANCELLATIONS)
        paths = (
            latest_source_path(self.spark, self.data_dir, source, self._editions)
            for source in growing_sources
        )
        return get_session_for_size(
            self.spark, sum(files.total_size(self.spark, path) for path in paths)
        )

    def read(self, source: Source) -> DataFrame:
        """Read a raw source table."""
        return read_source(self.session, self.data_dir, source, self._editions)

    def export_headings(self) -> dict[str, str]:
        """Return the mapping of master columns to export headers, validating that every column has one."""
        headers = read_column_map(self.spark, self.data_dir, "export")
        require_columns(assembly.EXPORT_COLUMNS, headers, "The column map 'export'")
        return headers

    def requests(self) -> DataFrame:
        """Return the cleaned registry requests with cancellations applied."""
        return cleaning.clean_requests(self.read(REQUESTS), self.read(CANCELLATIONS))

    def request_identities(self) -> DataFrame:
        """Return only the request columns needed for linkage, which avoids reading the cancellations."""
        return cleaning.prepare_requests_for_linking(self.read(REQUESTS)).select(
            *links.REQUEST_COLUMNS
        )

    def orders(self) -> DataFrame:
        """Return the cleaned portal orders."""
        return cleaning.clean_orders(self.read(PORTAL_ORDERS))

    def order_claims(self) -> DataFrame:
        """Return the cleaned portal orders that reference a specimen."""
        return cleaning.prepare_orders_for_linking(self.read(PORTAL_ORDERS))

    def measurements(self) -> DataFrame:
        """Return the lab rows that have a specimen id, with run numbers."""
        return runs.measurements(self.read(LAB_RESULTS))

    def specimens(self) -> DataFrame:
        """Build the wide specimen table."""
        return table.wide_specimens(self.read(LAB_RESULTS))

    def stored_specimens(self, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Materialize the given specimen columns, bucketing a large table to avoid a shuffle when joining to links."""
        specimens = self.specimens().select(*columns)
        return (
            materialize_bucketed(specimens, "lims_id")
            if self.has_many_specimens
            else materialize(specimens)
        )

    @cached_property
    def has_many_specimens(self) -> bool:
        """Whether ``stored_specimens`` buckets its output."""
        return should_bucket(self.read(LAB_RESULTS))

    def reportable_specimens(self) -> DataFrame:
        """Return the specimens included in reports."""
        return table.reportable_specimens(self.specimens())

    def linkage(
        self,
        specimen_columns: Sequence[str] = links.SPECIMEN_COLUMNS,
        request_columns: Sequence[str] | None = None,
    ) -> Linkage:
        """Clean the requests and specimens and materialize the given columns; ``["*"]`` selects all columns.

        By default only the columns used by the matching rules are selected, and cancellations are not applied.
        """

        def select_requests() -> DataFrame:
            return (
                self.requests().select(*request_columns)
                if request_columns
                else self.request_identities()
            )

        inputs = run_in_parallel(
            self.spark,
            lambda: materialize(select_requests()),
            self.order_claims,
            lambda: self.stored_specimens(specimen_columns),
        )
        return Linkage(*inputs)

    def master_linkage(self, more_specimen_columns: Sequence[str] = ()) -> Linkage:
        """Build a linkage with all columns required by the formatted master table, plus ``more_specimen_columns``."""
        specimen_columns = list(
            dict.fromkeys((*assembly.SPECIMEN_COLUMNS, *more_specimen_columns))
        )
        return self.linkage(specimen_columns, assembly.REQUEST_COLUMNS)

    def master(
        self, run_time: datetime = RUN_TIME, patient_ids: bool = True
    ) -> DataFrame:
        """Return the master table formatted as text, with or without ``covid_id``."""
        return assembly.format_as_text(
            self.master_linkage().master(self.read(CODE_LABELS), run_time, patient_ids)
        )

    def reportable_master(self, patient_ids: bool = True) -> DataFrame:
        """Return the master rows included in reports."""
        return assembly.reportable_master(
            self.master_linkage().master(self.read(CODE_LABELS), RUN_TIME, patient_ids)
        )
