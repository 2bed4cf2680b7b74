"""An incremental link table that ingests new source rows without reprocessing the full history."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, isnull, when

from speclink.concurrency import run_in_parallel
from speclink.functions.hashing import null_safe_hash
from speclink.operators.checkpoints import materialize
from speclink.operators.joins import without_partner
from speclink.operators.key_sets import KeySet
from speclink.plans.intake import cleaning
from speclink.plans.linkage import links, rules
from speclink.plans.specimens import runs
from speclink.plans.specimens.table import ROW_ORDER, get_first_rows
from speclink.sources.keyed_table import KeyedTable
from speclink.sources.tables import write_table
from speclink.vocabulary import PATIENT_KEY


def with_blocking_keys(df: DataFrame) -> DataFrame:
    """Add a ``keys`` array to requests or specimens. Two rows must share a key to match any rule."""
    keys = array(*rules.blocking_keys().values(), null_safe_hash("mrn", *PATIENT_KEY))
    return df.withColumnRenamed("date_birth", "birth_date").withColumn("keys", keys)


def filter_history_by_batch_keys(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return history rows that share ``keys`` with the batch, once per shared key, without shuffling the history."""
    return KeySet.of(batch.select(explode("keys"))).keep(
        history.withColumn("key", explode("keys")), "key"
    )


def relinked(specimens: DataFrame, requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Recompute all links for a small, materialized set of specimens, given their orders and all requests.

    Both specimens and requests must have a ``keys`` column.
    """
    candidate_requests = filter_history_by_batch_keys(
        requests.select("record_id", *rules.FIELDS, "status_comment", "keys"), specimens
    )
    return links.linked_pairs(
        materialize(candidate_requests.drop("keys", "key")), orders, specimens
    )


@dataclass(frozen=True)
class LinkStore:
    """A directory holding the link table and, for each ingested batch, the cleaned columns and keys linkage needs."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> KeyedTable:
        """The table of graded pairs, keyed by record id and specimen id."""
        return KeyedTable(self.spark, f"{self.path}/links", links.PAIR_KEY)

    def take_in(
        self, lab_results: DataFrame, requests: DataFrame, portal_orders: DataFrame
    ) -> int:
        """Ingest raw rows and return the new version. The table then equals a full linkage of all ingested rows.

        A specimen's links don't depend on other specimens, so only specimens that the batch can affect are
        relinked, and only rows relevant to them are shuffled. Ingestion is idempotent. The batch is committed
        only once the links are written; after a failure, retry with the same batch.
        """
        version = self.table.next_version()
        specimen_details = cleaning.clean_details(
            get_first_rows(runs.measurements(lab_results))
        )
        batch = {
            "specimens": with_blocking_keys(
                specimen_details.select(*links.SPECIMEN_COLUMNS, *ROW_ORDER)
            ),
            "requests": with_blocking_keys(
                cleaning.prepare_requests_for_linking(requests).select(
                    *links.REQUEST_COLUMNS
                )
            ),
            "orders": cleaning.prepare_orders_for_linking(portal_orders).select(
                *links.PAIR_KEY, "status", "lwp_timestamp"
            ),
        }
        write_tasks = (
            partial(write_table, df, self._batch_path(name, version))
            for name, df in batch.items()
        )
        staged = dict(zip(batch, run_in_parallel(self.spark, *write_tasks)))
        if not version:
            pairs = links.linked_pairs(
                staged["requests"], staged["orders"], staged["specimens"]
            )
            self.table.apply(version, pairs.select(*links.GRADED_COLUMNS))
            return version

        history = {
            name: self.spark.read.schema(df.schema).parquet(
                *(self._batch_path(name, v) for v in range(version + 1))
            )
            for name, df in batch.items()
        }
        affected_dfs = (
            staged["specimens"],
            staged["orders"],
            filter_history_by_batch_keys(history["specimens"], staged["requests"]),
        )
        affected_ids = KeySet.of(*(df.select("lims_id") for df in affected_dfs))
        specimens = materialize(
            get_first_rows(affected_ids.keep(history["specimens"], "lims_id"))
        )
        pairs = relinked(
            specimens,
            history["requests"],
            affected_ids.keep(history["orders"], "lims_id"),
        )

        existing_pairs = self.table.read(lims_id=affected_ids)
        upserts = without_partner(
            pairs.select(*links.GRADED_COLUMNS),
            existing_pairs,
            [*links.PAIR_KEY, "rule_rank"],
        )
        self.table.merge(
            version,
            upserts,
            deletes=without_partner(existing_pairs, pairs, links.PAIR_KEY),
        )
        return version

    def changes(self, since: int) -> DataFrame:
        """Return every pair linked now or before version ``since``, with old and new confidence and change kind."""
        after = self.table.read()
        before = self.table.read(before=since) if since else after.filter("false")
        joined = before.selectExpr(
            *links.PAIR_KEY, "merge_confidence AS old_confidence"
        ).join(
            after.selectExpr(*links.PAIR_KEY, "merge_confidence AS new_confidence"),
            links.PAIR_KEY,
            "full",
        )
        change_kind = (
            when(isnull("old_confidence"), "inserted")
            .when(isnull("new_confidence"), "deleted")
            .when(expr("old_confidence <> new_confidence"), "updated")
            .otherwise("unchanged")
        )
        return joined.withColumn("change_kind", change_kind)

    def _batch_path(self, name: str, version: int) -> str:
        return f"{self.path}/{name}/{version:010d}"
