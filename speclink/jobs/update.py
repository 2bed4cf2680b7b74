"""Incrementally update a build's tables with new source rows, and list the master rows to insert and delete.

Only the specimens and requests that the new rows can affect are relinked and reassembled. All other rows are
copied unchanged into the next edition, preserving their patient ids and link times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from datetime import datetime
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, lower

from speclink.concurrency import run_in_parallel
from speclink.functions.hashing import null_safe_hash
from speclink.functions.identity import record_number
from speclink.functions.text import trim_blanks
from speclink.jobs.tables import (
    MASTER_TABLE,
    ORDER_TABLE,
    PATIENT_TABLE,
    SPECIMEN_TABLE,
    BuildTables,
)
from speclink.operators.checkpoints import materialize
from speclink.operators.joins import union_by_name, anti_join_nullable_key
from speclink.operators.key_sets import KeySet
from speclink.plans.intake import cleaning
from speclink.plans.linkage.store import (
    relinked,
    filter_history_by_batch_keys,
    with_blocking_keys,
)
from speclink.plans.master import assembly, extracts, outputs, patients
from speclink.plans.snapshot import Snapshot
from speclink.plans.specimens.table import wide_specimens
from speclink.sources import editions, files
from speclink.sources.schemas import (
    CANCELLATIONS,
    CODE_LABELS,
    LAB_RESULTS,
    PORTAL_ORDERS,
    REQUESTS,
)
from speclink.sources.tables import read_table, source_path, write_table

INCREMENTAL_SOURCES = (LAB_RESULTS, REQUESTS, PORTAL_ORDERS, CANCELLATIONS)
CHANGES_TABLE = "master_changes"

Sources = Mapping[str, DataFrame]


def _delivery_marker_name(delivery: Sources) -> str:
    """Return a marker file name from the delivery's content hash, independent of row order and file layout."""
    checksums = [
        df.agg(
            lit(name).alias("source"),
            F.sum(null_safe_hash(*df.columns).cast("decimal(38)")).alias("sum"),
        )
        for name, df in delivery.items()
    ]
    return f"_DELIVERY-{hashlib.sha256(repr(sorted(union_by_name(*checksums).collect())).encode()).hexdigest()}"


def _write_specimens_and_orders(
    old: BuildTables, new: BuildTables, history: Sources, delivery: Sources
) -> KeySet:
    """Write the specimen and portal order tables, and return the ids of specimens with new lab rows or orders."""
    updated_ids = KeySet.of(delivery[LAB_RESULTS.name].select("lims_id"))
    orders = delivery[PORTAL_ORDERS.name]
    specimens = wide_specimens(updated_ids.keep(history[LAB_RESULTS.name], "lims_id"))
    return run_in_parallel(
        new.spark,
        lambda: KeySet.of(updated_ids.values, orders.select("lims_id")),
        lambda: new.write(
            SPECIMEN_TABLE,
            union_by_name(
                updated_ids.drop(old.read(SPECIMEN_TABLE), "lims_id"), specimens
            ),
        ),
        lambda: new.write(
            ORDER_TABLE,
            union_by_name(old.read(ORDER_TABLE), cleaning.clean_orders(orders)),
        ),
    )[0]


def _write_tables(
    old: BuildTables,
    new: BuildTables,
    history: Sources,
    delivery: Sources,
    code_labels: DataFrame,
    run_time: datetime,
) -> None:
    changed_ids = _write_specimens_and_orders(old, new, history, delivery)
    master = old.read(MASTER_TABLE)
    raw_ids = union_by_name(
        *(
            delivery[source.name].select("record_id")
            for source in (REQUESTS, CANCELLATIONS)
        )
    )
    delivered_record_ids = KeySet.of(
        raw_ids.select(record_number(lower(trim_blanks("record_id"))))
    )
    new_requests = with_blocking_keys(
        cleaning.prepare_requests_for_linking(delivery[REQUESTS.name])
    )

    # Rebuild every master row for these specimens.
    affected_ids = KeySet.of(
        changed_ids.values,
        filter_history_by_batch_keys(
            with_blocking_keys(new.read(SPECIMEN_TABLE)), new_requests
        ).select("lims_id"),
        delivered_record_ids.keep(master, "record_number").select("specimen_number"),
    )
    specimens = materialize(
        affected_ids.keep(new.read(SPECIMEN_TABLE), "lims_id").select(
            *assembly.SPECIMEN_COLUMNS
        )
    )
    all_requests = with_blocking_keys(
        cleaning.prepare_requests_for_linking(history[REQUESTS.name])
    )
    pairs = relinked(
        with_blocking_keys(specimens),
        all_requests,
        affected_ids.keep(new.read(ORDER_TABLE), "lims_id"),
    )

    # Also rebuild request-only rows whose record is in the delivery, gained or lost a link, or has a null number.
    with_specimen = master.filter("specimen_number IS NOT NULL")
    request_only = master.filter("specimen_number IS NULL")
    affected = affected_ids.keep(master, "specimen_number")
    unaffected = affected_ids.drop(with_specimen, "specimen_number")
    record_ids = KeySet.of(
        delivered_record_ids.values,
        pairs.select("record_id"),
        affected.select("record_number"),
    )

    def filter_affected_records(df: DataFrame, key: str) -> DataFrame:
        return union_by_name(record_ids.keep(df, key), df.filter(isnull(key)))

    registry = cleaning.clean_requests(
        history[REQUESTS.name], history[CANCELLATIONS.name]
    )
    requests = filter_affected_records(
        materialize(registry.select(*assembly.REQUEST_COLUMNS)), "record_id"
    )
    ids = new.write(
        PATIENT_TABLE, patients.add_new_patient_ids(old.read(PATIENT_TABLE), specimens)
    )
    numbered = patients.numbered_master_rows(
        pairs, requests, specimens, patients.filter_ids_for_specimens(ids, specimens)
    )
    rebuilt = materialize(assembly.build_typed_master(numbered, code_labels, run_time))
    updated = union_by_name(
        rebuilt.filter("specimen_number IS NOT NULL"),
        anti_join_nullable_key(
            rebuilt.filter("specimen_number IS NULL"),
            record_ids.keep(unaffected, "record_number"),
            "record_number",
        ),
    )

    stale = union_by_name(
        affected, filter_affected_records(request_only, "record_number")
    )
    unchanged = union_by_name(
        unaffected,
        record_ids.drop(
            request_only.filter("record_number IS NOT NULL"), "record_number"
        ),
    )
    run_in_parallel(
        new.spark,
        lambda: new.write(MASTER_TABLE, union_by_name(unchanged, updated)),
        lambda: new.write(
            CHANGES_TABLE,
            extracts.diff_masters(
                assembly.format_as_text(stale), assembly.format_as_text(updated)
            ),
        ),
    )


def run(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str,
    delivery_dir: str,
    run_time: datetime,
) -> dict[str, DataFrame]:
    """Ingest the new rows of the four source tables in ``delivery_dir``, and write the changes as CSV.

    ``tables_dir`` is the build's output directory, and ``data_dir`` must still contain the sources it was built from.
    The tables are published atomically, along with a copy of the delivery for later updates to read.
    The job is idempotent: a delivery already ingested since the last build only has its changes exported again.
    """
    base = Snapshot(spark, data_dir)
    old = BuildTables.latest(spark, tables_dir)
    headings = base.export_headings()
    code_labels = base.read(CODE_LABELS)
    delivery = {
        source.name: Snapshot(spark, delivery_dir).read(source)
        for source in INCREMENTAL_SOURCES
    }
    published = editions.iter_published(spark, tables_dir)
    update_paths = list(
        takewhile(
            lambda path: files.exists(spark, f"{path}/{CHANGES_TABLE}"), published
        )
    )

    marker = _delivery_marker_name(delivery)
    edition = next(
        (path for path in update_paths if files.exists(spark, f"{path}/{marker}")), None
    )
    if edition is None:
        with editions.new_edition(spark, tables_dir) as edition:
            copy_tasks = (
                partial(
                    write_table, delivery[source.name], source_path(edition, source)
                )
                for source in INCREMENTAL_SOURCES
            )
            run_in_parallel(spark, *copy_tasks)
            snapshots = [
                base,
                *(Snapshot(spark, path) for path in (*update_paths, edition)),
            ]
            history = {
                source.name: union_by_name(
                    *(snapshot.read(source) for snapshot in snapshots)
                )
                for source in INCREMENTAL_SOURCES
            }
            _write_tables(
                old,
                BuildTables(spark, edition),
                history,
                delivery,
                code_labels,
                run_time,
            )
            files.touch(spark, f"{edition}/{marker}")
    return {
        CHANGES_TABLE: outputs.write_changes(
            read_table(spark, f"{edition}/{CHANGES_TABLE}"), tables_dir, headings
        )
    }
