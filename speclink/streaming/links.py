"""Streaming record linkage and portal order status tracking."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from speclink.operators.checkpoints import materialize
from speclink.operators.joins import union_by_name
from speclink.operators.key_sets import KeySet
from speclink.operators.rows import filter_not_null
from speclink.plans.intake.cleaning import (
    clean_orders,
    prepare_orders_for_linking,
    prepare_requests_for_linking,
)
from speclink.plans.linkage import links, rules
from speclink.plans.linkage.links import PAIR_KEY, REQUEST_COLUMNS, SPECIMEN_COLUMNS
from speclink.sources.keyed_table import KeyedTable
from speclink.streaming.runner import record_first_sightings, start, upsert_batch


def open_order_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Open the table maintained by ``start_order_status_stream``."""
    return KeyedTable(spark, f"{job_dir}/order_status", ["record_id"])


def start_order_status_stream(
    portal_orders: DataFrame, job_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each portal order's latest state and row count. Late-arriving stale rows don't overwrite newer state."""
    # The latest timestamp sorts first. Ties are broken by status, then specimen ID, ascending; nulls always sort last.
    latest = expr("""min_by(
            struct(status, lims_id, lwp_timestamp),
            struct(
                isnull(lwp_timestamp), TIMESTAMP_NTZ '1970-01-01' - lwp_timestamp,
                isnull(status), status,
                isnull(lims_id), lims_id
            )
        ) AS latest""")
    orders = clean_orders(portal_orders).filter("record_id IS NOT NULL")
    order_states = orders.groupBy("record_id").agg(latest, count("*").alias("n_rows"))
    table = open_order_table(portal_orders.sparkSession, job_dir)
    return start(
        order_states.select("record_id", "latest.*", "n_rows"),
        partial(upsert_batch, table),
        job_dir,
        trigger_interval,
    )


def open_portal_link_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Open the table that ``start_portal_link_stream`` appends to. Each version holds one micro-batch's new links."""
    return KeyedTable(spark, f"{job_dir}/portal_links", PAIR_KEY, append_only=True)


def start_portal_link_stream(
    portal_orders: DataFrame,
    lab_results: DataFrame,
    job_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Emit each portal link once, in the first micro-batch by which both the order and its specimen have arrived.

    A state table stores deduplicated claims (order-specimen pairs) and specimens (rows with a null record ID).
    They are matched with batch joins against that table, so a skewed specimen ID can be split across tasks;
    a stream-stream join would keep all of that ID's orders in a single task's state.
    """
    spark = portal_orders.sparkSession
    state_table = KeyedTable(spark, f"{job_dir}/sightings", PAIR_KEY, append_only=True)
    link_table = open_portal_link_table(spark, job_dir)

    def match_claims(claims: DataFrame, specimens: DataFrame) -> DataFrame:
        specimen_ids = specimens.filter("record_id IS NULL").select("lims_id")
        return (
            claims.filter("record_id IS NOT NULL")
            .join(specimen_ids, "lims_id")
            .select(*PAIR_KEY)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df, existing_df = record_first_sightings(state_table, batch_df, batch_id)
        link_table.apply(
            batch_id,
            union_by_name(
                match_claims(new_df, union_by_name(new_df, existing_df)),
                match_claims(existing_df, new_df),
            ),
        )

    claims = filter_not_null(
        prepare_orders_for_linking(portal_orders).select(*PAIR_KEY), *PAIR_KEY
    )
    specimens = lab_results.select("lims_id").dropna()
    return start(
        union_by_name(claims, specimens), process_batch, job_dir, trigger_interval
    )


def open_request_link_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Open the table maintained by ``start_request_link_stream``."""
    return KeyedTable(spark, f"{job_dir}/request_links", PAIR_KEY)


def start_request_link_stream(
    requests: DataFrame,
    specimens: DataFrame,
    job_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Link streaming requests to a static specimen table using the same-day rules.

    A later version of a request updates an existing pair only if it improves the rule rank. The specimens'
    blocking keys are computed once, when the job starts.
    """
    table = open_request_link_table(requests.sparkSession, job_dir)
    specimen_keys = materialize(
        links.by_blocking_key(specimens.select(*SPECIMEN_COLUMNS))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        request_keys = materialize(
            links.by_blocking_key(links.get_linkable_requests(batch_df))
        )
        pairs = links.link_on_blocking_keys(
            request_keys,
            KeySet.of(request_keys.select("key")).keep(specimen_keys, "key"),
        )
        pairs = pairs.withColumn(
            "rule_rank", rules.best_rule_rank(rules.SAME_DAY_RULES)
        )
        if batch_id:
            existing_links = table.read(
                before=batch_id, record_id=KeySet.of(request_keys.select("record_id"))
            )
            stored_ranks = existing_links.selectExpr(
                *PAIR_KEY, "rule_rank AS stored_rank"
            )
            pairs = pairs.join(stored_ranks, PAIR_KEY, "left").filter(
                "coalesce(rule_rank < stored_rank, true)"
            )
        table.apply(
            batch_id,
            pairs.select(*PAIR_KEY, "rule_rank").withColumns(rules.grade_columns()),
        )

    return start(
        prepare_requests_for_linking(requests).select(*REQUEST_COLUMNS),
        process_batch,
        job_dir,
        trigger_interval,
    )
