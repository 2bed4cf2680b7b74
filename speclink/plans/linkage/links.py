"""Link records to specimens by portal specimen id, by same-day rules, and finally by a date-window fallback."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    datediff,
    desc_nulls_last,
    equal_null,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    posexplode,
    sequence,
    unix_date,
    when,
)

from speclink.concurrency import run_in_parallel
from speclink.functions import controls
from speclink.functions.hashing import null_safe_hash
from speclink.operators.bitmaps import bitmap_prefilter, bitmap_anti_join
from speclink.operators.checkpoints import materialize
from speclink.operators.columns import pack_text, unpack_text
from speclink.operators.grouping import asc_nulls_last, first_per_key
from speclink.operators.hot_keys import (
    find_hot_keys,
    split_hot_keys,
    split_keys,
    replace_key_with_tile,
)
from speclink.operators.joins import join_on, never_broadcast, union_by_name
from speclink.operators.rows import filter_not_null, filter_without_pushdown
from speclink.plans.linkage import rules
from speclink.vocabulary import ENTRY_ERROR

PAIR_KEY = ["record_id", "lims_id"]
GRADED_COLUMNS = (*PAIR_KEY, "best_rule", "rule_rank", "merge_confidence")

# The columns that linkage reads from each side.
SPECIMEN_COLUMNS = ("lims_id", *rules.FIELDS)
REQUEST_COLUMNS = (
    "record_id",
    "date_collected",
    "mrn",
    "date_birth",
    "last_name",
    "first_name",
    "status_comment",
)

_PATIENT_MATCH_FIELDS = tuple(
    field for field in rules.FIELDS if field != "date_collected"
)
_PATIENT_TEXT_GROUPS = {"_patient": ("last_name", "first_name", "mrn")}


def get_request_versions(requests: DataFrame) -> DataFrame:
    """Return the distinct match field combinations for each record id, using the specimen column names.

    Deduplicating here keeps later joins from multiplying duplicate rows.
    """
    versions = requests.withColumnRenamed("date_birth", "birth_date").select(
        "record_id", *rules.FIELDS
    )
    deduplicated = pack_text(
        filter_not_null(versions, "record_id"), _PATIENT_TEXT_GROUPS
    ).distinct()
    return unpack_text(deduplicated, _PATIENT_TEXT_GROUPS).select(*versions.columns)


def get_linkable_requests(requests: DataFrame) -> DataFrame:
    """Return the request versions eligible for linkage. Entry errors are excluded; cancelled requests are kept."""
    return get_request_versions(
        filter_without_pushdown(
            requests, ~equal_null("status_comment", lit(ENTRY_ERROR))
        )
    )


def portal_links(orders: DataFrame, specimens: DataFrame) -> DataFrame:
    """Link orders to existing specimens by specimen id, keeping the latest order status for each pair."""
    order_pairs = filter_not_null(
        orders.select(*PAIR_KEY, col("status").alias("portal_status"), "lwp_timestamp"),
        *PAIR_KEY,
    )
    latest_first = [desc_nulls_last("lwp_timestamp"), *asc_nulls_last("portal_status")]
    matched_pairs = join_on(
        order_pairs,
        never_broadcast(specimens.select("lims_id")),
        ["lims_id"],
        "left_semi",
    )
    return first_per_key(matched_pairs, PAIR_KEY, latest_first)


def by_blocking_key(df: DataFrame) -> DataFrame:
    """Explode request versions or specimens into one row per blocking ``key``, with its index in ``key_no``."""
    keys = rules.blocking_keys()
    return df.select(
        "*",
        posexplode(array(*(keys[name] for name in rules.RULES_BY_KEY))).alias(
            "key_no", "key"
        ),
    )


def link_on_blocking_keys(
    keyed_requests: DataFrame, keyed_specimens: DataFrame
) -> DataFrame:
    """Compute ``rule_links`` for requests and specimens already exploded with ``by_blocking_key``.

    Each row is shuffled with only the values that its key's rules compare. The hashed key doesn't compress,
    so it is recomputed from those values instead of being shuffled.
    """
    sides = split_hot_keys(keyed_requests, keyed_specimens, "key", *PAIR_KEY)
    requests, specimens = (
        replace_key_with_tile(side, "key").withColumns(rules.compared_values())
        for side in sides
    )
    join_condition = [
        rules.row_blocking_key("request") == rules.row_blocking_key("specimen"),
        expr("request.tile = specimen.tile"),
    ]
    candidates = requests.alias("request").join(
        never_broadcast(specimens).alias("specimen"), join_condition
    )
    rule_applies = {
        name: rules.is_row_for_key(key, "request.key_no")
        & rules.is_row_for_key(key, "specimen.key_no")
        for key, rule_names in rules.RULES_BY_KEY.items()
        for name in rule_names
    }
    rule_bits = {rule: 2**index for index, rule in enumerate(rules.SAME_DAY_RULES)}
    match_bitmask = sum(
        when(rule_applies[rule.name] & rule.is_met(), bit).otherwise(0)
        for rule, bit in rule_bits.items()
    )
    pairs = (
        candidates.groupBy(*PAIR_KEY)
        .agg(bit_or(match_bitmask).alias("met"))
        .filter("met > 0")
    )
    flags = (
        col("met").bitwiseAND(bit).eqNullSafe(bit).alias(rule.flag)
        for rule, bit in rule_bits.items()
    )
    return pairs.select(*PAIR_KEY, *flags)


def rule_links(requests: DataFrame, specimens: DataFrame) -> DataFrame:
    """Return every request-specimen pair that matches a same-day rule, with a flag per rule.

    A single equi-join on the blocking keys covers all seven rules. Hot keys, such as a patient or placeholder
    with thousands of requests or specimens on one day, are split across tasks.
    """
    sides = get_linkable_requests(requests), specimens.select(*SPECIMEN_COLUMNS)
    return link_on_blocking_keys(*map(by_blocking_key, sides))


def build_direct_links(
    requests: DataFrame, orders: DataFrame, specimens: DataFrame
) -> DataFrame:
    """Combine portal links and same-day rule links into one row per pair."""
    portal_pairs = portal_links(orders, specimens).withColumn(
        rules.PORTAL_RULE.flag, lit(True)
    )
    return portal_pairs.join(rule_links(requests, specimens), PAIR_KEY, "full")


def _date_bucket(days: int, offset_days: int = 0) -> Column:
    return floor((unix_date("date_collected") + offset_days) / (2 * days + 1))


def _key_requests_by_window(requests: DataFrame, days: int) -> DataFrame:
    """Return linkable request versions that have a date, with a join ``key`` hashed from patient and date bucket."""
    dated_requests = filter_not_null(get_linkable_requests(requests), "date_collected")
    keyed_requests = dated_requests.withColumn(
        "key", null_safe_hash(_date_bucket(days), *_PATIENT_MATCH_FIELDS)
    )
    return keyed_requests.withColumnRenamed("date_collected", "date_requested")


def _key_specimens_by_window(specimens: DataFrame, days: int) -> DataFrame:
    """Return patient specimens with their date-window join ``key``.

    Date buckets are as wide as the window, so a specimen gets a row for each of the one or two its window overlaps.
    """
    return (
        specimens.select(*SPECIMEN_COLUMNS)
        .filter(
            isnotnull("date_collected")
            & ~controls.has_no_patient_name()
            & ~controls.is_validation_sample()
        )
        .withColumn(
            "key",
            explode(sequence(_date_bucket(days, -days), _date_bucket(days, days))),
        )
        .withColumn("key", null_safe_hash("key", *_PATIENT_MATCH_FIELDS))
    )


def _find_hot_window_keys(
    requests: DataFrame, specimens: DataFrame, days: int = rules.DATE_WINDOW_DAYS
) -> pa.Table:
    """Estimate hot keys for the date-window join. Uses all specimens, so it need not wait for the direct links."""
    return find_hot_keys(
        _key_requests_by_window(requests, days),
        _key_specimens_by_window(specimens, days),
        "key",
        *PAIR_KEY,
    )


def build_date_window_links(
    requests: DataFrame,
    specimens: DataFrame,
    direct: DataFrame,
    days: int = rules.DATE_WINDOW_DAYS,
    hot_keys: pa.Table | None = None,
) -> DataFrame:
    """Link specimens without a ``direct`` link to the same patient's requests within ``days`` days.

    Joining on date buckets avoids comparing a specimen with a frequently tested patient's entire history.
    ``day_gap`` is the specimen date minus the nearest request date, with ties resolved to the lower gap.
    ``hot_keys`` are split across tasks, and are estimated here if not provided. Few specimens remain
    unlinked, so a bitmap prefilter removes most requests without a shuffle.
    """
    hot_keys = (
        _find_hot_window_keys(requests, specimens, days)
        if hot_keys is None
        else hot_keys
    )
    unlinked_specimens = _key_specimens_by_window(
        bitmap_anti_join(specimens, direct, "lims_id"), days
    )
    renamed_requests = requests.withColumnRenamed("date_birth", "birth_date")
    candidate_requests = bitmap_prefilter(
        renamed_requests,
        null_safe_hash(_date_bucket(days), *_PATIENT_MATCH_FIELDS),
        unlinked_specimens.select("key"),
    )
    split_requests, split_specimens = split_keys(
        _key_requests_by_window(candidate_requests, days),
        unlinked_specimens,
        "key",
        hot_keys,
    )
    candidates = join_on(
        split_requests,
        never_broadcast(split_specimens),
        ["key", *_PATIENT_MATCH_FIELDS],
    )
    gaps = candidates.withColumn(
        "day_gap", datediff("date_collected", "date_requested")
    )
    nearest_gap = expr(
        "min_by(day_gap, 2 * abs(day_gap) + int(day_gap > 0)) AS day_gap"
    )
    return gaps.filter(F.abs("day_gap") <= days).groupBy(*PAIR_KEY).agg(nearest_gap)


def linked_pairs(
    requests: DataFrame, orders: DataFrame, specimens: DataFrame
) -> DataFrame:
    """Return all links with a flag per rule, the strongest rule's confidence grade, and any portal status.

    Links are many-to-many; a stronger link never replaces a weaker one. The result is materialized, so it is cheap
    to reuse. Requests and specimens are read more than once and should also be materialized.
    """
    direct_links, hot_window_keys = run_in_parallel(
        specimens.sparkSession,
        lambda: materialize(build_direct_links(requests, orders, specimens)),
        lambda: _find_hot_window_keys(requests, specimens),
    )
    window_links = materialize(
        build_date_window_links(
            requests, specimens, direct_links, hot_keys=hot_window_keys
        )
    )
    pairs = union_by_name(
        direct_links,
        window_links.select(*PAIR_KEY, lit(True).alias(rules.DATE_WINDOW_RULE.flag)),
    )
    flagged_pairs = pairs.fillna(False, subset=[rule.flag for rule in rules.RULES])
    return flagged_pairs.withColumn("rule_rank", rules.best_rule_rank()).withColumns(
        rules.grade_columns()
    )


def unmatched_specimens(specimens: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return patient specimens with no link. Controls are excluded because they have no request."""
    is_control = (
        controls.has_no_patient_name()
        | controls.is_proficiency_test()
        | controls.is_validation_sample()
    )
    return bitmap_anti_join(specimens.filter(~is_control), pairs, "lims_id")


def unmatched_requests(requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return active requests with no linked specimen, preserving duplicates."""
    return bitmap_anti_join(
        requests.filter("status_comment IS NULL"), pairs, "record_id"
    )
