"""Cast and clean the raw sources so that patient identity fields are consistent across them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    datediff,
    expr,
    get,
    isnull,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    when,
)

from speclink.functions import identity
from speclink.functions.controls import has_no_identity
from speclink.functions.dates import exact_timestamp, leading_date
from speclink.functions.text import lookup_value, trim_blanks, trim_white_space
from speclink.operators.bitmaps import left_join_sparse
from speclink.operators.checkpoints import materialize
from speclink.operators.columns import map_text_columns, text_columns, trim_and_nullify
from speclink.operators.grouping import asc_nulls_last, first_per_key
from speclink.operators.joins import union_by_name, anti_join_nullable_key
from speclink.operators.rows import drop_empty_rows
from speclink.sources.schemas import (
    CANCELLATIONS,
    LAB_DATES,
    LAB_RESULTS,
    PORTAL_ORDERS,
    REQUESTS,
    SHARED_QUESTIONS,
    Source,
)
from speclink.vocabulary import ASSAYS, ENTRY_ERROR, WASTEWATER

# Cancellation list codes that mark a request as withdrawn.
CANCEL_CODES = {"c": "cancelled", "se": "sent elsewhere"}

# Spellings of a positive result used by the RT-PCR assay, and the canonical value they map to.
POSITIVE_SPELLINGS = ("positive", "presumptive positive 2019-ncov")
POSITIVE_STANDARD = "positive 2019-ncov"

# Each lab row holds one measurement plus specimen details, which are repeated on every row for that specimen.
MEASUREMENT_COLUMNS = ("lims_subsample_id", "analyte_name", "test_result")
DETAIL_COLUMNS = (
    "test_name",
    "status",
    "date_collected",
    "date_received",
    "date_approved",
    "mrn",
    "last_name",
    "first_name",
    "birth_date",
    "sex",
    "county",
    "city",
    "specimen_source",
    "submitter_name",
    "lims_submitter_id",
)


def filled_rows(df: DataFrame, source: Source) -> DataFrame:
    """Trim strings, convert empty strings and the source's null tokens to null, and drop empty rows."""
    return drop_empty_rows(
        trim_and_nullify(df, source.null_tokens), source.content_columns
    )


def get_cancelled_records(cancellations: DataFrame) -> DataFrame:
    """The ids that were cancelled or sent elsewhere. Only an id's first entry in the list counts."""
    first_entries = first_per_key(
        filled_rows(cancellations, CANCELLATIONS),
        ["record_id"],
        asc_nulls_last("row_no"),
    )
    comment = lookup_value(lower("status_comment"), CANCEL_CODES)
    return first_entries.select("record_id", comment.alias("status_comment")).dropna(
        subset="status_comment"
    )


def _standardise_requests(forms: DataFrame) -> DataFrame:
    return map_text_columns(forms, lower).withColumns(
        {
            "record_id": identity.record_number("record_id"),
            "covid19_timestamp": exact_timestamp("covid19_timestamp"),
            **identity.clean_identity_fields("request"),
            "status_comment": coalesce(
                when(has_no_identity("date_birth"), ENTRY_ERROR), "status_comment"
            ),
        }
    )


def _has_form_without_id(requests: DataFrame) -> bool:
    """Return whether any non-empty form has a null id.

    Forms with a last name are checked first, to avoid scanning all columns where possible.
    """
    named_forms = trim_and_nullify(
        requests.select("record_id", "last_name"), REQUESTS.null_tokens
    ).dropna(subset="last_name")
    return not (
        named_forms.filter("record_id IS NULL").isEmpty()
        and filled_rows(requests, REQUESTS).filter("record_id IS NULL").isEmpty()
    )


def clean_requests(requests: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Cast and standardise the registry, setting ``status_comment`` on forms that aren't active requests.

    Cancellations are joined on the id as entered, before it is parsed. A cancelled id missing from the registry
    becomes a row without patient data, so that it still appears in the master table. A cancellation with a
    null id applies to all forms with a null id.
    """
    forms = filled_rows(requests, REQUESTS).drop("survey_identifier")
    cancelled = materialize(get_cancelled_records(cancellations))
    # A form with an id can't be empty, so only the id column needs to be read to find the existing ids.
    ids = trim_and_nullify(requests.select("record_id"), REQUESTS.null_tokens).dropna()
    unmatched = anti_join_nullable_key(cancelled, ids, "record_id")
    joined = left_join_sparse(forms, cancelled, "record_id")
    if (
        null_id_entry := cancelled.filter("record_id IS NULL").first()
    ) and _has_form_without_id(requests):
        comment = when(isnull("record_id"), null_id_entry.status_comment).otherwise(
            col("status_comment")
        )
        joined = joined.withColumn("status_comment", comment)
        unmatched = unmatched.dropna(subset="record_id")
    return _standardise_requests(union_by_name(joined, unmatched))


def prepare_requests_for_linking(requests: DataFrame) -> DataFrame:
    """Clean requests as in ``clean_requests``, skipping two steps that can't affect linkage.

    Cancellations aren't applied, and empty rows are kept as entry errors, which allows column pruning.
    """
    forms = trim_and_nullify(requests, REQUESTS.null_tokens)
    return _standardise_requests(
        forms.withColumn("status_comment", lit(None).cast("string"))
    )


def _standardise_measurements(df: DataFrame) -> DataFrame:
    analyte = col("analyte_name")
    result = col("test_result")
    # The RT-PCR assay reports its own name in place of the target analyte.
    target = array_join(split(analyte, ASSAYS["rtpcr"], 2), "sars-cov-2")
    return (
        map_text_columns(df, lower, MEASUREMENT_COLUMNS)
        .withColumn("test_result", replace(result, lit("*")))
        .withColumns(
            {
                "analyte_name": when(
                    analyte.contains(ASSAYS["rtpcr"]), target
                ).otherwise(analyte),
                "test_result": when(
                    result.isin(*POSITIVE_SPELLINGS), POSITIVE_STANDARD
                ).otherwise(result),
            }
        )
    )


def clean_lab_dates(df: DataFrame) -> DataFrame:
    """Parse only the date columns of raw lab rows, which makes them much smaller to sort or shuffle."""
    return df.withColumns({name: leading_date(trim_blanks(name)) for name in LAB_DATES})


def trim_details(df: DataFrame) -> DataFrame:
    """Trim the ``DETAIL_COLUMNS`` that are still strings, converting empty values and null tokens to null."""
    return trim_and_nullify(
        df,
        LAB_RESULTS.null_tokens,
        [name for name in text_columns(df) if name in DETAIL_COLUMNS],
    )


def standardise_details(df: DataFrame) -> DataFrame:
    """Cast and standardise trimmed specimen details, and add ``turnaround_time`` in days.

    A sample with a submitter and an assay but no patient is labelled as wastewater in both name columns.
    """
    lowercased = map_text_columns(
        df, lower, [name for name in DETAIL_COLUMNS if name not in LAB_DATES]
    )
    dates = {name: leading_date(name) for name in text_columns(df) if name in LAB_DATES}
    typed = lowercased.withColumns({**dates, **identity.clean_identity_fields("lab")})
    is_wastewater = expr(
        f"""first_name IS NULL AND birth_date IS NULL AND coalesce(last_name = '{WASTEWATER}', true)
        AND test_name IS NOT NULL AND submitter_name IS NOT NULL"""
    )
    wastewater_label = when(is_wastewater, WASTEWATER)
    return typed.withColumns(
        {
            "last_name": coalesce("last_name", wastewater_label),
            "first_name": coalesce("first_name", wastewater_label),
            "county": expr("if(county = 'out of state', county, county || ' county')"),
            "turnaround_time": datediff("date_approved", "date_received"),
        }
    )


def clean_measurements(df: DataFrame) -> DataFrame:
    """Clean the ``MEASUREMENT_COLUMNS`` of raw lab rows, standardising analyte names and result values."""
    return _standardise_measurements(
        trim_and_nullify(df, LAB_RESULTS.null_tokens, MEASUREMENT_COLUMNS)
    )


def clean_details(df: DataFrame) -> DataFrame:
    """Clean the ``DETAIL_COLUMNS`` of raw lab rows."""
    return standardise_details(trim_details(df))


def clean_lab_rows(lab_results: DataFrame) -> DataFrame:
    """Drop empty lab rows and clean the measurement and detail columns."""
    df = filled_rows(lab_results, LAB_RESULTS).drop("outbreak_code")
    return map_text_columns(
        standardise_details(_standardise_measurements(df)), lower, ["result_comment"]
    )


def split_names(orders: DataFrame) -> DataFrame:
    """Lowercase trimmed orders, and split ``name`` on the first ``", "`` into last and first name."""
    name_parts = split("name", ", ", 2)
    names = [
        get(name_parts, 0).alias("last_name"),
        get(name_parts, 1).alias("first_name"),
    ]
    index = orders.columns.index("name")
    return map_text_columns(orders, lower).select(
        *orders.columns[:index], *names, *orders.columns[index + 1 :]
    )


def _standardise_orders(orders: DataFrame) -> DataFrame:
    cleaned = split_names(orders).withColumns(identity.clean_identity_fields("portal"))
    return map_text_columns(cleaned, trim_white_space).withColumns(
        {
            "record_id": identity.order_number("record_id"),
            "status": regexp_replace("status", "^in", "in "),
            **{
                name: expr(f"CASE {name} WHEN 'yes' THEN true WHEN 'no' THEN false END")
                for name in SHARED_QUESTIONS
            },
        }
    )


def clean_orders(portal_orders: DataFrame) -> DataFrame:
    """Conform portal orders to the registry format: numeric ids, split names, boolean answers and spaced statuses."""
    return _standardise_orders(filled_rows(portal_orders, PORTAL_ORDERS))


def prepare_orders_for_linking(portal_orders: DataFrame) -> DataFrame:
    """Clean the orders that reference a specimen, as in ``clean_orders``.

    These rows can't be empty, so the empty-row filter is skipped, which allows column pruning.
    """
    return _standardise_orders(
        trim_and_nullify(portal_orders.filter("lims_id IS NOT NULL"))
    )
