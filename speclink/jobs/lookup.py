"""Look up specimens or records in the master table for ad hoc staff requests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from speclink.jobs.tables import MASTER_TABLE, BuildTables
from speclink.plans.master import extracts, outputs
from speclink.sources.schemas import LOOKUPS


def build_lookup_table(
    spark: SparkSession,
    specimen_ids: Iterable[int] = (),
    record_ids: Iterable[str] = (),
    specimen_ranges: Iterable[tuple[int, int]] = (),
) -> DataFrame:
    """Build a lookup table from a small number of ids and ranges, such as command-line arguments."""
    criteria = [
        *((specimen_id, None, None, None) for specimen_id in specimen_ids),
        *((None, record_id, None, None) for record_id in record_ids),
        *((None, None, low, high) for low, high in specimen_ranges),
    ]
    return spark.createDataFrame(
        [(lookup_id, *criterion) for lookup_id, criterion in enumerate(criteria, 1)],
        LOOKUPS.schema,
    )


def run(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    lookups: DataFrame,
    headers: Mapping[str, str],
) -> dict[str, DataFrame]:
    """Write the master rows matching ``lookups`` as CSV, using the export headers."""
    matched_df = extracts.record_lookup(
        BuildTables.latest(spark, tables_dir).read(MASTER_TABLE), lookups
    )
    return {"record_lookup": outputs.write_lookup(matched_df, output_dir, headers)}
