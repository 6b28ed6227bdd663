"""Silver: one cleaned, valid row per accident id."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from milepost.functions.quality import CRITICAL_COLUMNS, is_valid
from milepost.operators.cleaning import (
    clean_strings,
    drop_null_critical,
    get_existing_columns,
    fill_null_weather,
    filter_valid_ranges,
    flag_valid_range,
)
from milepost.operators.dedup import keep_first
from milepost.operators.differences import diff_by_key
from milepost.operators.features import add_month, add_processing_time
from milepost.plans.census import RecordDistribution, keep_first_by_month
from milepost.plans.counts import RowCounts
from milepost.schema import (
    FLAG,
    INT,
    MONTH_COLUMNS,
    RECORD_COLUMNS,
    STREAMED_BRONZE_SCHEMA,
    TIME,
    record_schema_with,
)
from milepost.sources.layers import read_layer
from milepost.sources.merge import upsert
from milepost.sources.naming import with_storage_names
from milepost.sources.tables import Table
from milepost.workspace import Snapshot

log = logging.getLogger(__name__)

SILVER_COLUMNS = (*RECORD_COLUMNS, *MONTH_COLUMNS, "temp_valid")
PROCESSED_AT = "silver_processed_at"
# Source metadata columns, carried over to Silver when present in Bronze.
LINEAGE_COLUMNS = ("source_file", "ingestion_timestamp")
# The small columns before `description`. They resolve nearly all deduplication ties.
_LEADING_COLUMNS = RECORD_COLUMNS[: RECORD_COLUMNS.index("description")]
_MERGED_SCHEMA = record_schema_with(
    year=INT, month=INT, temp_valid=FLAG, received_at=TIME
)


def clean_records(records: DataFrame, fill_value: float = 0.0) -> DataFrame:
    """Drop invalid records and clean the rest. Stateless, so `records` may be a streaming DataFrame."""
    return fill_null_weather(
        clean_strings(filter_valid_ranges(drop_null_critical(records))),
        value=fill_value,
    )


def dedup_order(records: DataFrame) -> list[Column]:
    """Return the deduplication sort order: latest `start_time` first, then the other record columns ascending."""
    tie_breakers = [
        column
        for column in get_existing_columns(records, RECORD_COLUMNS)
        if column not in ("id", "start_time")
    ]
    return [F.desc("start_time"), *map(F.asc_nulls_last, tie_breakers)]


def feed_dedup_order(records: DataFrame) -> list[Column]:
    """Return the deduplication sort order for the feed: latest `received_at` first, batch rows last."""
    return [F.desc_nulls_last("received_at"), *dedup_order(records)]


def silver_rows(
    bronze: DataFrame, fill_value: float = 0.0, census: RecordDistribution | None = None
) -> DataFrame:
    """Clean and validate the records, then deduplicate by id.

    Validation runs first so that an invalid duplicate never replaces a valid row. The result does not depend on
    input order. If a record distribution is passed as `census`, the same rows are returned partitioned by month.
    """
    lineage = get_existing_columns(bronze, LINEAGE_COLUMNS)
    order = [*dedup_order(bronze), *map(F.asc_nulls_first, lineage)]
    cleaned = clean_records(bronze, fill_value)
    deduplicated = (
        keep_first_by_month(cleaned, order, census)
        if census
        else keep_first(cleaned, ["id"], order)
    )
    return _to_silver_schema(deduplicated, lineage)


def select_silver_columns(bronze: DataFrame, *columns: str) -> DataFrame:
    """Select record or month columns from `silver_rows`, pruning columns to reduce the scan and shuffle.

    Ties are broken from left to right, so columns after the last requested one cannot affect the result.
    """
    last_index = max(
        RECORD_COLUMNS.index(column)
        for column in (*CRITICAL_COLUMNS, *columns)
        if column not in MONTH_COLUMNS
    )
    return silver_rows(
        bronze.select(*get_existing_columns(bronze, RECORD_COLUMNS[: last_index + 1]))
    ).select(*columns)


def deduplicate_narrow(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given record columns of `silver_rows` without shuffling the long text columns between them.

    A first pass over hashes finds the few ids whose rows tie on the leading columns but differ in the requested
    ones. Only those ids are deduplicated on full records.
    """

    def hash_columns(names: Sequence[str]) -> Column:
        return F.xxhash64(*names, *map(F.isnull, names))

    cleaned = clean_records(bronze)
    leading_cols = get_existing_columns(cleaned, _LEADING_COLUMNS)
    output_cols = get_existing_columns(cleaned, columns)
    projected = cleaned.select(*dict.fromkeys([*leading_cols, *output_cols]))
    ties = projected.withColumn("wanted", hash_columns(output_cols)).groupBy(
        "id", hash_columns(leading_cols)
    )
    conflicts = Snapshot(
        ties.agg(F.expr("min(wanted) <> max(wanted) AS differ"))
        .where("differ")
        .select("id")
    )
    if conflicts.is_empty:
        conflicts.discard()
        return keep_first(projected, ["id"], dedup_order(projected)).select(
            *output_cols
        )
    conflicting_ids = conflicts.keep()
    deduplicated_narrow, deduplicated_full = (
        keep_first(df, ["id"], dedup_order(df)).select(*output_cols)
        for df in (
            projected.join(conflicting_ids, "id", "left_anti"),
            cleaned.join(conflicting_ids, "id", "left_semi"),
        )
    )
    return deduplicated_narrow.unionByName(deduplicated_full)


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest valid message for each id as a Silver row, including `received_at`."""
    return _to_silver_schema(
        keep_first(clean_records(feed), ["id"], feed_dedup_order(feed)), ["received_at"]
    )


def build_silver(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    streamed_bronze_dir: str | None = None,
    run_time: datetime | None = None,
    fill_value: float = 0.0,
    header_names: bool = False,
) -> RowCounts:
    """Rebuild Silver from batch Bronze and, if given, streamed Bronze. Neither source takes precedence.

    `fill_value` replaces missing weather readings. If `header_names` is set, record columns are written with
    their standard header names.
    """
    bronze = read_layer(spark, bronze_dir)
    if streamed_bronze_dir:
        streamed = Table(
            spark, streamed_bronze_dir, schema=STREAMED_BRONZE_SCHEMA
        ).read()
        bronze = bronze.unionByName(streamed, allowMissingColumns=True)
    return write_silver(bronze, silver_dir, run_time, fill_value, header_names)


def write_silver(
    bronze: DataFrame,
    silver_dir: str,
    run_time: datetime | None = None,
    fill_value: float = 0.0,
    header_names: bool = False,
    census: RecordDistribution | None = None,
) -> RowCounts:
    """Overwrite Silver with the cleaned records and return the input and output row counts.

    Input rows are counted during the scan, so rows reread after an executor failure count twice in `rows_in`.
    `rows_out` is always exact. Computing a record distribution (`census`) costs an extra pass, but makes both counts
    exact and avoids one of the two shuffles.
    """
    observation = Observation()
    metrics = F.count("*").alias("read"), F.count_if(is_valid()).alias("valid")
    input_df = bronze if census else bronze.observe(observation, *metrics)
    silver = add_processing_time(
        silver_rows(input_df, fill_value, census), PROCESSED_AT, run_time
    )
    rows_out = Table(bronze.sparkSession, silver_dir).replace(
        with_storage_names(silver, header_names), rebalance=not census
    )
    if census:
        rows_in = census.rows
        rows_valid = census.valid_rows
    else:
        # Spark prunes stages with no output from the plan, along with their observed metrics.
        rows_in, rows_valid = (
            (observation.get["read"], observation.get["valid"])
            if rows_out
            else (bronze.count(), 0)
        )
    log.info(
        "Silver: read %d rows, kept %d, removed %d",
        rows_in,
        rows_out,
        rows_in - rows_out,
    )
    if rows_valid > rows_out:
        log.warning("Silver: removed %d duplicates", rows_valid - rows_out)
    return RowCounts(rows_in, rows_out)


def merge_feed(
    feed: DataFrame,
    silver: Table,
    run_time: datetime | None = None,
    fill_value: float = 0.0,
) -> None:
    """Upsert new reports and corrections into Silver. Messages older than the stored version are ignored."""
    updates = add_processing_time(
        _to_silver_schema(clean_records(feed, fill_value), ["received_at"]),
        PROCESSED_AT,
        run_time,
    )
    upsert(silver, updates, ["id"], feed_dedup_order(feed))


def read_merged(silver: Table) -> DataFrame:
    """Read Silver after feed merges. `received_at` is null for rows that did not come from the feed."""
    return replace(silver, schema=_MERGED_SCHEMA).read().select(*_MERGED_SCHEMA.names)


def build_change_log(silver: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the changes that upserting `updates` (one row per id) would make to Silver, omitting unchanged rows."""
    changed = diff_by_key(silver, updates, "id", RECORD_COLUMNS).where(
        F.isnotnull("new")
    )
    return changed.select(
        "id",
        "change_kind",
        "changed_columns",
        F.col("old.severity").alias("old_severity"),
        F.col("new.severity").alias("new_severity"),
        F.col("old.start_time").alias("old_start_time"),
        F.col("new.start_time").alias("new_start_time"),
    )


def _to_silver_schema(cleaned: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    enriched = flag_valid_range(add_month(cleaned))
    return enriched.select(*get_existing_columns(enriched, SILVER_COLUMNS), *extra_cols)
