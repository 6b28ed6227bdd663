"""Gold layer: temporal, weather and road features for every accident, ready for training and scoring."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.differences import diff_by_key
from milepost.operators.features import (
    FEATURE_TABLE_COLUMNS,
    INFRASTRUCTURE_FLAGS,
    add_infrastructure_count,
    add_month,
    add_processing_time,
    add_temporal_features,
    add_weather_flags,
    select_feature_columns,
)
from milepost.plans.counts import RowCounts
from milepost.schema import RECORD_COLUMNS
from milepost.sources.journal import FILE
from milepost.sources.layers import read_layer
from milepost.sources.merge import Merge, upsert
from milepost.sources.naming import with_storage_names
from milepost.sources.tables import Table, write_balanced_files
from milepost.workspace import Snapshot

log = logging.getLogger(__name__)

ROWS_PER_FILE = 500_000
PROCESSED_AT = "gold_processed_at"
# The record columns that Gold is derived from.
SOURCE_COLUMNS = (
    "start_time",
    *INFRASTRUCTURE_FLAGS,
    *filter(RECORD_COLUMNS.__contains__, FEATURE_TABLE_COLUMNS),
)


def add_features(records: DataFrame) -> DataFrame:
    """Add the temporal, weather and road features."""
    return add_infrastructure_count(add_weather_flags(add_temporal_features(records)))


def gold_rows(
    silver_df: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Derive one feature row per Silver row, in batch or streaming. `start_time` is kept to timestamp predictions."""
    return select_feature_columns(
        add_features(add_month(silver_df)), ["start_time", *passthrough_columns]
    )


def build_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    run_time: datetime | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    by_month: bool = False,
    header_names: bool = False,
    silver_rows: int | None = None,
) -> RowCounts:
    """Overwrite Gold from the Silver table, as evenly sized files or, with `by_month`, partitioned by month.

    Most corrections affect recent reports, so partitioning by month leaves `refresh_gold` fewer files to rewrite. With
    `header_names`, record columns are stored under their standard CSV header names. A caller that has just written
    Silver can pass its row count as `silver_rows` to avoid recounting.
    """
    silver_df = read_layer(spark, silver_dir)
    gold_df = with_storage_names(
        add_processing_time(gold_rows(silver_df), PROCESSED_AT, run_time), header_names
    )
    rows_read = silver_df.count() if silver_rows is None else silver_rows
    if by_month:
        rows_written = Table(spark, gold_dir).replace(gold_df)
    else:
        rows_written = write_balanced_files(
            gold_df, gold_dir, rows_read // rows_per_file
        )
    log.info("Gold: read %d rows, wrote %d", rows_read, rows_written)
    return RowCounts(rows_read, rows_written)


def refresh_gold(
    silver_updates: DataFrame, gold_dir: str, run_time: datetime | None = None
) -> None:
    """Derive features for only the Silver rows merged from the feed, and upsert them into Gold."""
    gold_updates = add_processing_time(
        gold_rows(silver_updates), PROCESSED_AT, run_time
    )
    upsert(Table.open(silver_updates.sparkSession, gold_dir), gold_updates, ["id"])


def find_stale_rows(silver_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """Return the ids where Gold differs from a full rebuild from Silver, with the change each one needs."""
    return _pending_changes(silver_df, gold_df).drop("old", "new")


def reconcile_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    run_time: datetime | None = None,
) -> int:
    """Correct the Gold rows reported by `find_stale_rows` and return their count.

    Other rows keep their processing timestamp. No Silver change log is needed, so this also works after streaming
    writes or an interrupted merge.
    """
    merge = Merge(Table.open(spark, gold_dir))
    with Snapshot(
        _pending_changes(read_layer(spark, silver_dir), read_layer(spark, gold_dir))
    ) as changes:
        upserts_df = add_processing_time(
            changes.rows.where(F.isnotnull("new")).select("new.*"),
            PROCESSED_AT,
            run_time,
        )
        merge.apply(
            upserts_df,
            merge.stored.select("id", FILE).join(changes.rows, "id", "left_semi"),
            ["id"],
        )
    log.info("Gold: corrected %d stale rows", changes.measures["rows"])
    return changes.measures["rows"]


def _pending_changes(silver_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    expected_df = gold_rows(silver_df)
    return diff_by_key(gold_df, expected_df, "id", expected_df.columns)
