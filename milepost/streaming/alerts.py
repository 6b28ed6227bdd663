"""Streaming alerts on the feed. These queries accept arbitrarily late data, so their state is never evicted."""

import operator
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.quality import has_text, has_id_and_valid_severity
from milepost.plans.silver import clean_records
from milepost.schema import CITY_COLUMNS, SEVERITIES
from milepost.streaming.runner import Runner


def start_city_surges(
    feed: DataFrame, table_dir: str, runner: Runner, min_accidents: int = 3
) -> StreamingQuery:
    """Maintain a table of one-hour sliding windows in which a city had at least `min_accidents` distinct accidents.

    Each id in a window is a separate state entry, so entry size stays bounded even for high-volume cities.
    """
    window_keys = [*CITY_COLUMNS, "window_start"]
    window_start = F.window("start_time", "1 hour", "15 minutes")["start"].alias(
        "window_start"
    )
    reports = clean_records(feed).where(has_text(*CITY_COLUMNS))
    distinct_ids = _deduplicate_arrow_batches(
        reports.select(*CITY_COLUMNS, window_start, "id")
    ).dropDuplicates()
    totals = (
        distinct_ids.unionByName(
            reports.select(*CITY_COLUMNS, window_start, "severity"),
            allowMissingColumns=True,
        )
        .groupBy(*window_keys)
        .agg(F.count("id").alias("accidents"), F.max("severity").alias("max_severity"))
    )
    return runner.upsert(
        totals.where(F.col("accidents") >= min_accidents),
        table_dir,
        window_keys,
        time="window_start",
    )


def start_escalations(
    feed: DataFrame, table_dir: str, runner: Runner
) -> StreamingQuery:
    """Maintain a table of escalations, where a report's severity exceeds its previous maximum.

    The state for a report holds only the time it first reached each severity level. The feed must be ordered by
    `received_at`, or an out-of-order message could invalidate an alert that was already emitted.
    """
    first_reached_at = [
        F.min(F.when(F.col("severity") >= level, F.col("received_at")))
        for level in SEVERITIES
    ]
    reports = (
        feed.where(has_id_and_valid_severity())
        .groupBy("id")
        .agg(F.array_compact(F.array(*first_reached_at)).alias("reached_at"))
    )
    transitions = reports.withColumn(
        "received_at", F.explode(F.array_distinct("reached_at"))
    )

    def count_levels_reached(compare: Callable[[Column, Column], Column]) -> Column:
        return F.size(
            F.filter(
                "reached_at", lambda timestamp: compare(timestamp, F.col("received_at"))
            )
        )

    alerts = transitions.select(
        "id",
        "received_at",
        count_levels_reached(operator.lt).alias("old_severity"),
        count_levels_reached(operator.le).alias("new_severity"),
        F.array_min("reached_at").alias("first_received_at"),
    )
    return runner.upsert(
        alerts.where("old_severity > 0"),
        table_dir,
        ["id", "received_at"],
        time="received_at",
    )


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, without state or a shuffle.

    Streaming deduplication only runs after the shuffle, so a heavily duplicated row would otherwise skew one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
