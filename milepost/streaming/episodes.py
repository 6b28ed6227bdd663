"""Sessionise each street's reports into episodes, separated by an inactivity gap.

A report can arrive arbitrarily late and merge two existing episodes. Session windows only support that by emitting
every episode in every batch, so the stored table is used as the state and each batch replaces only affected episodes.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.files import FileSystem
from milepost.functions.quality import has_text
from milepost.functions.times import slot
from milepost.operators.features import add_month
from milepost.plans.silver import clean_records
from milepost.schema import STREET_COLUMNS
from milepost.sources.merge import Merge
from milepost.sources.tables import Table
from milepost.streaming.runner import Runner
from milepost.workspace import Snapshot

MAX_GAP = timedelta(minutes=30)
EPISODE_COLUMNS = (
    *STREET_COLUMNS,
    "first_time",
    "last_time",
    "reports",
    "max_severity",
)
_LAST_BATCH_MARKER = "_last_batch"


def start_street_episodes(
    feed: DataFrame, table_dir: str, runner: Runner, max_gap: timedelta = MAX_GAP
) -> StreamingQuery:
    """Maintain a table of episodes. The last batch id is committed with the data to make retries idempotent."""
    table = Table(feed.sparkSession, table_dir)
    reports = (
        clean_records(feed)
        .where(has_text(*STREET_COLUMNS))
        .select(*STREET_COLUMNS, "start_time", "severity")
    )
    return runner.for_each_batch(
        reports,
        lambda batch_df, batch_id: merge_into_episodes(
            table, batch_df, batch_id, max_gap
        ),
    )


def merge_into_episodes(
    table: Table, reports: DataFrame, batch_id: int, max_gap: timedelta = MAX_GAP
) -> None:
    """Merge a micro-batch of cleaned reports into the stored episodes, skipping it if already committed."""
    merge = Merge(table)
    if (
        int(
            FileSystem(table.spark, table.path).read_note(
                f"{table.path}/{_LAST_BATCH_MARKER}"
            )
            or -1
        )
        >= batch_id
    ):
        return
    report_spans = reports.select(
        *STREET_COLUMNS, "start_time", "start_time", F.lit(1), "severity"
    ).toDF(*EPISODE_COLUMNS)
    # Reports in the same `max_gap`-wide time slot always share an episode, so pre-aggregate to bound the rows per street.
    slot_spans = (
        report_spans.groupBy(*STREET_COLUMNS, slot("first_time", max_gap))
        .agg(*_episode_aggregates())
        .select(*EPISODE_COLUMNS)
    )
    with Snapshot(slot_spans, earliest=F.min(F.unix_micros("first_time"))) as snapshot:
        spans, affected_episodes = snapshot.rows, None
        if merge.stored is not None:
            # Episodes are partitioned by the month in which they end.
            since = (
                F.timestamp_micros(F.lit(snapshot.measures["earliest"]).cast("long"))
                - max_gap
            )
            candidates = merge.stored.where(
                F.make_date("year", "month", F.lit(1)) >= F.trunc(since, "month")
            )
            affected_episodes = _find_affected_episodes(candidates, spans, max_gap)
            spans = spans.unionByName(affected_episodes.select(*EPISODE_COLUMNS))
        episodes = add_month(_merge_spans(spans, max_gap), "last_time")
        merge.apply(
            episodes,
            affected_episodes,
            [*STREET_COLUMNS, "first_time"],
            notes={_LAST_BATCH_MARKER: str(batch_id)},
        )


def _find_affected_episodes(
    stored: DataFrame, spans: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return the stored episodes within `max_gap` of a new span, using street and time slot as the join key."""

    def explode_slots(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        return df.withColumn(
            "slot",
            F.explode(F.sequence(slot(start_col, max_gap), slot(end_col, max_gap))),
        )

    since = F.col("first_time") - max_gap
    until = F.col("last_time") + max_gap
    padded_spans = spans.select(
        *STREET_COLUMNS, since.alias("since"), until.alias("until")
    )
    joined = explode_slots(stored, "first_time", "last_time").join(
        explode_slots(padded_spans, "since", "until"), [*STREET_COLUMNS, "slot"]
    )
    return (
        joined.where("last_time >= since AND first_time <= until")
        .select(*stored.columns)
        .distinct()
    )


def _merge_spans(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    street_window = Window.partitionBy(*STREET_COLUMNS).orderBy("first_time")
    gap_cutoff = (
        F.max("last_time").over(
            street_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        + max_gap
    )
    flagged = spans.withColumn("is_after_gap", F.col("first_time") > gap_cutoff)
    numbered = flagged.withColumn(
        "episode", F.count_if("is_after_gap").over(street_window)
    )
    return (
        numbered.groupBy(*STREET_COLUMNS, "episode")
        .agg(*_episode_aggregates())
        .drop("episode")
    )


def _episode_aggregates() -> list[Column]:
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("reports").alias("reports"),
        F.max("max_severity").alias("max_severity"),
    ]
