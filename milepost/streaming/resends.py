"""Deduplicate messages resent by the feed.

A message is dropped if an identical one arrived at most an hour earlier, so each duplicate extends the session.
`dropDuplicatesWithinWatermark` only measures from the first occurrence, so this job manages its own state: a table
of the messages seen in the last hour.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.times import to_micros
from milepost.operators.dedup import preserve_signed_zeros
from milepost.session import overriding
from milepost.streaming.runner import Runner
from milepost.workspace import Snapshot

SESSION_GAP = timedelta(hours=1)
# Merge sessions within each partition before the shuffle, so a heavily duplicated message does not skew one task.
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_dropping_resends(
    feed: DataFrame,
    table_dir: str,
    runner: Runner,
    session_gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Append deduplicated messages to a table. The feed must be ordered by `received_at`."""
    spark = feed.sparkSession
    dedup_keys = [column for column in feed.columns if column != "received_at"]

    def get_state_dir(batch_id: int) -> str:
        # Alternate between two directories so a retried batch can still read the previous batch's state.
        return f"{runner.checkpoint_dir}/recent-messages/{batch_id % 2}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages = batch_df.withColumn("is_new", F.lit(True))
        if batch_id:
            previous_state = spark.read.schema(feed.schema).parquet(
                get_state_dir(batch_id - 1)
            )
            messages = messages.unionByName(
                previous_state.withColumn("is_new", F.lit(False))
            )
        with Snapshot(
            _sessionise_duplicates(messages, dedup_keys, session_gap),
            now=F.max(F.unix_micros("last_at")),
        ) as sessions:
            deduplicated = sessions.rows.where("is_new").withColumnRenamed(
                "first_at", "received_at"
            )
            deduplicated.select(*feed.columns).write.mode("overwrite").parquet(
                f"{table_dir}/batch_no={batch_id}"
            )
            is_active = (
                F.unix_micros("last_at") + to_micros(session_gap)
                >= sessions.measures["now"]
            )
            next_state = sessions.rows.where(is_active).withColumnRenamed(
                "last_at", "received_at"
            )
            next_state.select(*feed.columns).write.mode("overwrite").parquet(
                get_state_dir(batch_id)
            )

    with overriding(spark, _LOCAL_SESSION_MERGE_SETTINGS):
        return runner.for_each_batch(feed, process_batch)


def _sessionise_duplicates(
    messages: DataFrame, dedup_keys: list[str], session_gap: timedelta
) -> DataFrame:
    """Return one row per session of identical messages, splitting on gaps longer than `session_gap`."""
    original_doubles, restored_columns = preserve_signed_zeros(messages)
    sessions = messages.groupBy(
        *dedup_keys,
        F.session_window("received_at", f"{to_micros(session_gap)} microseconds"),
    ).agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.bool_and("is_new").alias("is_new"),
        F.min_by(original_doubles, "received_at").alias("original"),
    )
    return sessions.withColumns(restored_columns).drop("original")
