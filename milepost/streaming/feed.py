"""Streaming sources for the live feed: a directory of Parquet files, or a replay of recorded messages."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from milepost.files import FileSystem
from milepost.schema import FEED_SCHEMA
from milepost.session import estimate_task_count
from milepost.sources.watching import create_file_stream_reader
from milepost.streaming.runner import Runner
from milepost.workspace import new_folder


def read_feed(
    spark: SparkSession,
    feed_dir: str,
    files_per_batch: int | None = None,
    schema: StructType = FEED_SCHEMA,
) -> DataFrame:
    """Stream messages from the Parquet files that land in `feed_dir`, oldest file first."""
    return create_file_stream_reader(spark, schema, files_per_batch).parquet(feed_dir)


@dataclass(frozen=True)
class Replay:
    """A stream of recorded messages, and a runner that processes them all and then stops."""

    stream: DataFrame
    runner: Runner


@dataclass(frozen=True)
class _ReplayRunner(Runner):
    """Moves staged directories into the feed one at a time, running the query to completion after each move.

    The query is stopped during a move, so this relies on neither file modification times nor atomic directory renames.
    """

    releases: Mapping[str, str] = field(default_factory=dict)

    def _start(self, df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        query = None
        for staged_dir, target_dir in self.releases.items():
            if query:
                query.awaitTermination()
            FileSystem(df.sparkSession, staged_dir).move(
                {staged_dir: target_dir}, repeatable=True
            )
            query = super()._start(df, writer)
        return query


def replay(messages: DataFrame, batches: int = 3) -> Replay:
    """Replay messages in `received_at` order, to backfill from a recording or to test a job.

    Batches are evenly sized and spread over several tasks. Messages with equal timestamps may span adjacent batches.
    """
    spark = messages.sparkSession
    message_count = messages.count()
    tasks_per_batch = estimate_task_count(message_count // batches)
    replay_dir = new_folder(spark, "feed")
    if message_count:
        numbered = messages.withColumn("_arrival", F.monotonically_increasing_id())
        range_partitioned = numbered.repartitionByRange(
            batches * tasks_per_batch, "received_at", "_arrival"
        ).drop("_arrival")
        batched = range_partitioned.withColumn(
            "batch", F.expr(f"spark_partition_id() DIV {tasks_per_batch}")
        )
        batched.write.partitionBy("batch").parquet(f"{replay_dir}/waiting")
    else:
        messages.write.parquet(f"{replay_dir}/waiting/batch=0")

    fs = FileSystem(spark, replay_dir)
    batch_ids = sorted(
        int(name.removeprefix("batch="))
        for name in fs.names_in(f"{replay_dir}/waiting")
    )
    releases = {
        f"{replay_dir}/waiting/batch={batch_id}": f"{replay_dir}/released/{batch_id}"
        for batch_id in batch_ids
    }
    # The glob must match at least one path when the stream is defined.
    fs.make_folder(f"{replay_dir}/released/start")
    runner = _ReplayRunner(
        f"{replay_dir}/checkpoint",
        until_done=True,
        state_partitions=tasks_per_batch,
        releases=releases,
    )
    return Replay(
        read_feed(spark, f"{replay_dir}/released/*", schema=messages.schema), runner
    )
