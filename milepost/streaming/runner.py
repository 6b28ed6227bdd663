"""Start streaming queries with their checkpoint, trigger and state store configuration."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from milepost.operators.features import add_month
from milepost.schema import MONTH_COLUMNS
from milepost.session import SHUFFLE_PARTITIONS, overriding
from milepost.sources.merge import upsert
from milepost.sources.tables import WRITE_SETTINGS, Table

# State grows without bound when no watermark evicts it, so keep it on disk in RocksDB instead of on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# This many input splits (about 1 GB of CSV) produce roughly one Parquet file of typical size.
_SPLITS_PER_WRITER = 8


@dataclass(frozen=True)
class Runner:
    """Triggers a streaming query every `interval` or, with `until_done`, processes the available data and stops.

    `state_partitions` cannot change once the checkpoint exists. It defaults to the session's shuffle partitions.
    """

    checkpoint_dir: str
    until_done: bool = False
    interval: str = "30 seconds"
    state_partitions: int | None = None

    def append(
        self, df: DataFrame, table_dir: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append every row exactly once to a Parquet table.

        A micro-batch writes one file per partition for every eight input splits. This avoids many small files for
        small batches, and keeps large batches from writing a whole month in one task.
        """
        if partition_by:
            df = df.repartition(
                *partition_by, F.expr(f"spark_partition_id() DIV {_SPLITS_PER_WRITER}")
            )
        writer = (
            df.writeStream.format("parquet")
            .option("path", table_dir)
            .partitionBy(*partition_by)
        )
        return self._start(df, writer)

    def upsert(
        self, aggregated_df: DataFrame, table_dir: str, keys: Sequence[str], time: str
    ) -> StreamingQuery:
        """Upsert a streaming aggregation into a table partitioned by the month of the key column `time`."""
        table = Table(aggregated_df.sparkSession, table_dir)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            upsert(table, add_month(batch_df, time), [*keys, *MONTH_COLUMNS])

        return self.for_each_batch(aggregated_df, upsert_batch, "update")

    def for_each_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` on each micro-batch. It must be idempotent, as a failure can replay the last batch."""
        return self._start(
            df, df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def _start(self, df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.until_done
            else {"processingTime": self.interval}
        )
        partition_settings = (
            {SHUFFLE_PARTITIONS: str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        # A streaming query copies the session configuration when it starts.
        with overriding(
            df.sparkSession, WRITE_SETTINGS | _STATE_SETTINGS | partition_settings
        ):
            return (
                writer.option("checkpointLocation", self.checkpoint_dir)
                .trigger(**trigger)
                .start()
            )


# Starts a streaming query that reads the feed and writes to a table directory.
FeedJob = Callable[[DataFrame, str, Runner], StreamingQuery]
