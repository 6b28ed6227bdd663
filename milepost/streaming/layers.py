"""Streaming jobs for the Bronze, Silver and Gold layers and predictions. They apply the same rules as the batch jobs."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.file_names import source_file
from milepost.ml.severity import PREDICTION_COLUMNS, score
from milepost.operators.features import add_month
from milepost.plans.gold import gold_rows
from milepost.plans.silver import clean_records, merge_feed
from milepost.schema import MONTH_COLUMNS
from milepost.sources.raw_csv import stream_by_position
from milepost.sources.tables import Table
from milepost.streaming.runner import Runner

ALLOWED_LATENESS = "1 hour"


def with_lineage(records: DataFrame) -> DataFrame:
    """Add the micro-batch ingestion timestamp and the source file name to each row."""
    return records.withColumns(
        {"ingestion_timestamp": F.current_timestamp(), "source_file": source_file()}
    )


def with_watermark(
    records: DataFrame, allowed_lateness: str = ALLOWED_LATENESS
) -> DataFrame:
    """Set a watermark on `start_time`. Late rows are only dropped by a downstream stateful operator."""
    return records.withWatermark("start_time", allowed_lateness)


def start_bronze(
    spark: SparkSession,
    raw_dir: str,
    table_dir: str,
    runner: Runner,
    files_per_batch: int | None = 1,
    unique_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append each file that lands in `raw_dir` to streamed Bronze exactly once, including late rows.

    If `unique_by` is set, deduplicate on that key within the watermark and drop rows that exceed the allowed lateness.
    """
    records = with_watermark(
        add_month(with_lineage(stream_by_position(spark, raw_dir, files_per_batch)))
    )
    if unique_by:
        records = records.dropDuplicatesWithinWatermark(list(unique_by))
    return runner.append(records, table_dir, MONTH_COLUMNS)


def start_silver(feed: DataFrame, silver_dir: str, runner: Runner) -> StreamingQuery:
    """Merge each micro-batch of the feed into Silver, keeping the latest valid version of each report."""
    silver = Table(feed.sparkSession, silver_dir)
    return runner.for_each_batch(
        feed, lambda batch_df, batch_id: merge_feed(batch_df, silver)
    )


def start_features(feed: DataFrame, table_dir: str, runner: Runner) -> StreamingQuery:
    """Append the Gold features of every valid message to a table, including all versions and duplicates."""
    return runner.append(_message_features(feed), table_dir)


def start_predictions(
    feed: DataFrame, table_dir: str, runner: Runner, model: PipelineModel | None
) -> StreamingQuery:
    """Append the severity model's prediction for every valid message to a table."""
    scored = score(model, _message_features(feed))
    return runner.append(
        scored.select("id", "received_at", *PREDICTION_COLUMNS[1:]), table_dir
    )


def _message_features(feed: DataFrame) -> DataFrame:
    return gold_rows(clean_records(feed), ["received_at"])
