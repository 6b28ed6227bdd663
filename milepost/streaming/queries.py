"""Run the streaming jobs to completion over the files and recorded feed in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from milepost.functions.quality import CRITICAL_COLUMNS
from milepost.ml.severity import load_model
from milepost.operators.features import add_month
from milepost.plans import bronze, datasets, silver
from milepost.schema import (
    CITY_COLUMNS,
    FEED_SCHEMA,
    FLAGGED_READINGS,
    MONTH_COLUMNS,
    STREAMED_BRONZE_SCHEMA,
    STREET_COLUMNS,
)
from milepost.sources import inputs
from milepost.sources.raw_csv import stream_by_position
from milepost.sources.tables import Table
from milepost.streaming import alerts, episodes, layers, monitors
from milepost.streaming.feed import replay
from milepost.streaming.resends import start_dropping_resends
from milepost.streaming.runner import FeedJob, Runner
from milepost.workspace import new_folder


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Ingest all raw files into streamed Bronze, and return the rows with their source file and ingestion timestamp.

    This is a backfill, so unless `files_per_batch` is set, a single batch reads all files and uses the whole cluster.
    """
    return _build_streamed_bronze(spark, data_dir, files_per_batch).read()


def silver_from_batch_and_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one Silver table from batch and streamed Bronze, and return it with each retained row's source file."""
    batch_dir = new_folder(spark, "bronze")
    silver_dir = new_folder(spark, "silver")
    bronze.write_bronze(inputs.reports(spark, data_dir), batch_dir)
    silver.build_silver(
        spark,
        batch_dir,
        silver_dir,
        streamed_bronze_dir=_build_streamed_bronze(spark, data_dir).path,
    )
    return Table(spark, silver_dir).read().select(*silver.SILVER_COLUMNS, "source_file")


def stream_csv_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw files as a stream of typed records."""
    return _appended(_read_raw_stream(spark, data_dir), _create_runner(spark))


def stream_lineage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file and ingestion timestamp of each streamed record."""
    records = layers.with_lineage(_read_raw_stream(spark, data_dir))
    return _appended(
        records.select("id", "source_file", "ingestion_timestamp"),
        _create_runner(spark),
    )


def stream_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a watermark to the feed. The watermark alone does not drop any messages."""
    feed = replay(_read_feed_columns(spark, data_dir, "id", "start_time"))
    return _appended(layers.with_watermark(feed.stream), feed.runner)


def stream_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each micro-batch of the feed to a Parquet table partitioned by month, and return the stored rows."""
    feed = replay(inputs.feed(spark, data_dir))
    return _appended(add_month(feed.stream), feed.runner, MONTH_COLUMNS)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a Silver table, and return its final rows."""
    return silver.read_merged(
        Table(spark, _run_replay(layers.start_silver, inputs.feed(spark, data_dir)))
    )


def stream_gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the features of each valid message as it arrives, and return the stored rows."""
    return Table.open(
        spark, _run_replay(layers.start_features, inputs.feed(spark, data_dir))
    ).read()


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid message as it arrives, using a saved model trained on historical data."""
    model = load_model(
        spark,
        datasets.create_model_folder(
            spark, datasets.create_gold_folder(spark, data_dir)
        ),
        missing_ok=True,
    )
    job = partial(layers.start_predictions, model=model)
    return Table.open(spark, _run_replay(job, inputs.feed(spark, data_dir))).read()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate messages resent within an hour, and return the remaining messages."""
    table_dir = _run_replay(start_dropping_resends, inputs.feed(spark, data_dir))
    return Table(spark, table_dir, schema=FEED_SCHEMA).read().select(*FEED_SCHEMA.names)


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per state and accident hour, with a one-hour watermark."""
    return _replay_and_read(
        monitors.start_hourly_counts,
        _read_feed_columns(spark, data_dir, "start_time", "state"),
    )


def stream_region_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per region and day: total, invalid and missing weather data."""
    job = partial(
        monitors.start_region_quality,
        state_profiles=inputs.state_profiles(spark, data_dir),
    )
    return _replay_and_read(
        job,
        _read_feed_columns(
            spark, data_dir, *CRITICAL_COLUMNS, *FLAGGED_READINGS, "state"
        ),
    )


def stream_city_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a city has three or more accidents within a one-hour sliding window."""
    return _replay_and_read(
        alerts.start_city_surges,
        _read_feed_columns(spark, data_dir, *CRITICAL_COLUMNS, *CITY_COLUMNS),
    )


def stream_severity_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a report's severity exceeds its previous maximum."""
    return _replay_and_read(
        alerts.start_escalations, _read_feed_columns(spark, data_dir, "id", "severity")
    )


def stream_street_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each street's reports into episodes, splitting on gaps longer than 30 minutes."""
    messages = _read_feed_columns(spark, data_dir, *CRITICAL_COLUMNS, *STREET_COLUMNS)
    return _replay_and_read(episodes.start_street_episodes, messages).select(
        *episodes.EPISODE_COLUMNS
    )


def _read_feed_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return inputs.feed(spark, data_dir).select(*columns, "received_at")


def _create_runner(spark: SparkSession) -> Runner:
    return Runner(new_folder(spark, "checkpoint"), until_done=True)


def _read_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_by_position(
        spark, datasets.create_raw_folder(spark, data_dir), files_per_batch=None
    )


def _build_streamed_bronze(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> Table:
    table = Table(
        spark, new_folder(spark, "streamed-bronze"), schema=STREAMED_BRONZE_SCHEMA
    )
    raw_dir = datasets.create_raw_folder(spark, data_dir)
    layers.start_bronze(
        spark, raw_dir, table.path, _create_runner(spark), files_per_batch
    ).awaitTermination()
    return table


def _appended(
    rows: DataFrame, runner: Runner, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    table = Table(
        rows.sparkSession,
        new_folder(rows.sparkSession, "table"),
        partition_by,
        rows.schema,
    )
    runner.append(rows, table.path, partition_by).awaitTermination()
    return table.read()


def _run_replay(job: FeedJob, messages: DataFrame) -> str:
    feed = replay(messages)
    table_dir = new_folder(messages.sparkSession, "table")
    job(feed.stream, table_dir, feed.runner).awaitTermination()
    return table_dir


def _replay_and_read(job: FeedJob, messages: DataFrame) -> DataFrame:
    return (
        Table(messages.sparkSession, _run_replay(job, messages))
        .read()
        .drop(*MONTH_COLUMNS)
    )
