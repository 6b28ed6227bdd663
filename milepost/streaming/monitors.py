"""Streaming aggregations that monitor feed volume and data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.quality import any_of, normalize_code, is_missing, is_valid
from milepost.operators.joins import lookup_join
from milepost.schema import FLAGGED_READINGS
from milepost.streaming.layers import with_watermark
from milepost.streaming.runner import Runner


def start_hourly_counts(
    feed: DataFrame, table_dir: str, runner: Runner
) -> StreamingQuery:
    """Maintain a table of report counts per state and accident hour. A one-hour watermark expires old windows."""
    events = feed.where(F.isnotnull("start_time")).select(
        "start_time", normalize_code("state").alias("state")
    )
    counts = (
        with_watermark(events)
        .groupBy(F.window("start_time", "1 hour"), "state")
        .agg(F.count("*").alias("reports"))
    )
    hourly_counts = counts.select(
        F.col("window.start").alias("hour_start"), "state", "reports"
    )
    return runner.upsert(
        hourly_counts, table_dir, ["hour_start", "state"], time="hour_start"
    )


def start_region_quality(
    feed: DataFrame, table_dir: str, runner: Runner, state_profiles: DataFrame
) -> StreamingQuery:
    """Maintain a table of message counts per region and day: total, invalid and missing weather data."""
    messages = feed.select(
        normalize_code("state").alias("state"),
        "received_at",
        is_valid().alias("is_valid"),
        any_of(map(is_missing, FLAGGED_READINGS)).alias("lacks_weather"),
    )
    enriched = lookup_join(
        messages, state_profiles.select("state", "region_name"), ["state"]
    )
    totals = enriched.groupBy(
        "region_name", F.to_date("received_at").alias("received_date")
    ).agg(
        F.count("*").alias("messages"),
        F.count_if(~F.col("is_valid")).alias("invalid_messages"),
        F.count_if("lacks_weather").alias("no_weather_messages"),
        F.max("received_at").alias("last_received_at"),
    )
    return runner.upsert(
        totals, table_dir, ["region_name", "received_date"], time="received_date"
    )
