"""Checks for values that validation wrongly accepts or rejects, such as implausible readings or swapped coordinates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.geo import great_circle_miles
from milepost.functions.quality import (
    PLAUSIBLE_TEMPERATURE_F,
    normalize_code,
    has_id_and_valid_severity,
    is_valid,
    rejection_reason,
)
from milepost.functions.times import MINUTE, minutes_between
from milepost.operators.dedup import keep_first
from milepost.operators.joins import lookup_join
from milepost.schema import LOCATION_COLUMNS
from milepost.spatial.stations import filter_valid_positions

# Inclusive bounds for realistic road measurements. NaN is out of range; null is not flagged.
PLAUSIBLE_RANGES = {
    "distance_mi": (0, 500),
    "temperature_f": PLAUSIBLE_TEMPERATURE_F,
    "humidity_pct": (0, 100),
    "visibility_mi": (0, 100),
    "wind_speed_mph": (0, 200),
}
MAX_CLOSURE = timedelta(days=7)


def count_implausible_values(silver: DataFrame) -> DataFrame:
    """Count the accidents that fail each plausibility check, with the smallest id as an example.

    Silver validation does not apply these checks, so the values reach reports and models unchanged.
    """
    checks = {
        f"{column}_out_of_range": ~F.col(column).between(*bounds)
        for column, bounds in PLAUSIBLE_RANGES.items()
    }
    checks |= {
        "starts_at_origin": F.expr("start_lat = 0 AND start_lng = 0"),
        "ends_before_start": F.expr("end_time < start_time"),
        "lasts_too_long": minutes_between("start_time", "end_time")
        > MAX_CLOSURE / MINUTE,
    }

    def summarize_check(name: str, is_violation: Column) -> Column:
        violation_count = F.count_if(is_violation)
        example_id = F.min(F.when(is_violation, F.col("id")))
        return F.struct(
            F.lit(name),
            violation_count,
            F.try_divide(violation_count, F.count("*")),
            example_id,
        )

    summaries = silver.agg(
        F.array(*(summarize_check(*check) for check in checks.items())).alias(
            "summaries"
        )
    )
    return summaries.select(F.inline("summaries")).toDF(
        "finding", "accidents", "share", "example_id"
    )


def find_swapped_coordinates(
    records: DataFrame, stations: DataFrame, max_miles: float = 100
) -> DataFrame:
    """Find reports rejected for invalid coordinates that can be repaired by swapping latitude and longitude.

    A swap is accepted if it puts the report within `max_miles` of its weather station. Returns one row per id and
    start point, with the repaired coordinates and their distance from the station.
    """
    rejected = records.where(rejection_reason() == "bad_coordinates")
    swapped = rejected.withColumns(
        {"start_lat": F.col("start_lng"), "start_lng": F.col("start_lat")}
    )
    repairable = swapped.where(is_valid()).select(
        "id", *LOCATION_COLUMNS, "airport_code"
    )
    miles = great_circle_miles(
        *map(F.col, (*LOCATION_COLUMNS, "station_lat", "station_lng"))
    ).alias("station_miles")
    distances = lookup_join(
        repairable, filter_valid_positions(stations), ["airport_code"]
    ).select("id", *LOCATION_COLUMNS, miles)
    confirmed = keep_first(
        distances.where(F.col("station_miles") <= max_miles),
        ["id", *LOCATION_COLUMNS],
        ["station_miles"],
    )
    return confirmed.withColumnsRenamed(
        {"start_lat": "repaired_lat", "start_lng": "repaired_lng"}
    )


def count_stale_weather(
    records: DataFrame, max_gap: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Count reports per state whose weather was observed more than `max_gap` before or after the accident."""
    age_minutes = minutes_between("weather_timestamp", "start_time")
    max_minutes = max_gap / MINUTE
    return records.groupBy(normalize_code("state").alias("state")).agg(
        F.count("*").alias("reports"),
        F.count_if(F.isnull(age_minutes)).alias("undated"),
        F.count_if(age_minutes > max_minutes).alias("too_early"),
        F.count_if(age_minutes < -max_minutes).alias("too_late"),
        F.avg((F.abs(age_minutes) > max_minutes).cast("int")).alias("stale_share"),
    )


def count_severity_revisions(feed: DataFrame) -> DataFrame:
    """Count reports by first and final severity to measure how stable the initial label is.

    If a report has several messages with the same `received_at`, the highest severity is used.
    """
    first = F.min(
        F.struct("received_at", (-F.col("severity")).alias("rank"), "severity")
    )["severity"]
    final = F.max(F.struct("received_at", "severity"))["severity"]
    reports = (
        feed.where(has_id_and_valid_severity())
        .groupBy("id")
        .agg(first.alias("first_severity"), final.alias("final_severity"))
    )
    transitions = reports.groupBy("first_severity", "final_severity").agg(
        F.count("*").alias("reports")
    )
    first_severity_total = F.sum("reports").over(Window.partitionBy("first_severity"))
    return transitions.withColumn(
        "share_of_first", F.col("reports") / first_severity_total
    )
