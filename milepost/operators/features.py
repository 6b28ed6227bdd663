"""Row-level feature engineering."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.quality import any_of
from milepost.operators.cleaning import get_existing_columns

# Days are numbered from 1 (Sunday). Hour ranges are inclusive, so the morning rush lasts until 09:59.
WEEKEND_DAYS = (1, 7)
RUSH_HOURS = ((7, 9), (16, 19))
# Weather readings beyond these thresholds are flagged.
MILD_TEMPERATURE_F = (32, 100)
MIN_VISIBILITY_MI = 2
MAX_WIND_MPH = 30
# The road flags that count as infrastructure.
INFRASTRUCTURE_FLAGS = (
    "amenity",
    "bump",
    "crossing",
    "give_way",
    "junction",
    "railway",
    "roundabout",
    "station",
    "stop",
    "traffic_signal",
)
# The columns of the feature table, in order.
FEATURE_TABLE_COLUMNS = (
    "severity",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "is_rush_hour",
    "start_lat",
    "start_lng",
    "state",
    "temperature_f",
    "humidity_pct",
    "visibility_mi",
    "wind_speed_mph",
    "extreme_temp",
    "poor_visibility",
    "heavy_wind",
    "infrastructure_count",
    "distance_mi",
    "id",
    "year",
    "month",
)


def _to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.coalesce(F.when(condition, 1), F.lit(0))


def add_month(df: DataFrame, time_col: str = "start_time") -> DataFrame:
    """Add `year` and `month`, the partition columns of the layers."""
    return df.withColumns({"year": F.year(time_col), "month": F.month(time_col)})


def add_temporal_features(df: DataFrame, time_col: str = "start_time") -> DataFrame:
    """Add the hour of day, the day of week, and flags for weekends and rush hours."""
    hour = F.hour(time_col)
    day = F.dayofweek(time_col)
    return df.withColumns(
        {
            "hour_of_day": hour,
            "day_of_week": day,
            "is_weekend": _to_flag(day.isin(*WEEKEND_DAYS)),
            "is_rush_hour": _to_flag(
                any_of(hour.between(*hours) for hours in RUSH_HOURS)
            ),
        }
    )


def add_location_features(df: DataFrame) -> DataFrame:
    """Add the start coordinates as a string key, and the distance in degrees to the end point (0 if missing)."""
    dlat = F.col("end_lat") - F.col("start_lat")
    dlng = F.col("end_lng") - F.col("start_lng")
    is_end_missing = F.isnull("end_lat") | F.isnull("end_lng")
    return df.withColumns(
        {
            "lat_lng": F.concat_ws(
                ",",
                F.col("start_lat").cast("string"),
                F.col("start_lng").cast("string"),
            ),
            "distance_moved": F.when(is_end_missing, 0.0).otherwise(
                F.sqrt(dlat * dlat + dlng * dlng)
            ),
        }
    )


def add_weather_flags(df: DataFrame) -> DataFrame:
    """Flag extreme temperature, poor visibility and heavy wind, skipping flags whose input column is missing.

    Null readings are not flagged. NaN compares greater than any number, following Spark semantics.
    """
    rules = {
        "temperature_f": (
            "extreme_temp",
            ~F.col("temperature_f").between(*MILD_TEMPERATURE_F),
        ),
        "visibility_mi": (
            "poor_visibility",
            F.col("visibility_mi") < MIN_VISIBILITY_MI,
        ),
        "wind_speed_mph": ("heavy_wind", F.col("wind_speed_mph") > MAX_WIND_MPH),
    }
    return df.withColumns(
        {
            name: _to_flag(rule)
            for column, (name, rule) in rules.items()
            if column in df.columns
        }
    )


def add_infrastructure_count(
    df: DataFrame, flags: Sequence[str] = INFRASTRUCTURE_FLAGS
) -> DataFrame:
    """Add the number of flags that are true. Null flags and missing columns count as false."""
    return df.withColumn(
        "infrastructure_count",
        sum(
            (_to_flag(F.col(flag)) for flag in get_existing_columns(df, flags)),
            F.lit(0),
        ),
    )


def select_feature_columns(df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Select the feature table columns that exist in `df`, followed by `extra_cols`."""
    return df.select(*get_existing_columns(df, FEATURE_TABLE_COLUMNS), *extra_cols)


def add_processing_time(
    df: DataFrame, column: str, run_time: datetime | None = None
) -> DataFrame:
    """Add a constant timestamp column set to `run_time`, defaulting to the query's current timestamp."""
    return df.withColumn(
        column, F.current_timestamp() if run_time is None else F.lit(run_time)
    )
