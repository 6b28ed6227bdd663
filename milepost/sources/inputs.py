"""Readers for the input tables, each stored as `<name>.parquet` in one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from milepost.schema import DOUBLE, FEED_SCHEMA, INT, RECORD_SCHEMA, TEXT, build_schema
from milepost.session import prepare_session

SCHEMAS: dict[str, StructType] = {
    "accident_reports": RECORD_SCHEMA,
    "accident_feed": FEED_SCHEMA,
    "landing_lines": build_schema(file_name=TEXT, line_no=LongType(), line_text=TEXT),
    "weather_stations": build_schema(
        airport_code=TEXT,
        station_name=TEXT,
        station_lat=DOUBLE,
        station_lng=DOUBLE,
        elevation_ft=INT,
    ),
    "state_profiles": build_schema(
        state=TEXT, state_name=TEXT, region_name=TEXT, population=LongType()
    ),
}


def read_input(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the table at `path` with the named input's schema. Timestamps without a time zone are not shifted."""
    prepare_session(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_input(spark, name, f"{data_dir}/{name}.parquet")


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical accident reports, which are typed but not cleaned."""
    return _read(spark, data_dir, "accident_reports")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read recorded live feed messages: reports with a `received_at` timestamp."""
    return _read(spark, data_dir, "accident_feed")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered lines of the raw CSV files."""
    return _read(spark, data_dir, "landing_lines")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read weather stations. A relocated station has multiple rows."""
    return _read(spark, data_dir, "weather_stations")


def state_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the name, region and population of each state."""
    return _read(spark, data_dir, "state_profiles")
