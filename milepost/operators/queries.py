"""Queries that apply a single row-level operator or join to the raw reports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import cleaning, features
from milepost.operators.dedup import count_duplicates, keep_first
from milepost.operators.joins import lookup_join
from milepost.schema import FLAGGED_READINGS, LOCATION_COLUMNS, WEATHER_READINGS
from milepost.sources import inputs


def clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the address columns and upper-case the code columns."""
    return cleaning.clean_strings(
        _read_reports(spark, data_dir, *cleaning.NAME_COLUMNS, *cleaning.CODE_COLUMNS)
    )


def drop_null_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reports with a null id, severity, start time or start coordinate."""
    return cleaning.drop_null_critical(inputs.reports(spark, data_dir))


def fill_null_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing weather readings with zero."""
    return cleaning.fill_null_weather(_read_reports(spark, data_dir, *WEATHER_READINGS))


def filter_valid_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep reports whose severity and start coordinates are within valid ranges."""
    return cleaning.filter_valid_ranges(inputs.reports(spark, data_dir))


def flag_valid_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each report's temperature is within the valid range."""
    return cleaning.flag_valid_range(_read_reports(spark, data_dir, "temperature_f"))


def dedup_by_key(spark: SparkSession, data_dir: str, key: str = "id") -> DataFrame:
    """Deduplicate reports to one full row per key, without cleaning or validation."""
    return keep_first(inputs.reports(spark, data_dir), [key])


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports before and after deduplication by id."""
    return count_duplicates(inputs.reports(spark, data_dir), ["id"])


def date_partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year and month partition columns for each report."""
    return features.add_month(_read_reports(spark, data_dir, "start_time"))


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hour, weekday, weekend and rush hour features from the start time."""
    return features.add_temporal_features(_read_reports(spark, data_dir, "start_time"))


def location_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a string key for the start location and the displacement to the end location."""
    return features.add_location_features(
        _read_reports(spark, data_dir, *LOCATION_COLUMNS, "end_lat", "end_lng")
    )


def weather_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag extreme temperature, poor visibility and heavy wind."""
    return features.add_weather_flags(_read_reports(spark, data_dir, *FLAGGED_READINGS))


def infrastructure_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the types of road infrastructure near each accident."""
    return features.add_infrastructure_count(inputs.reports(spark, data_dir)).select(
        "id", "infrastructure_count"
    )


def select_ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feature table columns that already exist in the raw reports."""
    return features.select_feature_columns(inputs.reports(spark, data_dir))


def processing_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the query's processing timestamp, which is the same for every report."""
    return features.add_processing_time(
        _read_reports(spark, data_dir, "start_time"), "processed_at"
    )


def station_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join reports to weather stations on airport code. A report can match multiple station rows."""
    return lookup_join(
        inputs.reports(spark, data_dir),
        inputs.stations(spark, data_dir),
        ["airport_code"],
    )


def broadcast_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join reports to state profiles, keeping reports whose state has no profile."""
    reports = cleaning.clean_strings(_read_reports(spark, data_dir, "state"))
    return lookup_join(reports, inputs.state_profiles(spark, data_dir), ["state"])


def _read_reports(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return inputs.reports(spark, data_dir).select("id", *columns)
