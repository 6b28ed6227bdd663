"""Queries that run data quality checks and repairs on the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from milepost.functions.quality import CRITICAL_COLUMNS
from milepost.plans import datasets
from milepost.plans.gold import gold_rows
from milepost.quality import deliveries, imputation, losses, plausibility
from milepost.quality.lateness import count_late_arrivals
from milepost.quality.profile import profile_columns
from milepost.quality.spellings import find_spelling_variants
from milepost.schema import CITY_COLUMNS, FLAGGED_READINGS, WEATHER_READINGS
from milepost.sources import inputs
from milepost.sources.tables import overwrite_and_read
from milepost.workspace import new_folder


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landing file's header against the standard header."""
    return deliveries.check_headers(inputs.landing_lines(spark, data_dir))


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines from the landing files and return the quarantine table."""
    malformed_lines = deliveries.find_malformed_lines(
        inputs.landing_lines(spark, data_dir)
    )
    return overwrite_and_read(malformed_lines, new_folder(spark, "bad-lines"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw reports."""
    return profile_columns(inputs.reports(spark, data_dir))


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the full rows that Silver drops, and return their critical columns and rejection reason."""
    quarantine = overwrite_and_read(
        losses.find_rejected_rows(inputs.reports(spark, data_dir)),
        new_folder(spark, "quarantine"),
    )
    return quarantine.select(*CRITICAL_COLUMNS, "reason")


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which ids have exact or conflicting duplicates, and which columns differ."""
    return losses.describe_duplicates(inputs.reports(spark, data_dir))


def layer_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts of Bronze, Silver and Gold by month."""
    silver = datasets.silver(spark, data_dir, "start_time")
    return losses.reconcile_layers(
        inputs.reports(spark, data_dir), silver, gold_rows(silver)
    )


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed messages per day that a one-hour watermark could drop."""
    return count_late_arrivals(inputs.feed(spark, data_dir))


def id_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that differ only in case or surrounding whitespace and are therefore not deduplicated."""
    return find_spelling_variants(inputs.reports(spark, data_dir), "id")


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a city's accident counts, and map each to its most frequent spelling."""
    return find_spelling_variants(
        datasets.silver(spark, data_dir, *CITY_COLUMNS), "city", within=["state"]
    )


def implausible_values_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents that pass validation but have implausible readings, locations or durations."""
    silver = datasets.silver(
        spark, data_dir, *CRITICAL_COLUMNS, "end_time", *plausibility.PLAUSIBLE_RANGES
    )
    return plausibility.count_implausible_values(silver)


def swapped_coordinate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rejected reports that can be repaired by swapping latitude and longitude."""
    return plausibility.find_swapped_coordinates(
        inputs.reports(spark, data_dir), inputs.stations(spark, data_dir)
    )


def stale_weather_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per state whose weather was observed more than two hours before or after the accident."""
    return plausibility.count_stale_weather(inputs.reports(spark, data_dir))


def severity_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how often a report's first severity in the feed matches its final severity."""
    return plausibility.count_severity_revisions(inputs.feed(spark, data_dir))


def zero_fill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weather flags per state that are caused only by zero-filling missing readings."""
    return imputation.count_zero_fill_flags(inputs.reports(spark, data_dir))


def median_fill_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing readings with the median for the state and calendar month."""
    reports = inputs.reports(spark, data_dir).select(
        "id", "start_time", "state", *WEATHER_READINGS
    )
    return imputation.fill_with_medians(reports)


def station_fill_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing readings with the same station's latest observation from the preceding six hours."""
    imputed = imputation.fill_from_stations(inputs.reports(spark, data_dir))
    return imputed.select(
        "id", "start_time", "airport_code", *FLAGGED_READINGS, "filled_count"
    )
