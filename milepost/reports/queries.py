"""Report queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from milepost.plans import datasets
from milepost.plans.gold import gold_rows
from milepost.reports import conditions, durations, places, sketches, terms, trends
from milepost.schema import (
    CITY_COLUMNS,
    FLAGGED_READINGS,
    MONTH_COLUMNS,
    ROAD_FLAGS,
    STREET_COLUMNS,
)
from milepost.sources import inputs
from milepost.sources.tables import overwrite_and_read
from milepost.workspace import new_folder


def severity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up accident counts and severity by city, county and state, with a grand total."""
    return places.severity_by_area(
        datasets.silver(spark, data_dir, "state", "county", "city", "severity")
    )


def top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten streets with the most accidents in each state."""
    return places.top_streets_by_state(
        datasets.silver(spark, data_dir, *STREET_COLUMNS, "severity")
    )


def approx_heavy_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the streets that account for at least 0.2% of all raw reports."""
    return places.heavy_hitter_streets(inputs.reports(spark, data_dir))


def state_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare states by yearly accidents per 100,000 residents."""
    silver = datasets.silver(spark, data_dir, "state", "year")
    return places.rates_by_state(silver, inputs.state_profiles(spark, data_dir))


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by severity for each hour of the week."""
    return trends.hour_of_week_profile(
        gold_rows(datasets.silver(spark, data_dir, "start_time", "severity"))
    )


def daily_trend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's daily accident count with its rolling average and flag spikes."""
    return trends.daily_trend(datasets.silver(spark, data_dir, "state", "start_time"))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's monthly accident count with the same month of the prior year."""
    return trends.monthly_growth(
        datasets.silver(spark, data_dir, "state", *MONTH_COLUMNS)
    )


def utc_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert accident start times from local time to UTC."""
    return trends.convert_start_to_utc(
        datasets.silver(spark, data_dir, "id", "start_time", "timezone")
    )


def weather_flag_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare severity under every combination of the weather flags and rush hour."""
    silver = datasets.silver(
        spark, data_dir, "start_time", "severity", *FLAGGED_READINGS
    )
    return conditions.flag_cube(gold_rows(silver))


def weather_condition_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare severity under each reported weather condition, by day and by night."""
    silver = datasets.silver(
        spark, data_dir, "severity", "weather_condition", "sunrise_sunset"
    )
    return conditions.risk_by_weather(silver)


def road_feature_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of severe accidents with and without each road feature."""
    return conditions.risk_by_road_feature(
        datasets.silver(spark, data_dir, "severity", *ROAD_FLAGS)
    )


def condition_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of road, weather and time conditions, with their accident severity."""
    silver = datasets.silver(
        spark, data_dir, "start_time", "severity", *FLAGGED_READINGS, *ROAD_FLAGS
    )
    return conditions.frequent_conditions(silver)


def clearance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of road clearance time per state and severity."""
    return durations.clearance_times(
        datasets.silver(spark, data_dir, "state", "severity", "start_time", "end_time")
    )


def peak_open_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrently open accidents in each city."""
    return durations.responder_load(
        datasets.silver(spark, data_dir, *CITY_COLUMNS, "start_time", "end_time")
    )


def description_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the description terms most strongly associated with each severity."""
    return terms.top_terms_by_severity(
        datasets.silver(spark, data_dir, "severity", "description")
    )


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one location sketch per state and month, then estimate distinct locations from the stored sketches."""
    monthly = sketches.monthly_location_sketches(inputs.reports(spark, data_dir))
    return sketches.estimate_distinct_locations(
        overwrite_and_read(monthly, new_folder(spark, "spot-sketches"))
    )


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the weather readings per state, for reviewing the weather flag thresholds."""
    return sketches.weather_distribution(inputs.reports(spark, data_dir))
