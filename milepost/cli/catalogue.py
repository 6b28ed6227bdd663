"""Registry of the reports, streams and queries that can be run by name."""

import inspect
from collections.abc import Callable
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from milepost.cli.context import Context
from milepost.ml import diagnostics
from milepost.ml.dataset import complete_rows, train_test_split
from milepost.ml.severity import score
from milepost.plans.gold import gold_rows, find_stale_rows
from milepost.plans.history import build_severity_history
from milepost.plans.silver import build_change_log, get_latest_versions, silver_rows
from milepost.quality import deliveries, imputation, losses, plausibility
from milepost.quality.lateness import count_late_arrivals
from milepost.quality.profile import profile_columns
from milepost.quality.spellings import find_spelling_variants
from milepost.reports import conditions, durations, places, sketches, terms, trends
from milepost.schema import MONTH_COLUMNS
from milepost.sources.raw_csv import read_lines
from milepost.spatial import hotspots, incidents
from milepost.spatial.clusters import cluster_locations
from milepost.spatial.stations import find_nearest_stations
from milepost.streaming import alerts, layers, monitors
from milepost.streaming.episodes import start_street_episodes
from milepost.streaming.resends import start_dropping_resends
from milepost.streaming.runner import FeedJob

_QUERY_PACKAGES = (
    "plans",
    "sources",
    "operators",
    "quality",
    "reports",
    "spatial",
    "streaming",
    "ml",
)


def _score_test_rows(job: Context) -> DataFrame:
    return score(job.model, train_test_split(job.gold)[1])


# Reports read the persisted layers, so cleaning runs once instead of once per report.
REPORTS: dict[str, Callable[[Context], DataFrame]] = {
    "csv_header_check": lambda job: deliveries.check_headers(
        read_lines(job.spark, job.folders.raw)
    ),
    "csv_bad_lines": lambda job: deliveries.find_malformed_lines(
        read_lines(job.spark, job.folders.raw)
    ),
    "column_profile": lambda job: profile_columns(job.bronze.drop(*MONTH_COLUMNS)),
    "duplicate_conflicts": lambda job: losses.describe_duplicates(job.bronze),
    "silver_quarantine": lambda job: losses.find_rejected_rows(job.bronze),
    "layer_row_audit": lambda job: losses.reconcile_layers(
        job.bronze, job.silver, job.gold
    ),
    "stale_gold_rows": lambda job: find_stale_rows(job.silver, job.gold),
    "id_spelling_variants": lambda job: find_spelling_variants(job.bronze, "id"),
    "city_spelling_variants": lambda job: find_spelling_variants(
        job.silver, "city", within=["state"]
    ),
    "implausible_values_audit": lambda job: plausibility.count_implausible_values(
        job.silver
    ),
    "swapped_coordinate_repairs": lambda job: plausibility.find_swapped_coordinates(
        job.bronze, job.stations
    ),
    "stale_weather_audit": lambda job: plausibility.count_stale_weather(job.bronze),
    "severity_revisions": lambda job: plausibility.count_severity_revisions(job.feed),
    "zero_fill_impact": lambda job: imputation.count_zero_fill_flags(job.bronze),
    "median_fill_weather": lambda job: imputation.fill_with_medians(job.bronze),
    "station_fill_weather": lambda job: imputation.fill_from_stations(job.bronze),
    "late_arrival_audit": lambda job: count_late_arrivals(job.feed),
    "severity_history": lambda job: build_severity_history(job.feed),
    "silver_change_log": lambda job: build_change_log(
        job.silver, get_latest_versions(job.feed)
    ),
    "severity_rollup": lambda job: places.severity_by_area(job.silver),
    "top_streets": lambda job: places.top_streets_by_state(job.silver),
    "approx_heavy_streets": lambda job: places.heavy_hitter_streets(job.bronze),
    "state_rates": lambda job: places.rates_by_state(job.silver, job.state_profiles),
    "hour_weekday_profile": lambda job: trends.hour_of_week_profile(job.gold),
    "daily_trend_spikes": lambda job: trends.daily_trend(job.silver),
    "year_over_year": lambda job: trends.monthly_growth(job.silver),
    "utc_start_times": lambda job: trends.convert_start_to_utc(job.silver),
    "weather_flag_cube": lambda job: conditions.flag_cube(job.gold),
    "weather_condition_risk": lambda job: conditions.risk_by_weather(job.silver),
    "road_feature_risk": lambda job: conditions.risk_by_road_feature(job.silver),
    "condition_itemsets": lambda job: conditions.frequent_conditions(job.silver),
    "clearance_percentiles": lambda job: durations.clearance_times(job.silver),
    "peak_open_accidents": lambda job: durations.responder_load(job.silver),
    "description_terms": lambda job: terms.top_terms_by_severity(job.silver),
    "approx_distinct_locations": lambda job: sketches.estimate_distinct_locations(
        sketches.monthly_location_sketches(job.bronze)
    ),
    "approx_weather_quantiles": lambda job: sketches.weather_distribution(job.bronze),
    "nearest_station": lambda job: find_nearest_stations(job.silver, job.stations),
    "repeat_locations": lambda job: hotspots.find_repeat_locations(job.silver),
    "grid_hotspots": lambda job: hotspots.mark_peaks(
        hotspots.aggregate_by_cell(job.silver)
    ),
    "hotspot_zones": lambda job: hotspots.merge_cells_into_zones(
        hotspots.aggregate_by_cell(job.silver)
    ),
    "location_clusters": lambda job: cluster_locations(job.silver),
    "secondary_accidents": lambda job: incidents.find_secondaries(job.silver),
    "secondary_chains": lambda job: incidents.trace_cascades(
        incidents.find_secondaries(job.silver)
    ),
    "same_incident_groups": lambda job: incidents.group_incidents(job.silver),
    "feature_correlations": lambda job: diagnostics.compute_correlations(job.gold),
    "feature_drift": lambda job: diagnostics.compute_feature_drift(
        job.gold, gold_rows(silver_rows(job.feed))
    ),
}

# Each entry returns a streaming job with all arguments bound except the feed, target table and runner.
FEED_STREAMS: dict[str, Callable[[Context], FeedJob]] = {
    "silver_upsert": lambda job: layers.start_silver,
    "gold_features": lambda job: layers.start_features,
    "predict": lambda job: partial(layers.start_predictions, model=job.model),
    "drop_resends": lambda job: start_dropping_resends,
    "hourly_counts": lambda job: monitors.start_hourly_counts,
    "region_quality": lambda job: partial(
        monitors.start_region_quality, state_profiles=job.state_profiles
    ),
    "city_surges": lambda job: alerts.start_city_surges,
    "severity_escalations": lambda job: alerts.start_escalations,
    "street_episodes": lambda job: start_street_episodes,
}


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `queries` modules by name. Each reads a data directory's input tables."""
    modules = [
        import_module(f"milepost.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
