"""Spatial queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from milepost.plans import datasets
from milepost.schema import LOCATION_COLUMNS
from milepost.sources import inputs
from milepost.spatial import hotspots, incidents
from milepost.spatial.clusters import cluster_locations
from milepost.spatial.stations import find_nearest_stations


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each accident's nearest weather station, to fill in missing codes and flag suspect ones."""
    silver = datasets.silver(spark, data_dir, "id", "airport_code", *LOCATION_COLUMNS)
    return find_nearest_stations(silver, inputs.stations(spark, data_dir))


def repeat_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact locations with repeat accidents and the shortest gap between them."""
    return hotspots.find_repeat_locations(_load_accidents(spark, data_dir))


def grid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per 0.01-degree grid cell and flag local maxima."""
    return hotspots.mark_peaks(
        hotspots.aggregate_by_cell(_load_accidents(spark, data_dir))
    )


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent dense grid cells into zones and corridors of any shape."""
    return hotspots.merge_cells_into_zones(
        hotspots.aggregate_by_cell(_load_accidents(spark, data_dir))
    )


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accident locations into 20 k-means clusters, each with its centroid."""
    return cluster_locations(_load_accidents(spark, data_dir))


def secondary_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents that occurred within an hour and half a mile of another, and identify the likely primary."""
    return incidents.find_secondaries(_load_accidents(spark, data_dir))


def secondary_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each secondary accident back to the root of its chain."""
    return incidents.trace_cascades(secondary_accidents(spark, data_dir))


def same_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate reports that describe the same accident under different ids."""
    return incidents.group_incidents(_load_accidents(spark, data_dir))


def _load_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.silver(
        spark, data_dir, "id", "severity", "start_time", *LOCATION_COLUMNS
    )
