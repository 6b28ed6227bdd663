"""Accident hotspot detection by exact location, grid cell and zone of adjacent cells."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.severity import sum_counts, count_accidents, count_severe
from milepost.functions.times import SECOND, micros_between, whole
from milepost.operators.graphs import connected_components
from milepost.operators.joins import null_safe_join
from milepost.operators.running import max_preceding, with_running_aggregates
from milepost.schema import LOCATION_COLUMNS
from milepost.workspace import materialise

CELLS_PER_DEGREE = 100
MIN_DENSE_ACCIDENTS = 3
_CELL = ("cell_y", "cell_x")
_NEIGHBOURHOOD = tuple(product((-1, 0, 1), repeat=2))


def aggregate_by_cell(
    silver: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Count accidents and severe accidents in each non-empty grid cell."""
    cell = [
        F.floor(F.col(coord) * cells_per_degree).cast("int").alias(name)
        for coord, name in zip(LOCATION_COLUMNS, _CELL)
    ]
    return silver.groupBy(*cell).agg(count_accidents(), count_severe())


def mark_peaks(cells: DataFrame, min_accidents: int = MIN_DENSE_ACCIDENTS) -> DataFrame:
    """Add the accident total of each cell's 3x3 neighbourhood and flag dense cells that are strict local maxima."""
    is_centre = F.expr("dy = 0 AND dx = 0")
    shifted = _shift_cells(cells, _NEIGHBOURHOOD)
    neighbourhoods = shifted.groupBy(*_CELL).agg(
        F.max(F.when(is_centre, F.col("accidents"))).alias("accidents"),
        F.max(F.when(is_centre, F.col("severe_accidents"))).alias("severe_accidents"),
        F.sum("accidents").alias("area_accidents"),
        F.max(F.when(is_centre, 0).otherwise(F.col("accidents"))).alias(
            "busiest_neighbour"
        ),
    )
    is_peak = (F.col("accidents") >= min_accidents) & (
        F.col("accidents") > F.col("busiest_neighbour")
    )
    return (
        neighbourhoods.where(F.isnotnull("accidents"))
        .withColumn("is_peak", is_peak)
        .drop("busiest_neighbour")
    )


def merge_cells_into_zones(
    cells: DataFrame, min_accidents: int = MIN_DENSE_ACCIDENTS
) -> DataFrame:
    """Merge dense cells that share an edge or corner into zones, each identified by its minimum cell."""
    dense = materialise(
        cells.where(F.col("accidents") >= min_accidents).select(*_CELL, "accidents")
    )
    dense = dense.withColumn("node", F.struct(*_CELL))
    # Adjacency is symmetric, so half of the offsets are enough to find every pair.
    shifted = _shift_cells(
        dense.withColumnRenamed("node", "origin"),
        [offset for offset in _NEIGHBOURHOOD if offset > (0, 0)],
    )
    components = connected_components(
        shifted.join(dense, list(_CELL)).select("origin", "node")
    )
    zone = {
        "zone_y": F.coalesce("component.cell_y", "cell_y"),
        "zone_x": F.coalesce("component.cell_x", "cell_x"),
    }
    members = (
        dense.join(components, "node", "left")
        .withColumns(zone)
        .drop("node", "component")
    )
    zones = members.groupBy(*zone).agg(
        F.count("*").alias("zone_cells"), F.sum("accidents").alias("zone_accidents")
    )
    return null_safe_join(members, zones, list(zone))


def find_repeat_locations(silver: DataFrame) -> DataFrame:
    """Summarise exact start locations with multiple accidents, including the shortest gap between them."""
    counts = silver.groupBy(*LOCATION_COLUMNS, "start_time").agg(
        count_accidents(), count_severe(), F.min("id").alias("id")
    )
    gap = F.when(F.col("accidents") > 1, 0).otherwise(
        micros_between("previous", "start_time")
    )
    is_new_day = ~F.equal_null(F.to_date("previous"), F.to_date("start_time"))
    return (
        with_running_aggregates(
            counts, LOCATION_COLUMNS, "start_time", previous=max_preceding("start_time")
        )
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            *sum_counts("accidents", "severe_accidents"),
            F.count_if(is_new_day).alias("active_days"),
            F.min("start_time").alias("first_time"),
            F.max("start_time").alias("last_time"),
            whole(SECOND, F.min(gap)).alias("shortest_gap_seconds"),
            F.max_by("id", "start_time").alias("latest_id"),
        )
        .where("accidents > 1")
    )


def _shift_cells(cells: DataFrame, offsets: Sequence[tuple[int, int]]) -> DataFrame:
    """Explode each cell into one shifted row per grid offset, keeping the offset in `dy` and `dx`."""
    exploded = cells.select(
        "*",
        F.inline(
            F.array(*(F.expr(f"struct({dy} AS dy, {dx} AS dx)") for dy, dx in offsets))
        ),
    )
    return exploded.withColumns(
        {"cell_y": F.expr("cell_y + dy"), "cell_x": F.expr("cell_x + dx")}
    )
