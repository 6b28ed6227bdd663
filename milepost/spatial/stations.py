"""Nearest weather station lookup for each accident, with no distance limit.

Building a candidate list per grid cell avoids a cross join of accidents and stations. A station cannot be the
nearest to any point in a cell if its distance from the cell's centre exceeds the nearest station's by more than the
cell's diameter. Candidates are pruned from coarse to fine grid levels, for non-empty cells only, until the lists
are short enough.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.geo import EARTH_RADIUS_MILES, great_circle_miles
from milepost.functions.quality import VALID_RANGES
from milepost.operators.cleaning import filter_valid_ranges
from milepost.operators.dedup import keep_first
from milepost.operators.joins import lookup_join
from milepost.schema import LOCATION_COLUMNS
from milepost.workspace import Snapshot, materialise

MAX_CANDIDATES = 64

# Level 0 covers the globe with two 180-degree cells. Each further level splits a cell 6 by 6, down to 0.3 miles.
_ROOT_CELL_DEGREES = 180
_SPLIT_FACTOR = 6
_FIRST_CHECKED_LEVEL, _LAST_LEVEL = 3, 6
_CELL = ["cell_y", "cell_x"]
_POSITION = ("station_lat", "station_lng")


def filter_valid_positions(stations: DataFrame) -> DataFrame:
    """Keep stations with a valid latitude and longitude."""
    return filter_valid_ranges(
        stations,
        {
            coord: VALID_RANGES[range_key]
            for coord, range_key in zip(_POSITION, LOCATION_COLUMNS)
        },
    )


def find_nearest_stations(
    silver: DataFrame, stations: DataFrame, max_shortlist: int = MAX_CANDIDATES
) -> DataFrame:
    """Return each accident's nearest station, its distance, and whether it matches the reported `airport_code`."""
    accidents = materialise(silver.select("id", "airport_code", *LOCATION_COLUMNS))
    unique_stations = (
        filter_valid_positions(stations)
        .groupBy(*_POSITION)
        .agg(F.min("airport_code").alias("code"))
    )
    level, candidate_lists = _build_candidate_lists(
        accidents, unique_stations, max_shortlist
    )

    def to_distance_struct(station: Column) -> Column:
        miles = great_circle_miles(
            *map(F.col, LOCATION_COLUMNS),
            station["station_lat"],
            station["station_lng"],
        )
        return F.struct(miles.alias("miles"), station["code"].alias("code"))

    matched = lookup_join(
        accidents.select("*", *_cell_at_level(level)), candidate_lists.keep(), _CELL
    )
    nearest = matched.select(
        "id",
        "airport_code",
        F.array_min(F.transform("stations", to_distance_struct)).alias("nearest"),
    )
    if candidate_lists.measures["has_overflow"]:
        nearest = keep_first(nearest, ["id"], ["nearest"])
    return nearest.select(
        "id",
        "airport_code",
        F.col("nearest.code").alias("nearest_code"),
        F.col("nearest.miles").alias("nearest_miles"),
        F.coalesce(F.col("airport_code") == F.col("nearest.code"), F.lit(False)).alias(
            "code_matches"
        ),
    )


def _build_candidate_lists(
    accidents: DataFrame, stations: DataFrame, max_shortlist: int
) -> tuple[int, Snapshot]:
    """Refine the grid until each cell's candidate `stations` fit on one page or the last level is reached.

    Return that level and its candidate lists, with one row per cell and page.
    """
    candidates = stations.select(
        "*", F.lit(0).alias("cell_y"), F.explode(F.lit([0, 1])).alias("cell_x")
    )
    page = F.floor((F.col("rank") - 1) / max_shortlist).alias("page")
    candidate_lists = None
    for level in range(1, _LAST_LEVEL + 1):
        candidates = _prune_candidates(
            candidates, accidents.select(*_cell_at_level(level)).distinct(), level
        )
        if level >= _FIRST_CHECKED_LEVEL:
            pages = candidates.groupBy(*_CELL, page).agg(
                F.collect_list(F.struct(*stations.columns)).alias("stations")
            )
            previous_lists = candidate_lists
            candidate_lists = Snapshot(pages, has_overflow=F.max("page") > 0)
            if previous_lists:
                previous_lists.discard()
            if not candidate_lists.measures["has_overflow"]:
                break
            candidates = candidate_lists.rows.select(*_CELL, F.inline("stations"))
    return level, candidate_lists


def _prune_candidates(candidates: DataFrame, cells: DataFrame, level: int) -> DataFrame:
    """Join each cell to its parent's candidates and keep those that could be nearest to a point in the cell."""
    parent = {f"parent_{name}": F.expr(f"{name} DIV {_SPLIT_FACTOR}") for name in _CELL}
    inherited = cells.withColumns(parent).join(
        candidates.withColumnsRenamed(dict(zip(_CELL, parent))), list(parent)
    )
    degrees = _ROOT_CELL_DEGREES / _SPLIT_FACTOR**level
    centre = (F.col("cell_y") + 0.5) * degrees - 90, (
        F.col("cell_x") + 0.5
    ) * degrees - 180
    diameter = 1.001 * math.sqrt(2) * math.radians(degrees) * EARTH_RADIUS_MILES
    window = Window.partitionBy(*_CELL).orderBy("miles")
    return (
        inherited.withColumn(
            "miles", great_circle_miles(*centre, *map(F.col, _POSITION))
        )
        .withColumns(
            {
                "rank": F.row_number().over(window),
                "max_miles": F.first("miles").over(window) + diameter,
            }
        )
        .where("miles <= max_miles")
        .select(*_CELL, *_POSITION, "code", "rank")
    )


def _cell_at_level(level: int) -> list[Column]:
    """Return an accident's cell at `level`, derived from the finest level so rounding is consistent across levels."""
    grid_rows = _SPLIT_FACTOR**_LAST_LEVEL
    cell_y = F.least(
        F.floor((F.col("start_lat") + 90) * grid_rows / _ROOT_CELL_DEGREES),
        F.lit(grid_rows - 1),
    )
    cell_x = F.least(
        F.floor((F.col("start_lng") + 180) * grid_rows / _ROOT_CELL_DEGREES),
        F.lit(2 * grid_rows - 1),
    )
    span = _SPLIT_FACTOR ** (_LAST_LEVEL - level)
    return [
        F.floor(cell_y / span).alias("cell_y"),
        F.floor(cell_x / span).alias("cell_x"),
    ]
