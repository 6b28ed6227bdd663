"""Exact spatiotemporal range search for earlier events, avoiding an all-pairs join in dense areas.

Events with the same location and timestamp form one *site*. Space and time are divided into a grid of boxes, and
each site probes the few boxes within its search range. Sparse boxes are searched pairwise. Dense boxes are bisected
along each axis into sub-boxes (*parts*): a part entirely within a probe's range yields one aggregate row, a part out
of range is pruned, and only boundary parts are searched further. This caps the fan-out of any join at
`MAX_SITES_PER_BOX`. When counting, splitting stops once a box fits in one task, where `spatial.crowds` searches it.

Events have `lat` and `lng` in degrees and `at` in microseconds.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.geo import to_cartesian, chord_miles, great_circle_miles
from milepost.functions.times import to_micros
from milepost.operators.joins import null_safe_join
from milepost.session import SHUFFLE_PARTITIONS
from milepost.spatial.crowds import DenseNeighbourSearch
from milepost.workspace import Snapshot, materialise

# Comparing this many sites in generated code costs about as much as splitting their box.
MAX_SITES_PER_BOX = 512
# Link search benefits more from splitting, because a single match links a whole pair of cliques.
MAX_LINKED_SITES_PER_BOX = 64
# A task holds up to this many sites of a dense box and an eighth as many probes, using tens of megabytes.
MAX_SITES_PER_TASK = 300_000
_SHARES_PER_FULL_BOX = 8
SITE_COLUMNS = ("at", "lat", "lng")

_SPATIAL_AXES = ("x", "y", "z")
_AXES = ("at", *_SPATIAL_AXES)
_BOX_COLUMNS = [f"box_{axis}" for axis in _AXES]
_PART_COLUMNS = [f"part_{axis}" for axis in _AXES]
# Well above the rounding error of a chord length. Distances this close to the radius fall back to the haversine.
_MARGIN_MILES = 1e-7


@dataclass(frozen=True)
class SearchRange:
    """Matches sites within `miles` of the probe that are `min_age` to `max_age` older, inclusive."""

    miles: float
    min_age: timedelta
    max_age: timedelta

    def squared_chords(self) -> tuple[float, float]:
        """Return the squared chord length thresholds for definite and possible matches."""
        return (chord_miles(self.miles) - _MARGIN_MILES) ** 2, (
            chord_miles(self.miles) + _MARGIN_MILES
        ) ** 2

    def may_span(self, offset: Callable[[str], Column]) -> Column:
        """Build a predicate that is false when the x, y and z offsets are definitely out of range."""
        return _squared_length(offset) <= self.squared_chords()[1]

    def surely_spans(self, offset: Callable[[str], Column]) -> Column:
        return _squared_length(offset) <= self.squared_chords()[0]

    def bounds(self, axis: str) -> tuple[Column, Column]:
        """Return the lower and upper search bounds along `axis` for the site in the `probe` column."""
        origin = F.col(f"probe.{axis}")
        if axis == "at":
            return origin - to_micros(self.max_age), origin - to_micros(self.min_age)
        return origin - (self.miles + _MARGIN_MILES), origin + (
            self.miles + _MARGIN_MILES
        )


@dataclass(frozen=True)
class _Grid:
    miles: float
    microseconds: float

    def index(self, axis: str, position: Column) -> Column:
        return F.floor(
            position / float(self.microseconds if axis == "at" else self.miles)
        )

    def box(self, names: list[str]) -> dict[str, Column]:
        return {name: self.index(axis, F.col(axis)) for name, axis in zip(names, _AXES)}

    def scaled(self, factor: float) -> "_Grid":
        return _Grid(self.miles * factor, self.microseconds * factor)


def find_earlier_neighbours(
    events: DataFrame,
    search_range: SearchRange,
    max_sites_per_box: int = MAX_SITES_PER_BOX,
    max_sites_per_task: int = MAX_SITES_PER_TASK,
) -> DataFrame:
    """For each site with events in range, return the number of `neighbours` and the `latest` one with its `id`.

    Timestamp ties are broken by the lowest id.
    """
    # Labelling the sites in that order turns finding the latest into an integer max.
    deduplicated = events.groupBy(*SITE_COLUMNS).agg(
        F.count("*").alias("weight"), F.min("id").alias("id")
    )
    sites = materialise(
        deduplicated.orderBy("at", F.desc("id")).withColumn(
            "label", F.monotonically_increasing_id()
        )
    )
    search = _CountingSearch(search_range, max_sites_per_box, max_sites_per_task)
    matches = search.run(
        sites.drop("id"),
        _Grid(8 * search_range.miles, 2 * to_micros(search_range.max_age)),
    )
    summaries = matches.groupBy(
        *(F.col(f"probe.{name}").alias(name) for name in SITE_COLUMNS)
    ).agg(F.sum("weight").alias("neighbours"), F.max("label").alias("label"))
    return summaries.join(
        sites.select("label", F.struct("id", *SITE_COLUMNS).alias("latest")), "label"
    ).drop("label")


def with_clique_label(events: DataFrame, search_range: SearchRange) -> DataFrame:
    """Add a `label` identifying a grid box small enough that all its events are within range of each other."""
    indexes = [
        index.cast("string")
        for index in _clique_grid(search_range).box(_BOX_COLUMNS).values()
    ]
    return (
        events.withColumns(to_cartesian("lat", "lng"))
        .withColumn("label", F.concat_ws(",", *indexes))
        .drop(*_SPATIAL_AXES)
    )


def find_clique_links(
    events: DataFrame,
    search_range: SearchRange,
    max_sites_per_box: int = MAX_LINKED_SITES_PER_BOX,
) -> DataFrame:
    """Find pairs of different `with_clique_label` labels linked by at least one pair of events within range."""
    sites = materialise(
        events.select(*SITE_COLUMNS, "label").distinct().withColumn("weight", F.lit(1))
    )
    matches = _LinkSearch(search_range, max_sites_per_box).run(
        sites, _clique_grid(search_range).scaled(16)
    )
    return matches.selectExpr("probe.label AS later", "label AS earlier").where(
        "later <> earlier"
    )


@dataclass(frozen=True)
class _RangeSearch:
    """Emits partial aggregates (total `weight`, max `label`) covering each site in range of a `probe` exactly once."""

    reach: SearchRange
    max_sites_per_box: int
    max_sites_per_task: int = 0

    def run(self, sites: DataFrame, grid: _Grid) -> DataFrame:
        sites = sites.withColumns(to_cartesian("lat", "lng"))
        probes = self._probes(sites, grid)
        results = []
        while True:
            sites = sites.withColumns(grid.box(_BOX_COLUMNS))
            dense_counts = (
                sites.groupBy(*_BOX_COLUMNS)
                .count()
                .where(F.col("count") > self.max_sites_per_box)
            )
            dense_snapshot = Snapshot(dense_counts, most=F.max("count"))
            if dense_snapshot.is_empty or grid.miles < _MARGIN_MILES:
                dense_snapshot.discard()
                return reduce(
                    DataFrame.unionByName, results, self._site_by_site(probes, sites)
                )
            dense_boxes = dense_snapshot.keep()
            results.append(
                self._site_by_site(
                    probes,
                    null_safe_join(sites, dense_boxes, _BOX_COLUMNS, "left_anti"),
                )
            )
            results += self._in_tasks(
                probes,
                sites,
                dense_boxes.where(F.col("count") <= self.max_sites_per_task),
            )
            if dense_snapshot.measures["most"] <= self.max_sites_per_task:
                return reduce(DataFrame.unionByName, results)
            to_split = dense_boxes.where(F.col("count") > self.max_sites_per_task)
            sites = materialise(
                null_safe_join(sites, to_split, _BOX_COLUMNS, "left_semi")
            )
            grid = grid.scaled(0.5)
            candidates = self._meet_parts(
                probes, sites.withColumns(grid.box(_PART_COLUMNS))
            )
            candidates = materialise(
                _repartition_by_keys(
                    candidates, [f"probe.{name}" for name in SITE_COLUMNS]
                )
            )
            results.append(
                candidates.where("is_answered").select("probe", "weight", "label")
            )
            probes = (
                self._still_open(candidates)
                .select("probe", *_PART_COLUMNS)
                .toDF("probe", *_BOX_COLUMNS)
            )

    def _probes(self, sites: DataFrame, grid: _Grid) -> DataFrame:
        probes = sites.select(
            F.struct(*SITE_COLUMNS, *_SPATIAL_AXES, "label").alias("probe")
        )
        for name, axis in zip(_BOX_COLUMNS, _AXES):
            first, last = (grid.index(axis, bound) for bound in self.reach.bounds(axis))
            probes = probes.withColumn(name, F.explode(F.sequence(first, last)))
        return probes

    def _site_by_site(self, probes: DataFrame, sites: DataFrame) -> DataFrame:
        def offset(axis: str) -> Column:
            return F.expr(f"probe.{axis} - {axis}")

        miles = great_circle_miles(
            *map(F.col, ("lat", "lng", "probe.lat", "probe.lng"))
        )
        in_radius = self.reach.may_span(offset) & (
            self.reach.surely_spans(offset) | (miles <= self.reach.miles)
        )
        pairs = probes.join(sites, _BOX_COLUMNS).where(
            F.col("at").between(*self.reach.bounds("at")) & in_radius
        )
        return pairs.select("probe", "weight", "label")

    def _meet_parts(self, probes: DataFrame, sites: DataFrame) -> DataFrame:
        """Join each probe to the sub-boxes that may be in range (at most 16) and flag those entirely in range."""
        parts = sites.groupBy(*_BOX_COLUMNS, *_PART_COLUMNS).agg(
            F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
            F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
            F.sum("weight").alias("weight"),
            F.max("label").alias("label"),
            (F.min("label") == F.max("label")).alias("has_one_label"),
        )
        earliest, latest = self.reach.bounds("at")
        overlaps = (F.col("high.at") >= earliest) & (F.col("low.at") <= latest)
        overlaps &= self.reach.may_span(
            lambda a: F.expr(f"greatest(low.{a} - probe.{a}, probe.{a} - high.{a}, 0D)")
        )
        is_inside = (F.col("low.at") >= earliest) & (F.col("high.at") <= latest)
        is_inside &= self.reach.surely_spans(
            lambda a: F.expr(f"greatest(probe.{a} - low.{a}, high.{a} - probe.{a})")
        )
        candidates = probes.join(parts, _BOX_COLUMNS).where(overlaps)
        return candidates.withColumn(
            "is_answered", is_inside & self._can_stand_for_its_sites()
        ).drop("low", "high", *_BOX_COLUMNS)

    def _in_tasks(
        self, probes: DataFrame, sites: DataFrame, boxes: DataFrame
    ) -> list[DataFrame]:
        return []

    def _can_stand_for_its_sites(self) -> Column:
        return F.lit(True)

    def _still_open(self, candidates: DataFrame) -> DataFrame:
        return candidates.where("NOT is_answered")


class _CountingSearch(_RangeSearch):
    """Range search whose labels increase with time, so one task can aggregate a whole box using prefix sums."""

    def _in_tasks(
        self, probes: DataFrame, sites: DataFrame, boxes: DataFrame
    ) -> list[DataFrame]:
        """Salt each box's probes into buckets, replicate its sites to every bucket and search each in memory."""
        group_keys = [*_BOX_COLUMNS, "share"]
        num_buckets = F.ceil(
            F.count("*") * _SHARES_PER_FULL_BOX / self.max_sites_per_task
        ).alias("shares")
        bucket_counts = materialise(
            null_safe_join(probes, boxes, _BOX_COLUMNS, "left_semi")
            .groupBy(*_BOX_COLUMNS)
            .agg(num_buckets)
        )
        earliest, latest = self.reach.bounds("at")
        salted = null_safe_join(probes, bucket_counts, _BOX_COLUMNS).select(
            *_BOX_COLUMNS,
            F.pmod(F.xxhash64("probe.label"), "shares").alias("share"),
            "probe",
            *(f"probe.{name}" for name in ("lat", "lng", *_SPATIAL_AXES)),
            earliest.alias("earliest"),
            latest.alias("latest"),
        )
        replicated = null_safe_join(sites, bucket_counts, _BOX_COLUMNS).withColumn(
            "share", F.explode(F.expr("sequence(0L, shares - 1)"))
        )
        # Both sides derive from `sites`. Re-alias one side's columns to avoid ambiguous references.
        left, right = (
            _repartition_by_keys(df, group_keys).groupBy(*group_keys)
            for df in (salted, replicated.toDF(*replicated.columns))
        )
        schema = f"probe {probes.schema['probe'].dataType.simpleString()}, weight long, label long"
        search = DenseNeighbourSearch(self.reach.miles, *self.reach.squared_chords())
        return [
            left.cogroup(right).applyInArrow(
                lambda probe_table, site_table: search.count(probe_table, site_table),
                schema,
            )
        ]


class _LinkSearch(_RangeSearch):
    """Range search that finds every label in range but needs only one match per pair of labels."""

    def _can_stand_for_its_sites(self) -> Column:
        return F.col("has_one_label")

    def _still_open(self, candidates: DataFrame) -> DataFrame:
        label_pair = {
            "own": F.col("probe.label"),
            "other": F.when(F.col("has_one_label"), F.col("label")),
        }
        candidates = candidates.withColumns(label_pair).where("NOT (own <=> other)")
        linked_pairs = candidates.where("is_answered").select(*label_pair).distinct()
        return null_safe_join(
            candidates.where("NOT is_answered"),
            linked_pairs,
            list(label_pair),
            "left_anti",
        )


def _clique_grid(search_range: SearchRange) -> _Grid:
    return _Grid(
        chord_miles(search_range.miles) / math.sqrt(3), to_micros(search_range.max_age)
    ).scaled(0.999)


def _repartition_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition across all shuffle partitions regardless of size, as dense-box rows are small but compute-heavy."""
    return df.repartition(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)), *keys)


def _squared_length(offset: Callable[[str], Column]) -> Column:
    return sum(delta * delta for delta in map(offset, _SPATIAL_AXES))
