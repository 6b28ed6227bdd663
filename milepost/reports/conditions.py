"""Severity reports by weather, road features and time of day."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.quality import concat_matching_names
from milepost.functions.severity import (
    sum_counts,
    count_accidents,
    count_severe,
    severe_share,
)
from milepost.operators.features import add_temporal_features, add_weather_flags
from milepost.schema import ROAD_FLAGS
from milepost.workspace import Snapshot

_CUBE_FLAGS = ("extreme_temp", "poor_visibility", "heavy_wind", "is_rush_hour")
_ITEMS = sorted([*ROAD_FLAGS, *_CUBE_FLAGS, "is_weekend"])
_COUNTS = ("accidents", "severe_accidents")


def flag_cube(gold: DataFrame) -> DataFrame:
    """Aggregate severity over a cube of the weather and rush hour flags. A null flag marks a subtotal."""
    base_counts = gold.groupBy(*_CUBE_FLAGS).agg(
        count_accidents(), count_severe(), F.sum("severity").alias("grades")
    )
    cube = base_counts.cube(*_CUBE_FLAGS).agg(*sum_counts(*_COUNTS, "grades"))
    return cube.select(
        *_CUBE_FLAGS,
        "accidents",
        severe_share(),
        F.expr("grades / accidents AS mean_severity"),
    )


def risk_by_weather(silver: DataFrame) -> DataFrame:
    """Compute the share of severe accidents by weather label and day/night, and its lift over the overall share."""

    def normalize_label(column: str) -> Column:
        return F.when(F.trim(column) != "", F.lower(F.trim(column))).otherwise(
            "unknown"
        )

    labels = [
        normalize_label("weather_condition").alias("weather_label"),
        normalize_label("sunrise_sunset").alias("daylight"),
    ]
    counts = silver.groupBy(*labels).agg(count_accidents(), count_severe())
    lift = F.try_divide(
        severe_share(),
        counts.agg(*sum_counts(*_COUNTS)).select(severe_share()).scalar(),
    )
    return counts.select(
        "weather_label",
        "daylight",
        "accidents",
        severe_share(),
        lift.alias("severe_lift"),
    )


def risk_by_road_feature(silver: DataFrame) -> DataFrame:
    """Compute the share of severe accidents with and without each road flag, and the resulting risk ratio."""

    def sum_flag_counts(flag: str) -> Column:
        sums = (
            f"coalesce(sum({count}) FILTER (WHERE `{flag}`), 0) AS {count}_with"
            for count in _COUNTS
        )
        return F.struct(F.lit(flag).alias("road_feature"), *map(F.expr, sums))

    base_counts = silver.groupBy(*ROAD_FLAGS).agg(count_accidents(), count_severe())
    totals = base_counts.agg(
        *sum_counts(*_COUNTS), F.array(*map(sum_flag_counts, ROAD_FLAGS)).alias("flags")
    )
    without_count = F.expr("accidents - accidents_with")
    shares = totals.select(*_COUNTS, F.inline("flags")).select(
        "road_feature",
        F.col("accidents_with").alias("with_count"),
        without_count.alias("without_count"),
        F.try_divide("severe_accidents_with", "accidents_with").alias(
            "severe_share_with"
        ),
        F.try_divide(
            F.expr("severe_accidents - severe_accidents_with"), without_count
        ).alias("severe_share_without"),
    )
    return shares.withColumn(
        "risk_ratio", F.try_divide("severe_share_with", "severe_share_without")
    )


def frequent_conditions(
    silver: DataFrame, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find frequent itemsets of road, weather and time conditions that occur in at least `min_support` of accidents.

    The 18 conditions fit in a bitmask, so one pass reduces any number of accidents to at most 2^18 counts. Each
    count is then added to the subsets of its mask, half of the bits at a time to limit fan-out.
    """
    mask = F.expr(
        " + ".join(
            f"coalesce(int(`{item}`), 0) * {1 << bit}"
            for bit, item in enumerate(_ITEMS)
        )
    )
    encoded = add_weather_flags(add_temporal_features(silver)).withColumn("mask", mask)
    mask_counts = Snapshot(
        encoded.groupBy("mask").agg(count_accidents(), count_severe()),
        total=F.sum("accidents"),
    )
    bits = range(len(_ITEMS))
    itemset_counts = _add_counts_to_subsets(
        _add_counts_to_subsets(mask_counts.rows, bits[0::2]), bits[1::2]
    )
    min_count = math.ceil((mask_counts.measures["total"] or 0) * min_support)
    return itemset_counts.where(
        (F.col("mask") > 0) & (F.col("accidents") >= min_count)
    ).select(
        concat_matching_names(
            {
                item: F.expr(f"getbit(mask, {bit}) = 1")
                for bit, item in enumerate(_ITEMS)
            }
        ).alias("conditions"),
        F.bit_count("mask").alias("condition_count"),
        "accidents",
        severe_share(),
    )


def _add_counts_to_subsets(counts: DataFrame, bits: range) -> DataFrame:
    """Add each mask's counts to every submask obtained by clearing any combination of `bits`."""
    for bit in bits:
        submasks_sql = (
            f"if(getbit(mask, {bit}) = 1, array(mask, mask - {1 << bit}), array(mask))"
        )
        counts = counts.selectExpr(f"explode({submasks_sql}) AS mask", *_COUNTS)
    return counts.groupBy("mask").agg(*sum_counts(*_COUNTS))
