"""Subtotals at multiple named grouping levels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.quality import all_of


def with_subtotals(
    df: DataFrame, levels: Mapping[str, Sequence[str]], measures: Sequence[Column]
) -> DataFrame:
    """Compute subtotals for each grouping level plus a grand total, with the level name in `area_level`.

    The level name distinguishes a subtotal from a group with a null key. Unlike `rollup`, this returns a grand total
    for empty input.
    """
    keys = list(dict.fromkeys(key for level in levels.values() for key in level))
    level_labels = [
        F.when(all_of(F.grouping(key) == int(key not in level) for key in keys), name)
        for name, level in levels.items()
    ]
    grouped = df.groupingSets([list(level) for level in levels.values()], *keys)
    subtotals = grouped.agg(F.coalesce(*level_labels).alias("area_level"), *measures)
    total = df.agg(F.lit("total").alias("area_level"), *measures)
    return subtotals.unionByName(total, allowMissingColumns=True).select(
        "area_level", *keys, *total.columns[1:]
    )
