"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.running import (
    group_total,
    cumulative_sum,
    with_running_aggregates,
)


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return each group's distinct non-null values as `value`, with their counts as `occurrences`."""
    values_df = df.select(*keys, value.alias("value")).where(F.isnotnull("value"))
    return values_df.groupBy(*keys, "value").agg(F.count("*").alias("occurrences"))


def exact_quantiles(
    counts_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Aggregate `value_counts` output per group into `value_count`, `mean` and one column per named quantile.

    The quantile for p is at position p * (n - 1) of the ascending values, with linear interpolation.
    Spark's `percentile` gives the same result, but holds all of a group's distinct values in one task's memory.
    """
    cumulative_df = with_running_aggregates(
        counts_df,
        keys,
        "value",
        _so_far=cumulative_sum("occurrences"),
        _total=group_total("occurrences"),
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("occurrences").alias("value_count"),
        (F.sum(F.col("value") * F.col("occurrences")) / F.sum("occurrences")).alias(
            "mean"
        ),
        *(
            _quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )


def _quantile(probability: float) -> Column:
    position = (F.col("_total") - 1) * float(probability)
    lower = F.min(F.when(F.col("_so_far") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("_so_far") > F.ceil(position), F.col("value")))
    weight = F.max(position - F.floor(position))
    # Clamp to [lower, upper]; otherwise rounding error could make quantiles of equal values non-monotonic.
    return F.greatest(lower, F.least(upper, lower * (1 - weight) + upper * weight))
