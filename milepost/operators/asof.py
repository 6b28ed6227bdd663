"""As-of (point-in-time) lookups without a range join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.times import to_micros, micros_between, slot


def asof_lookup(
    events_df: DataFrame,
    observations_df: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    max_age: timedelta,
) -> DataFrame:
    """For each distinct key and time in `events_df`, return the key's latest observed values at most `max_age` old.

    Each value column is looked up independently, ignoring nulls. Timestamp ties resolve to the minimum value.
    Rows with a null key or time are dropped.

    Events and observations are unioned into one timeline and partitioned into time buckets of `max_age`. Each bucket
    gets a copy of the previous bucket's observations, so even a hot key can be split across tasks.
    """
    left_df = events_df.select(key, time_col, F.lit(True).alias("_asked"))
    right_df = observations_df.select(
        key, time_col, *value_cols, F.lit(False).alias("_asked")
    )
    timeline_df = (
        right_df.unionByName(left_df, allowMissingColumns=True)
        .where(F.isnotnull(key) & F.isnotnull(time_col))
        .groupBy(key, time_col)
        .agg(
            F.bool_or("_asked").alias("_asked"),
            *(F.min(column).alias(column) for column in value_cols)
        )
    )
    bucket_offsets = F.when(F.isnull(F.coalesce(*value_cols)), F.lit([0])).otherwise(
        F.lit([0, 1])
    )
    window = (
        Window.partitionBy(key, "_stretch")
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def get_latest_value(column: str) -> Column:
        observed_at = F.max(F.when(F.isnotnull(column), F.col(time_col))).over(window)
        return F.when(
            micros_between(observed_at, time_col) <= to_micros(max_age),
            F.last(column, ignorenulls=True).over(window),
        )

    return (
        timeline_df.withColumn("_ahead", F.explode(bucket_offsets))
        .withColumn("_stretch", slot(time_col, max_age) + F.col("_ahead"))
        .withColumns({column: get_latest_value(column) for column in value_cols})
        .where("_asked AND _ahead = 0")
        .select(key, time_col, *value_cols)
    )
