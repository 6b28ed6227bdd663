"""Accident trends. Windows run over daily or monthly aggregates, so their size is bounded by the date range."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from milepost.functions.severity import (
    SEVERITY_COUNT_COLUMNS,
    sum_counts,
    count_accidents,
    count_by_severity,
)
from milepost.functions.times import (
    SECOND,
    get_supported_timezones,
    micros_between,
    local_time_to_utc,
    whole,
)
from milepost.schema import MONTH_COLUMNS


def hour_of_week_profile(gold: DataFrame) -> DataFrame:
    """Count accidents by severity for all 168 hours of the week, including hours with no accidents."""
    group_keys = ["day_of_week", "hour_of_day"]
    counts = gold.groupBy(*group_keys).agg(*count_by_severity())
    hours = gold.sparkSession.range(0, 7 * 24, numPartitions=1)
    hour_spine = hours.selectExpr(
        "int(id DIV 24 + 1) AS day_of_week", "int(id % 24) AS hour_of_day"
    )
    accidents = F.expr(" + ".join(SEVERITY_COUNT_COLUMNS))
    week_share = F.try_divide(accidents, counts.agg(F.sum(accidents)).scalar())
    profile = (
        hour_spine.unionByName(counts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(*sum_counts(*SEVERITY_COUNT_COLUMNS))
    )
    return profile.withColumns({"accidents": accidents, "week_share": week_share})


def daily_trend(
    silver: DataFrame, spike_factor: int = 3, min_spike: int = 5
) -> DataFrame:
    """Return daily accident counts per state with a 7-day rolling mean, a prior 28-day baseline and a spike flag."""
    daily_counts = silver.groupBy(
        "state", F.to_date("start_time").alias("accident_date")
    ).agg(count_accidents())
    state_window = Window.partitionBy("state").orderBy("day_no")
    rolling_sums = daily_counts.withColumn(
        "day_no", F.unix_date("accident_date")
    ).withColumns(
        {
            "week": _sum_accidents_over(state_window.rangeBetween(-6, 0)),
            "before": _sum_accidents_over(state_window.rangeBetween(-28, -1)),
        }
    )
    # Compare integers so that rounding cannot affect a day exactly at the threshold.
    is_spike = (F.col("accidents") >= min_spike) & (
        F.col("accidents") * 28 > F.col("before") * spike_factor
    )
    means = (F.col("week") / 7).alias("mean_7d"), (F.col("before") / 28).alias(
        "baseline_28d"
    )
    return rolling_sums.select(
        *daily_counts.columns, *means, is_spike.alias("is_spike")
    )


def monthly_growth(silver: DataFrame) -> DataFrame:
    """Return monthly accident counts per state with year-over-year growth and a year-to-date total."""
    monthly_counts = (
        silver.groupBy("state", *MONTH_COLUMNS)
        .agg(count_accidents())
        .repartition("state")
    )
    same_month_window = Window.partitionBy("state", "month").orderBy("year")
    with_totals = monthly_counts.withColumns(
        {
            "year_to_date": _sum_accidents_over(
                Window.partitionBy("state", "year").orderBy("month")
            ),
            "prior_year_accidents": _sum_accidents_over(
                same_month_window.rangeBetween(-1, -1)
            ),
        }
    )
    return with_totals.withColumn(
        "growth",
        F.expr("try_divide(accidents - prior_year_accidents, prior_year_accidents)"),
    )


def convert_start_to_utc(silver: DataFrame) -> DataFrame:
    """Convert each accident's local start time to UTC. The result is null if its time zone is unknown."""
    return (
        silver.select("id", "start_time", "timezone")
        .withColumn(
            "start_utc",
            local_time_to_utc(
                "start_time", "timezone", get_supported_timezones(silver.sparkSession)
            ),
        )
        .withColumn(
            "offset_seconds",
            whole(SECOND, micros_between("start_utc", "start_time")).cast("int"),
        )
    )


def _sum_accidents_over(window: WindowSpec) -> Column:
    return F.coalesce(F.sum("accidents").over(window), F.lit(0))
