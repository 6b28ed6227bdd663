"""Reports on how long accidents affect traffic. Accidents without a positive duration are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.times import MINUTE, to_micros, micros_between, minutes_between
from milepost.operators.quantiles import exact_quantiles, value_counts
from milepost.operators.running import (
    max_preceding,
    cumulative_sum,
    with_running_aggregates,
)
from milepost.schema import CITY_COLUMNS

_PERCENTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}


def clearance_times(silver: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of clearance time in minutes, per state and severity."""
    keys = ["state", "severity"]
    counts = value_counts(
        _filter_cleared(silver), keys, minutes_between("start_time", "end_time")
    )
    summary = exact_quantiles(counts, keys, _PERCENTILES)
    return summary.withColumnsRenamed(
        {"value_count": "accidents", "mean": "mean_minutes"}
    )


def responder_load(silver: DataFrame) -> DataFrame:
    """Compute each city's peak concurrent accidents, first peak time, and total time with any accident open.

    Each start counts as +1 and each end as -1, so the running sum is the number of open accidents.
    """
    events = _filter_cleared(silver).selectExpr(
        *CITY_COLUMNS, "stack(2, start_time, 1, end_time, -1) AS (moment, change)"
    )
    net_changes = events.groupBy(*CITY_COLUMNS, "moment").agg(
        F.sum("change").alias("change"),
        F.count_if(F.col("change") > 0).alias("started"),
    )
    timeline = with_running_aggregates(
        net_changes,
        CITY_COLUMNS,
        "moment",
        open=cumulative_sum("change"),
        previous=max_preceding("moment"),
    )
    was_busy = F.col("open") - F.col("change") > 0
    return timeline.groupBy(*CITY_COLUMNS).agg(
        F.sum("started").alias("accidents"),
        F.max("open").alias("peak_open"),
        F.min_by("moment", F.struct(-F.col("open"), "moment")).alias("peak_time"),
        (
            F.sum(F.when(was_busy, micros_between("previous", "moment")))
            / to_micros(MINUTE)
        ).alias("busy_minutes"),
    )


def _filter_cleared(silver: DataFrame) -> DataFrame:
    return silver.where("end_time > start_time")
