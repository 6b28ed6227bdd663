"""Measure the impact of zero-filling on weather flags, and impute readings from medians or station observations."""

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.quality import (
    any_of,
    normalize_code,
    finite_or_null,
    nan_to_null,
)
from milepost.operators.asof import asof_lookup
from milepost.operators.features import add_weather_flags
from milepost.operators.joins import null_safe_join, lookup_join
from milepost.operators.quantiles import exact_quantiles, value_counts
from milepost.schema import FLAGGED_READINGS, WEATHER_READINGS
from milepost.workspace import Snapshot

MAX_OBSERVATION_AGE = timedelta(hours=6)


def count_zero_fill_flags(records: DataFrame) -> DataFrame:
    """Count temperature and visibility flags per state, split by cause: a measured value or zero-filling."""
    flagged = add_weather_flags(
        records.withColumns(
            {reading: nan_to_null(reading) for reading in FLAGGED_READINGS}
        )
    )
    state_counts = flagged.groupBy(normalize_code("state").alias("state")).agg(
        F.count("*").alias("reports"),
        F.sum("extreme_temp").alias("extreme_measured"),
        F.count_if(F.isnull("temperature_f")).alias("extreme_filled"),
        F.sum("poor_visibility").alias("poor_measured"),
        F.count_if(F.isnull("visibility_mi")).alias("poor_filled"),
    )
    filled_flags = F.expr("extreme_filled + poor_filled")
    measured_flags = F.expr("extreme_measured + poor_measured")
    return state_counts.withColumn(
        "filled_flag_share", F.try_divide(filled_flags, filled_flags + measured_flags)
    )


def fill_with_medians(
    records: DataFrame, readings: Sequence[str] = WEATHER_READINGS
) -> DataFrame:
    """Impute null and non-finite readings with the exact median for the state and calendar month.

    Falls back to the global median, then to 0. Normalizes `state` so that spelling variants are grouped together,
    and adds `filled_count`.
    """
    group_cols = ["state", "_month"]
    normalized = records.withColumns(
        {"state": normalize_code("state"), "_month": F.month("start_time")}
        | {name: finite_or_null(name) for name in readings}
    )
    global_medians = {
        reading: F.max(F.when(F.isnull("state"), F.col(f"_medians.{reading}")))
        for reading in readings
    }
    medians = Snapshot(_medians(normalized, group_cols, readings), **global_medians)
    imputed_cols = {
        reading: F.coalesce(
            reading, f"_medians.{reading}", F.lit(medians.measures[reading] or 0.0)
        )
        for reading in readings
    }
    joined = lookup_join(normalized, medians.rows, group_cols)
    return joined.withColumns(
        imputed_cols | {"filled_count": _count(map(F.isnull, readings))}
    ).drop("_month", "_medians")


def _medians(
    df: DataFrame, group_cols: Sequence[str], readings: Sequence[str]
) -> DataFrame:
    """Return one row of medians per group, plus a row of global medians where `group_cols` are null."""
    keys = [*group_cols, "reading"]
    counts = value_counts(
        df.unpivot(list(group_cols), list(readings), "reading", "value"),
        keys,
        F.col("value"),
    )
    scopes = F.when(any_of(map(F.isnull, group_cols)), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    scoped_counts = (
        counts.withColumn("seasonal", F.explode(scopes))
        .groupBy(
            *(
                F.when(F.col("seasonal"), F.col(column)).alias(column)
                for column in group_cols
            ),
            "reading",
            "value",
        )
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    medians = exact_quantiles(scoped_counts, keys, {"median": 0.5})
    median_cols = [
        F.max(F.when(F.col("reading") == reading, F.col("median"))).alias(reading)
        for reading in readings
    ]
    return medians.groupBy(*group_cols).agg(F.struct(*median_cols).alias("_medians"))


def fill_from_stations(
    records: DataFrame,
    readings: Sequence[str] = FLAGGED_READINGS,
    max_age: timedelta = MAX_OBSERVATION_AGE,
) -> DataFrame:
    """Impute missing readings with the station's latest observation before the accident, taken from any report.

    Readings that cannot be imputed become null. Adds `filled_count`. Complete rows are not shuffled.
    """
    normalized = records.withColumns(
        {reading: nan_to_null(reading) for reading in readings}
    )
    join_keys = ["airport_code", "start_time"]
    is_fillable = any_of(map(F.isnull, readings)) & ~any_of(map(F.isnull, join_keys))
    fillable = normalized.where(is_fillable)
    observations = normalized.withColumn("start_time", F.col("weather_timestamp"))
    matches = asof_lookup(fillable, observations, *join_keys, readings, max_age)
    imputed = null_safe_join(
        fillable,
        matches.select(*join_keys, F.struct(*readings).alias("_found")),
        join_keys,
    ).withColumns(
        {reading: F.coalesce(reading, f"_found.{reading}") for reading in readings}
        | {
            "filled_count": _count(
                F.isnull(reading) & F.isnotnull(f"_found.{reading}")
                for reading in readings
            )
        }
    )
    return imputed.drop("_found").unionByName(
        normalized.where(~is_fillable).withColumn("filled_count", F.lit(0))
    )


def _count(conditions: Iterable[Column]) -> Column:
    return sum(condition.cast("int") for condition in conditions)
