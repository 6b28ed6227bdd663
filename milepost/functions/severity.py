"""Aggregate expressions for accident severity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.schema import SEVERITIES

SEVERE_LEVELS = (3, 4)
SEVERITY_COUNT_COLUMNS = tuple(f"severity_{level}" for level in SEVERITIES)


def count_accidents() -> Column:
    return F.count("*").alias("accidents")


def count_severe() -> Column:
    return F.count_if(F.col("severity").isin(*SEVERE_LEVELS)).alias("severe_accidents")


def count_by_severity() -> list[Column]:
    """Return one count per severity level, aliased to the names in `SEVERITY_COUNT_COLUMNS`."""
    return [
        F.count_if(F.col("severity") == level).alias(name)
        for level, name in zip(SEVERITIES, SEVERITY_COUNT_COLUMNS)
    ]


def severe_share() -> Column:
    """Return the ratio of `count_severe` to `count_accidents`."""
    return F.try_divide("severe_accidents", "accidents").alias("severe_share")


def sum_counts(*count_cols: str) -> list[Column]:
    """Sum pre-aggregated count columns, keeping their names and defaulting to 0 when there are no values."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols]
