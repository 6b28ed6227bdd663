"""Data quality expressions for cleaning values and validating records."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Required columns. A record missing any of these values is invalid.
CRITICAL_COLUMNS = ("id", "severity", "start_time", "start_lat", "start_lng")
# Inclusive bounds for a valid record.
VALID_RANGES = {"severity": (1, 4), "start_lat": (-90, 90), "start_lng": (-180, 180)}
# Inclusive bounds for a plausible temperature. Out-of-range values are flagged, not dropped.
PLAUSIBLE_TEMPERATURE_F = (-50, 150)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def nan_to_null(column: str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(column, F.lit(None))


def is_missing(column: str) -> Column:
    """Check whether the value is null or NaN."""
    return F.isnull(nan_to_null(column))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(F.col(column).cast("double")) < math.inf, F.col(column))


def is_in_range(column: str, bounds: tuple[float, float]) -> Column:
    """Check whether the value is within the inclusive bounds. False for null and NaN."""
    return F.coalesce(F.col(column).between(*bounds), F.lit(False))


def normalize_code(column: str) -> Column:
    """Trim and uppercase a state or country code."""
    return F.upper(F.trim(column))


def has_text(*columns: str) -> Column:
    """Return a filter condition for rows where all the given columns are non-null and non-empty."""
    return all_of(F.col(column) != "" for column in columns)


def is_valid() -> Column:
    """Check whether a raw record passes the Silver validation rules. Never null."""
    in_range = all_of(
        is_in_range(column, bounds) for column, bounds in VALID_RANGES.items()
    )
    return F.isnotnull("id") & F.isnotnull("start_time") & in_range


def has_id_and_valid_severity() -> Column:
    """Check whether a record has a non-null id and a valid severity, ignoring the other validation rules."""
    return F.isnotnull("id") & is_in_range("severity", VALID_RANGES["severity"])


def rejection_reason() -> Column:
    """Return the first validation rule that a raw record fails, or null if it is valid."""
    missing_critical = (
        any_of(map(F.isnull, CRITICAL_COLUMNS))
        | F.isnan("start_lat")
        | F.isnan("start_lng")
    )
    out_of_range = {
        column: ~is_in_range(column, bounds) for column, bounds in VALID_RANGES.items()
    }
    return (
        F.when(missing_critical, "missing_critical")
        .when(out_of_range["severity"], "bad_severity")
        .when(out_of_range["start_lat"] | out_of_range["start_lng"], "bad_coordinates")
    )


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in input order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
