"""Timestamp arithmetic in integer microseconds, which avoids truncating differences to whole seconds."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from `start` to `end` in fractional minutes."""
    return micros_between(start, end) / to_micros(MINUTE)


def whole(unit: timedelta, microseconds: Column) -> Column:
    """Convert microseconds to whole units using floor division."""
    unit_micros = F.lit(to_micros(unit))
    return F.call_function(
        "div", microseconds - F.pmod(microseconds, unit_micros), unit_micros
    )


def slot(timestamp: Column | str, length: timedelta) -> Column:
    """Return the index of the fixed-length time bucket that contains the timestamp."""
    return whole(length, F.unix_micros(timestamp))


def get_supported_timezones(spark: SparkSession) -> list[str]:
    """Return the IANA time zones Spark supports. They depend on the Java version, and any other zone fails the job."""
    zone_ids = (
        spark._jvm.java.time.ZoneId.getAvailableZoneIds()
        .toString()
        .strip("[]")
        .split(", ")
    )
    return sorted(zone_id for zone_id in zone_ids if not zone_id.startswith("SystemV/"))


def local_time_to_utc(
    timestamp_col: str, timezone_col: str, supported_timezones: Iterable[str]
) -> Column:
    """Convert a local timestamp to UTC using the row's time zone. Null if the zone is not in `supported_timezones`.

    Ambiguous or nonexistent local times (e.g. at a DST transition) use the offset from before the transition.
    """
    is_supported = F.expr(
        f"`{timezone_col}` IN ({', '.join(map(repr, supported_timezones))})"
    )
    return F.to_utc_timestamp(timestamp_col, F.when(is_supported, F.col(timezone_col)))
