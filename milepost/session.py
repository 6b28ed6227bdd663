"""Spark session settings that affect correctness, file layout or performance."""

import math
import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from milepost.files import FileSystem

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES = "spark.sql.files.maxPartitionBytes"
# Make adaptive query execution (AQE) coalesce only tiny partitions instead of filling up to the advisory size.
SMALL_SHUFFLE_TASKS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionNum": "1000000"
}
# This many bytes of accident records in Parquet take about 250 MB of task memory to sort.
_STORED_BYTES_PER_PARTITION = 32 * 1024 * 1024
# Above this limit, tracking shuffle blocks costs more than letting larger partitions spill.
_MAX_SHUFFLE_PARTITIONS = 200_000

_lock = threading.Lock()
# Per (session, config key): the original value, followed by each active override.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}


def prepare_session(spark: SparkSession) -> None:
    """Set the session time zone to UTC. This is the only config change that persists after a job.

    Accident times are wall-clock values. In any other zone, hours and months would shift and the hour skipped by
    daylight saving could not be represented, so every reader in the library calls this.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings and restore the original values on exit.

    Contexts may overlap and exit in any order, as happens when several streams in one session write concurrently.
    """
    token = object()
    try:
        with _lock:
            for key, value in settings.items():
                _overrides.setdefault((spark, key), {None: spark.conf.get(key, None)})[
                    token
                ] = value
                spark.conf.set(key, value)
        yield
    finally:
        with _lock:
            for key in settings:
                _remove_override(spark, key, token)


def _remove_override(spark: SparkSession, key: str, token: object) -> None:
    values = _overrides.get((spark, key), {})
    if values.pop(token, None) is None:
        return
    latest = next(reversed(values.values()))
    if latest is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, latest)
    if len(values) == 1:
        del _overrides[spark, key]


def sized_shuffle_partitions(
    spark: SparkSession, *paths: str, weight: int = 1
) -> AbstractContextManager[None]:
    """Temporarily scale the shuffle partition count to the data size at `paths`, unless it is explicitly set.

    AQE coalesces small partitions, but never splits large ones for a window or an aggregation.
    `weight` is the task memory needed per stored byte, relative to accident records.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is not None:
        return overriding(spark, {})
    required_partitions = (
        weight
        * sum(FileSystem(spark, path).size(path) for path in paths)
        // _STORED_BYTES_PER_PARTITION
    )
    num_partitions = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)),
        min(required_partitions, _MAX_SHUFFLE_PARTITIONS),
    )
    return overriding(spark, {SHUFFLE_PARTITIONS: str(num_partitions)})


def sortable_split_bytes(spark: SparkSession) -> int:
    """Return the session's input split size in bytes, capped so that a task can hold its rows in memory."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(MAX_PARTITION_BYTES).lower()
    ).groups()
    return min(
        int(number) * 1024 ** "bkmgtp".index(unit or "b"), _STORED_BYTES_PER_PARTITION
    )


def estimate_task_count(row_count: int) -> int:
    """Return a task count for work that AQE cannot size: one per 500,000 rows, but up to eight for smaller inputs.

    The result depends only on the row count, so a layout derived from it is the same on any cluster.
    """
    return max(1, min(8, row_count // 2_000), math.ceil(row_count / 500_000))
