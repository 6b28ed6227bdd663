"""Deduplication by id within the tasks that write each month partition, so full records are shuffled only once.

Deduplication keeps the record with the latest start time, which is in the last month where its id has a valid record.
A profiling pass over ids and months (the census) identifies the superseded months, so that each month can then be
deduplicated independently.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.quality import is_valid
from milepost.operators.dedup import keep_first
from milepost.session import (
    SMALL_SHUFFLE_TASKS,
    MAX_PARTITION_BYTES,
    overriding,
    sortable_split_bytes,
)
from milepost.workspace import Snapshot

# Splitting a month any further would only produce small files.
MIN_ROWS_PER_TASK = 50_000
# An id is skewed if its rows in one month exceed this fraction of a task, so there are fewer than ten per task.
_SKEW_THRESHOLD = 0.1


@dataclass(frozen=True)
class RecordDistribution:
    """Distribution of records across ids and months. Counts remain exact even after executor loss.

    `outdated` has one row for each id and month whose records are superseded by a record in a later month.
    """

    rows: int
    valid_rows: int
    tasks_per_month: Mapping[int, int]
    crowded_ids: Sequence[str]
    outdated: DataFrame


@contextmanager
def take_census(records: DataFrame) -> Iterator[RecordDistribution]:
    """Profile raw records in one scan of their critical columns. The result is valid until the context exits."""
    spark = records.sparkSession
    record_count = F.col("copies")
    totals = {
        "read": F.sum(record_count),
        "valid": F.sum(F.when(F.isnotnull("_month"), record_count)),
    }
    with overriding(
        spark,
        SMALL_SHUFFLE_TASKS | {MAX_PARTITION_BYTES: str(sortable_split_bytes(spark))},
    ):
        split_count = max(1, records.rdd.getNumPartitions())
        group_counts = Snapshot(_count_by_id_and_month(records), **totals)
    with group_counts:
        total_count, valid_count = (group_counts.measures[name] or 0 for name in totals)
        # Each input split is sized to what one task can sort, regardless of row width.
        rows_per_task = max(MIN_ROWS_PER_TASK, valid_count // split_count)
        is_skewed = F.isnotnull("id") & (record_count > rows_per_task * _SKEW_THRESHOLD)
        month_stats = (
            group_counts.rows.where(F.isnotnull("_month"))
            .groupBy("_month")
            .agg(
                F.sum(F.when(is_skewed, 1).otherwise(record_count)).alias("rows"),
                F.collect_list(F.when(is_skewed, F.col("id"))).alias("crowded_ids"),
            )
            .collect()
        )
        tasks_per_month = {
            row["_month"]: math.ceil(row["rows"] / rows_per_task) for row in month_stats
        }
        skewed_ids = sorted(
            {skewed_id for row in month_stats for skewed_id in row["crowded_ids"]}
        )
        yield RecordDistribution(
            total_count,
            valid_count,
            tasks_per_month,
            skewed_ids,
            group_counts.rows.where("_outdated").drop("copies"),
        )


def keep_first_by_month(
    df: DataFrame, order: Sequence[Column], distribution: RecordDistribution
) -> DataFrame:
    """Deduplicate by id with `keep_first`, partitioning so that each task holds all or part of one month.

    `df` holds the cleaned, valid records that `distribution` describes. `order` must begin with descending start time.
    """
    if distribution.crowded_ids:
        # Deduplicate skewed ids map-side first, since all their duplicates would otherwise be shuffled to one task.
        is_skewed = F.col("id").isin(*distribution.crowded_ids)
        df = df.where(~is_skewed).unionByName(
            keep_first(df.where(is_skewed), ["id"], order)
        )
    combined_df = df.withColumn("_month", _month_number()).unionByName(
        distribution.outdated, allowMissingColumns=True
    )
    partitioned_df = _repartition_by_month_and_id(
        combined_df, distribution.tasks_per_month
    )
    # In a superseded month, the `_outdated` row acts as a tombstone: it sorts before the id's records, then is dropped.
    deduplicated_df = keep_first(
        partitioned_df, ["id", "_task"], [F.desc_nulls_last("_outdated"), *order]
    )
    return deduplicated_df.where(F.isnull("_outdated")).drop(
        "_month", "_outdated", "_task"
    )


def _count_by_id_and_month(records: DataFrame) -> DataFrame:
    """Count records (`copies`) by id and month for ids that are superseded or duplicated in that month.

    Each month's remaining ids are aggregated under a null id, and all invalid records under a null month.
    """
    keys = [
        F.when(is_valid(), F.col("id")).alias("id"),
        F.when(is_valid(), _month_number()).alias("_month"),
    ]
    counts_df = records.groupBy(*keys).agg(F.count("*").alias("copies"))
    flagged_df = counts_df.withColumn(
        "_outdated", F.col("_month") < F.max("_month").over(Window.partitionBy("id"))
    )
    duplicate_id = F.when(F.expr("_outdated OR copies > 1"), F.col("id")).alias("id")
    return flagged_df.groupBy(duplicate_id, "_month", "_outdated").agg(
        F.sum("copies").alias("copies")
    )


def _repartition_by_month_and_id(
    df: DataFrame, tasks_per_month: Mapping[int, int]
) -> DataFrame:
    """Hash-partition rows by id across their month's partitions, and add the partition id as `_task`."""

    def lookup_by_month(values: Iterable[int]) -> Column:
        arrays = (
            F.lit(list(numbers)).cast("array<int>")
            for numbers in (tasks_per_month, values)
        )
        return F.map_from_arrays(*arrays)[F.col("_month")]

    *partition_offsets, partition_count = accumulate(
        tasks_per_month.values(), initial=0
    )
    partition_id = lookup_by_month(partition_offsets) + F.pmod(
        F.hash("id"), lookup_by_month(tasks_per_month.values())
    )
    return df.withColumn("_task", partition_id).repartitionById(
        max(1, partition_count), "_task"
    )


def _month_number() -> Column:
    return F.year("start_time") * 12 + F.month("start_time")
