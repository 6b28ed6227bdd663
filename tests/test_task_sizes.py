"""Test that month-partitioned tables are processed in small tasks, even when few cores are available."""

from pathlib import Path

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from milepost.operators.dedup import keep_first
from milepost.operators.features import add_month
from milepost.plans.releases import get_current_release, rebuild_and_publish
from milepost.session import MAX_PARTITION_BYTES, overriding, sortable_split_bytes
from milepost.sources.merge import upsert
from milepost.sources.naming import with_header_names
from milepost.sources.tables import MEGABYTE, Table
from tests.building import list_data_files

ROWS, MONTHS = 45_000, 3


@pytest.fixture
def reports(spark):
    """Yield about 2 MB per month, with AQE coalescing by size as if partitions far outnumbered the cores."""
    with overriding(
        spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    ):
        yield spark.range(ROWS).selectExpr(
            "sha2(string(id), 512) AS id",
            "2 AS severity",
            f"make_timestamp(2023, 1 + int(id % {MONTHS}), 1, 0, 0, 0) AS start_time",
            "40D AS start_lat",
            "-100D AS start_lng",
        )


def count_write_tasks(table_path) -> int:
    return len(
        {
            Path(file).name.partition("part-")[2][:5]
            for file in list_data_files(table_path)
        }
    )


def test_replace_parallelizes_large_month_writes_and_upstream_shuffle(
    spark, reports, tmp_path
):
    table = Table(spark, str(tmp_path))
    assert (
        table.replace(
            keep_first(add_month(reports), ["id"]).withColumn(
                "task", F.spark_partition_id()
            )
        )
        == ROWS
    )
    assert table.read().select("task").distinct().count() > 1
    assert count_write_tasks(tmp_path) == len(list_data_files(tmp_path)) == MONTHS


@pytest.mark.parametrize(
    ("setting", "megabytes"),
    [("1g", 32), ("134217728b", 32), ("16MB", 16), ("1048576", 1)],
)
def test_large_input_splits_are_capped_and_small_ones_are_unchanged(
    spark, setting, megabytes
):
    with overriding(spark, {MAX_PARTITION_BYTES: setting}):
        assert sortable_split_bytes(spark) == megabytes * MEGABYTE


def test_release_writes_each_large_month_in_separate_task(spark, reports, tmp_path):
    assert rebuild_and_publish(reports, str(tmp_path)).silver_rows == ROWS
    assert count_write_tasks(get_current_release(spark, str(tmp_path)).silver) == MONTHS


def test_rebuild_joins_against_published_ids_in_multiple_tasks(
    spark, reports, tmp_path, monkeypatch
):
    real_join = type(reports).join
    metrics = Observation()

    def observed_join(*args):
        return (
            real_join(*args)
            .withColumn("task", F.spark_partition_id())
            .observe(metrics, F.max("task").alias("last"))
        )

    rebuild_and_publish(reports, str(tmp_path))
    monkeypatch.setattr(type(reports), "join", observed_join)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            rebuild_and_publish(
                reports.where("month(start_time) > 1"), str(tmp_path)
            ).lost_ids
            == ROWS // MONTHS
        )
    assert metrics.get["last"] > 0


def test_upsert_with_header_names_rewrites_each_large_month_in_separate_task(
    spark, reports, tmp_path
):
    table = Table(spark, str(tmp_path))
    df = add_month(reports)
    table.replace(with_header_names(df))
    upsert(table, df.where("id < '01'"), ["id"])
    assert (
        table.read().columns[0],
        table.read().count(),
        count_write_tasks(tmp_path),
    ) == ("ID", ROWS, MONTHS)


def test_upsert_sorts_large_feed_in_multiple_tasks(spark, reports, tmp_path):
    table = Table(spark, str(tmp_path / "silver"))
    feed_dir = str(tmp_path / "feed")
    add_month(reports).repartition(4).write.parquet(feed_dir)
    # With this file open cost, a 32 MB split holds only two files, while a 128 MB split would hold all four.
    with overriding(
        spark,
        {
            "spark.sql.files.openCostInBytes": "20m",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        upsert(
            table,
            spark.read.parquet(feed_dir).withColumn("task", F.spark_partition_id()),
            ["id"],
        )
    assert (table.read().count(), table.read().select("task").distinct().count()) == (
        ROWS,
        2,
    )
