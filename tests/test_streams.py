"""Test streaming queries across restarts. Each delivery is processed by restarting from the same checkpoint."""

import math
import os
from functools import partial

import pyarrow.parquet as pq
import pytest

from milepost.schema import FEED_SCHEMA
from milepost.session import overriding
from milepost.sources import inputs
from milepost.sqltext import load_sql
from milepost.streaming import alerts, layers, monitors, queries
from milepost.streaming.episodes import start_street_episodes
from milepost.streaming.feed import read_feed, replay
from milepost.streaming.resends import start_dropping_resends
from milepost.streaming.runner import Runner
from tests.building import (
    make_arrow_table,
    at,
    list_data_files,
    make_df,
    make_message,
    make_record,
    write_csv,
)
from tests.comparing import collect_rows, run_sql


class RestartedJob:
    """Test harness that restarts a feed job for each delivery, then forces it to reprocess that micro-batch."""

    def __init__(self, spark, base_dir, start):
        self.spark = spark
        self.folder = base_dir
        self.start = start
        self.deliveries = 0
        (base_dir / "feed").mkdir()

    def deliver(self, *messages):
        self.deliveries += 1
        pq.write_table(
            make_arrow_table(messages, FEED_SCHEMA),
            self.folder / f"feed/{self.deliveries}.parquet",
        )
        last_batch_id = self._run().lastProgress["batchId"]
        # Simulate a crash after the output is written but before the batch is committed to the checkpoint.
        for file_name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (self.folder / "checkpoint/commits" / file_name).unlink(missing_ok=True)
        return self._run()

    def rows(self, *columns):
        return collect_rows(
            self.spark.read.parquet(str(self.folder / "table")), *columns
        )

    def _run(self):
        runner = Runner(
            str(self.folder / "checkpoint"), until_done=True, state_partitions=2
        )
        query = self.start(
            read_feed(self.spark, str(self.folder / "feed")),
            str(self.folder / "table"),
            runner,
        )
        query.awaitTermination()
        return query


@pytest.fixture
def restarted(spark, tmp_path):
    return partial(RestartedJob, spark, tmp_path)


def test_bronze_ingests_one_file_per_batch_exactly_once(spark, tmp_path):
    table_path = tmp_path / "table"

    def ingest():
        runner = Runner(str(tmp_path / "checkpoint"), until_done=True)
        layers.start_bronze(
            spark, str(tmp_path / "raw"), str(table_path), runner
        ).awaitTermination()
        return list_data_files(table_path)

    write_csv(tmp_path / "raw/first.csv", make_record("on time"))
    initial_files = ingest()
    write_csv(
        tmp_path / "raw/late.txt", make_record("months late", start_time=at(days=-90))
    )
    write_csv(tmp_path / "raw/undated.csv", make_record("undated", start_time=None))
    os.utime(tmp_path / "raw/late.txt", (86_400, 86_400))
    assert initial_files < ingest() == ingest()

    bronze_df = spark.read.parquet(str(table_path))
    expected = [
        ("months late", "late.txt", 2),
        ("on time", "first.csv", 5),
        ("undated", "undated.csv", None),
    ]
    assert collect_rows(bronze_df, "id", "source_file", "month") == expected
    assert len(set(collect_rows(bronze_df, "ingestion_timestamp"))) == 3


def test_bronze_uses_one_hour_watermark(spark, tmp_path):
    write_csv(tmp_path / "raw/a.csv", make_record())
    write_csv(tmp_path / "raw/b.csv", make_record())
    runner = Runner(str(tmp_path / "checkpoint"), until_done=True)
    query = layers.start_bronze(
        spark, str(tmp_path / "raw"), str(tmp_path / "table"), runner
    )
    query.awaitTermination()
    assert query.lastProgress["eventTime"]["watermark"] == f"{at(-60):%FT%T}.000Z"


def test_feed_uses_one_hour_watermark(spark, empty_dir, monkeypatch):
    monkeypatch.setattr(queries, "_appended", lambda df, runner: df)
    metadata = queries.stream_watermark(spark, empty_dir).schema["start_time"].metadata
    assert metadata == {"spark.watermarkDelayMs": 3_600_000}


def test_batch_writes_one_file_per_month_for_every_eight_input_splits(spark, tmp_path):
    for i in range(16):
        write_csv(
            tmp_path / f"raw/{i}.csv",
            make_record(),
            make_record(start_time=at(days=30)),
        )
    runner = Runner(str(tmp_path / "checkpoint"), until_done=True)
    table_path = tmp_path / "table"
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        layers.start_bronze(
            spark, str(tmp_path / "raw"), str(table_path), runner, files_per_batch=None
        ).awaitTermination()
    assert (
        2 <= len(list_data_files(table_path)) <= 4
        and spark.read.parquet(str(table_path)).count() == 32
    )


def test_bronze_can_deduplicate_within_watermark(spark, tmp_path):
    write_csv(tmp_path / "raw/a.csv", make_record("a"), make_record("a"))
    write_csv(tmp_path / "raw/b.csv", make_record("a"), make_record("b"))
    runner = Runner(str(tmp_path / "checkpoint"), until_done=True, state_partitions=1)
    table_path = str(tmp_path / "table")
    layers.start_bronze(
        spark, str(tmp_path / "raw"), table_path, runner, unique_by=["id"]
    ).awaitTermination()
    assert collect_rows(spark.read.parquet(table_path), "id") == [("a",), ("b",)]


def test_query_with_processing_time_trigger_stays_active(spark, tmp_path):
    write_csv(tmp_path / "raw/a.csv", make_record())
    runner = Runner(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    query = layers.start_bronze(
        spark, str(tmp_path / "raw"), str(tmp_path / "table"), runner
    )
    try:
        query.processAllAvailable()
        assert (
            query.isActive and spark.read.parquet(str(tmp_path / "table")).count() == 1
        )
    finally:
        query.stop()


def test_replay_emits_each_message_once_in_order(spark, awkward_dir):
    messages_df = inputs.feed(spark, awkward_dir)
    batches = []
    feed = replay(messages_df, batches=5)
    query = feed.runner.for_each_batch(
        feed.stream, lambda df, _: batches.append(collect_rows(df, "received_at"))
    )
    query.awaitTermination()
    assert len(batches) == 5
    assert [row for batch in batches for row in batch] == collect_rows(
        messages_df, "received_at"
    )


def test_late_arriving_older_version_does_not_overwrite_newer_version(restarted):
    job = restarted(layers.start_silver)
    job.deliver(make_message("a", 10, severity=3), make_message("b", 10))
    job.deliver(
        make_message("a", 5, severity=1),
        make_message("b", 20, start_time=at(days=-30)),
        make_message("b", 30, severity=0),
    )
    assert job.rows("id", "severity", "month", "received_at") == [
        ("a", 3, 5, at(10)),
        ("b", 2, 4, at(20)),
    ]


def test_features_are_appended_once_per_valid_message(restarted):
    job = restarted(layers.start_features)
    job.deliver(
        make_message("a", 1),
        make_message("a", 1),
        make_message("invalid", 1, severity=None),
    )
    job.deliver(make_message("a", 2, temperature_f=None))
    assert job.rows("id", "extreme_temp") == [("a", 0), ("a", 0), ("a", 1)]


def test_each_duplicate_extends_dedup_window_and_expired_state_is_evicted(
    spark, restarted, tmp_path
):
    job = restarted(start_dropping_resends)
    job.deliver(
        make_message("a", 0),
        make_message("a", 0),
        make_message("a", 0, severity=3),
        make_message(None, 50),
        make_message("a", 50),
    )
    job.deliver(make_message(None, 50), make_message("a", 110))
    job.deliver(make_message("a", 170), make_message("a", 230.5))
    expected = [
        ("a", 2, at(0)),
        ("a", 2, at(230.5)),
        ("a", 3, at(0)),
        (None, 2, at(50)),
    ]
    assert job.rows("id", "severity", "received_at") == expected
    dedup_state_df = spark.read.parquet(str(tmp_path / "checkpoint/recent-messages/0"))
    assert collect_rows(dedup_state_df, "id", "received_at") == [("a", at(230.5))]


def test_resend_deduplication_preserves_signed_zero(restarted):
    job = restarted(start_dropping_resends)
    job.deliver(
        make_message("a", 0, distance_mi=-0.0),
        make_message("a", 1, distance_mi=0.0),
        make_message("b", 1, distance_mi=0.0),
    )
    assert [math.copysign(1, miles) for _, miles in job.rows("id", "distance_mi")] == [
        -1,
        1,
    ]


def test_hourly_window_is_updated_until_watermark_evicts_its_state(restarted):
    job = restarted(monitors.start_hourly_counts)
    job.deliver(
        make_message("a", 0), make_message("b", 70, start_time=at(70), state=None)
    )
    job.deliver(
        make_message("on time", 80, start_time=at(30), state=" zn"),
        make_message("c", 300, start_time=at(300)),
    )
    query = job.deliver(
        make_message("too late", 310), make_message("undated", 310, start_time=None)
    )
    assert job.rows("hour_start", "state", "reports") == [
        (at(0), "ZN", 2),
        (at(60), None, 1),
        (at(300), "ZN", 1),
    ]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_hourly_counts_include_all_on_time_reports(spark, data_dir):
    bounds = {
        row[:2]: row[2:]
        for row in run_sql(
            load_sql("streaming/hourly_count_bounds"), data_dir
        ).fetchall()
    }
    rows = collect_rows(queries.stream_hourly_counts(spark, data_dir))
    counts = {row[:2]: row[2] for row in rows}
    assert len(counts) == len(rows) and counts.keys() <= bounds.keys()
    assert all(
        on_time_count <= counts.get(key, 0) <= total
        for key, (on_time_count, total) in bounds.items()
    )


def test_region_totals_count_every_message_once(spark, restarted):
    profiles_df = make_df(spark, [("ZN", "North")], "state string, region_name string")
    job = restarted(partial(monitors.start_region_quality, state_profiles=profiles_df))
    job.deliver(make_message("a", 0), make_message("b", 1, state="XX"))
    job.deliver(
        make_message(None, 2, state="zn "),
        make_message("c", 3, state=None, visibility_mi=None),
    )
    columns = (
        "region_name",
        "messages",
        "invalid_messages",
        "no_weather_messages",
        "last_received_at",
    )
    assert job.rows(*columns) == [("North", 2, 1, 0, at(2)), (None, 2, 0, 1, at(3))]


def test_surge_counts_distinct_ids_regardless_of_lateness(restarted):
    job = restarted(alerts.start_city_surges)
    job.deliver(
        make_message("a", 0),
        make_message("a", 1),
        make_message("b", 2),
        make_message("next month", 3, start_time=at(days=30)),
    )
    assert job.rows("window_start") == []
    query = job.deliver(
        make_message("a", 4, severity=4), make_message("c", 5, start_time=at(45))
    )
    assert job.rows("window_start", "accidents", "max_severity") == [(at(0), 3, 4)]
    # The state stores hold 11 window aggregates and 16 per-ID rows (4 IDs in 4 sliding windows each).
    assert [
        operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]
    ] == [11, 16]


def test_escalation_must_exceed_previous_max_severity(restarted):
    job = restarted(alerts.start_escalations)
    job.deliver(
        make_message("a", 0, severity=2),
        make_message("a", 1, severity=1),
        make_message("a", 2, severity=2),
    )
    job.deliver(make_message("a", 3, severity=3), make_message("b", 3, severity=1))
    job.deliver(
        make_message("a", 3, severity=4),
        make_message("b", 3, severity=4),
        make_message("a", 4, severity=5),
    )
    columns = "id", "received_at", "old_severity", "new_severity", "first_received_at"
    assert job.rows(*columns) == [("a", at(3), 2, 4, at(0))]


def test_late_report_merges_two_episodes(restarted):
    job = restarted(start_street_episodes)
    columns = ("first_time", "last_time", "reports", "max_severity")
    job.deliver(
        *(make_message("a", 0, start_time=at(minutes)) for minutes in (0, 0, 60, 90.01))
    )
    assert job.rows(*columns) == [
        (at(0), at(0), 2, 2),
        (at(60), at(60), 1, 2),
        (at(90.01), at(90.01), 1, 2),
    ]
    job.deliver(make_message("late", 1, start_time=at(30), severity=4))
    assert job.rows(*columns) == [(at(0), at(60), 4, 4), (at(90.01), at(90.01), 1, 2)]
