import logging
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from milepost.plans.bronze import backfill_bronze, bronze_table, write_bronze
from milepost.plans.counts import RowCounts
from milepost.plans.daily import Stage, build_daily_stages, run_daily, run_stages
from milepost.plans.folders import Folders
from milepost.plans.gold import build_gold, reconcile_gold, gold_rows, refresh_gold
from milepost.plans.releases import get_current_release, rebuild_and_publish
from milepost.plans.retention import archive_layers, archive_rows
from milepost.plans.silver import (
    build_silver,
    merge_feed,
    select_silver_columns,
    silver_rows,
    write_silver,
)
from milepost.schema import RECORD_SCHEMA, STANDARD_HEADER
from milepost.sources import inputs
from milepost.sources.layers import read_layer
from milepost.sources.tables import Table
from tests.building import (
    NAN,
    make_arrow_table,
    at,
    list_data_files,
    dying_after_moves,
    make_message,
    messages,
    make_record,
    make_records_df,
    write_csv,
)
from tests.comparing import collect_rows

MONDAY = date(2024, 3, 11)
TUESDAY = date(2024, 3, 12)
APRIL = datetime(2023, 4, 1)


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        ({"start_time": at(0)}, {"start_time": at(1), "severity": 7}),
        ({"start_time": at(1), "severity": 4}, {"start_time": at(0), "severity": 1}),
        ({"distance_mi": 9.0}, {"distance_mi": NAN}),
        ({"distance_mi": NAN}, {"distance_mi": None}),
        ({"city": "Ash"}, {"city": "  Birch"}),
        ({"temperature_f": None}, {"temperature_f": 1.0}),
    ],
    ids=[
        "valid",
        "latest",
        "number before NaN",
        "NaN before null",
        "after trimming",
        "after filling",
    ],
)
def test_silver_deduplication_precedence(spark, winner, loser):
    duplicates_df = make_records_df(
        spark, make_record(**loser), make_record(**winner), make_record(**loser)
    )
    assert collect_rows(silver_rows(duplicates_df)) == collect_rows(
        silver_rows(make_records_df(spark, make_record(**winner)))
    )


def test_silver_ignores_row_order_and_duplicates(spark, awkward_dir):
    reports = inputs.reports(spark, awkward_dir)
    shuffled = reports.union(reports).orderBy(F.rand(1)).repartition(5)
    assert collect_rows(silver_rows(shuffled)) == collect_rows(silver_rows(reports))


@pytest.mark.parametrize(
    "columns",
    [("id", "year"), ("id", "end_lng"), ("state", "severity"), ("id", "junction")],
)
def test_selected_silver_columns_match_full_silver(spark, awkward_dir, columns):
    reports = inputs.reports(spark, awkward_dir)
    assert collect_rows(select_silver_columns(reports, *columns)) == collect_rows(
        silver_rows(reports), *columns
    )


def test_silver_job_logs_removed_row_counts(spark, tmp_path, caplog):
    folders = Folders.under(str(tmp_path))
    write_bronze(
        make_records_df(
            spark,
            make_record(),
            make_record(),
            make_record(),
            make_record("A-2", start_time=None),
        ),
        folders.bronze,
    )
    with caplog.at_level(logging.INFO, "milepost"):
        assert build_silver(spark, folders.bronze, folders.silver) == RowCounts(4, 1)
    assert caplog.messages == [
        "Silver: read 4 rows, kept 1, removed 3",
        "Silver: removed 2 duplicates",
    ]


@pytest.mark.parametrize(("severity", "kept"), [(2, 1), (0, 0)])
def test_silver_job_reads_each_record_once(spark, tmp_path, severity, kept):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda value: read_count.add(1) or value, "int"
    ).asNondeterministic()
    bronze = make_records_df(spark, *[make_record(severity=severity)] * 3).withColumn(
        "severity", counting_udf("severity")
    )
    assert (write_silver(bronze, str(tmp_path)), read_count.value) == (
        RowCounts(3, kept),
        3,
    )


def test_silver_builds_from_external_parquet(spark, tmp_path):
    external_table = make_arrow_table(
        [make_record(humidity_pct=None)], RECORD_SCHEMA
    ).rename_columns(list(STANDARD_HEADER))
    pq.write_table(external_table, tmp_path / "bronze.parquet")
    build_silver(spark, str(tmp_path / "bronze.parquet"), str(tmp_path / "silver"))
    silver = spark.read.parquet(str(tmp_path / "silver"))
    assert collect_rows(silver, "id", "start_time", "humidity_pct") == [
        ("A-1", at(), 0.0)
    ]
    assert ("start_time", "timestamp") in silver.dtypes


def test_imputed_zero_counts_as_extreme_weather(spark):
    gold = gold_rows(
        silver_rows(
            make_records_df(
                spark,
                make_record(temperature_f=None, visibility_mi=NAN, wind_speed_mph=NAN),
            )
        )
    )
    assert collect_rows(gold, "extreme_temp", "poor_visibility", "heavy_wind") == [
        (1, 1, 0)
    ]


def test_gold_builds_from_critical_columns_only(spark):
    minimal_df = make_records_df(spark, make_record(junction=True)).select(
        "id", "severity", "start_time", "start_lat", "start_lng"
    )
    gold = gold_rows(silver_rows(minimal_df))
    assert collect_rows(gold, "hour_of_day", "infrastructure_count") == [(12, 0)]
    assert not {"state", "temperature_f", "extreme_temp"} & set(gold.columns)


def test_rows_per_file_controls_gold_file_count(spark, tmp_path):
    folders = Folders.under(str(tmp_path))
    write_silver(
        make_records_df(spark, *(make_record(f"A-{i}") for i in range(35))),
        folders.silver,
    )
    assert build_gold(
        spark, folders.silver, folders.gold, rows_per_file=10
    ) == RowCounts(35, 35)
    assert len(list_data_files(folders.gold)) == 3


@pytest.mark.parametrize("by_month", [False, True])
def test_incremental_gold_refresh_matches_full_rebuild(spark, tmp_path, by_month):
    folders = Folders.under(str(tmp_path))
    silver = Table(spark, folders.silver)
    write_silver(
        make_records_df(
            spark,
            make_record("moved"),
            make_record("left alone"),
            make_record("spoiled"),
        ),
        silver.path,
    )
    build_gold(spark, silver.path, folders.gold, by_month=by_month)
    newer = [
        make_message("moved", 9, severity=4, start_time=APRIL),
        make_message("new", 1),
        make_message("spoiled", 1, severity=0),
    ]
    older_or_tied = [
        make_message("moved", 5, severity=1),
        make_message("new", 1, severity=1),
    ]
    for batch in (newer, older_or_tied, newer):
        merge_feed(messages(spark, *batch), silver)
        refresh_gold(silver.read().where("received_at IS NOT NULL"), folders.gold)

    assert collect_rows(silver.read(), "id", "severity") == [
        ("left alone", 2),
        ("moved", 4),
        ("new", 1),
        ("spoiled", 2),
    ]
    rebuilt = gold_rows(silver.read())
    assert collect_rows(
        Table.open(spark, folders.gold).read(), *rebuilt.columns
    ) == collect_rows(rebuilt)


@pytest.mark.parametrize("by_month", [False, True])
def test_reconcile_gold_updates_only_stale_rows(spark, tmp_path, by_month):
    folders = Folders.under(str(tmp_path))
    unchanged = make_record("same", distance_mi=NAN, state=None)
    write_silver(
        make_records_df(
            spark,
            unchanged,
            make_record("moved"),
            make_record("gone", start_time=at(days=90)),
        ),
        folders.silver,
    )
    build_gold(spark, folders.silver, folders.gold, run_time=at(1), by_month=by_month)
    write_silver(
        make_records_df(
            spark, unchanged, make_record("moved", start_time=APRIL), make_record("new")
        ),
        folders.silver,
    )

    assert reconcile_gold(spark, folders.silver, folders.gold, run_time=at(2)) == 3
    stored = collect_rows(
        Table.open(spark, folders.gold).read(), "id", "month", "gold_processed_at"
    )
    assert stored == [("moved", 4, at(2)), ("new", 5, at(2)), ("same", 5, at(1))]
    files = list_data_files(folders.gold)
    assert (
        reconcile_gold(spark, folders.silver, folders.gold) == 0
        and list_data_files(folders.gold) == files
    )


def test_backfill_appends_each_new_record_once(spark, tmp_path):
    existing = make_record(distance_mi=NAN, city=None)
    write_bronze(make_records_df(spark, existing, existing), str(tmp_path))
    files_before = list_data_files(tmp_path)
    backfill_df = make_records_df(
        spark,
        existing,
        existing | {"city": ""},
        existing | {"city": ""},
        make_record(start_time=None),
    )
    assert [backfill_bronze(backfill_df, str(tmp_path)) for _ in range(2)] == [2, 0]
    assert bronze_table(spark, str(tmp_path)).read().count() == 4
    assert files_before < list_data_files(tmp_path)


def test_rebuild_is_published_only_if_complete_and_within_max_loss(spark, tmp_path):
    def try_publish(row_count):
        bronze = make_records_df(
            spark, *(make_record(f"A-{i}") for i in range(row_count))
        )
        result = rebuild_and_publish(bronze, str(tmp_path), max_loss=0.29)
        return result.lost_ids, result.refusal is None

    def count_published_rows():
        release = get_current_release(spark, str(tmp_path))
        return release and [
            read_layer(spark, layer).count() for layer in (release.silver, release.gold)
        ]

    assert (try_publish(0), count_published_rows()) == ((0, False), None)
    assert try_publish(100) == (0, True)
    files = list_data_files(tmp_path)
    assert try_publish(70) == (30, False) and list_data_files(tmp_path) == files
    with dying_after_moves(0):
        try_publish(120)
    assert count_published_rows() == [100, 100]
    assert (try_publish(71), count_published_rows()) == ((29, True), [71, 71])


def test_archiving_keeps_layers_consistent_and_later_partitions_untouched(
    spark, tmp_path
):
    folders = Folders.under(str(tmp_path))
    cutoff = at()
    expired = [make_record("old", start_time=APRIL)] * 2 + [
        make_record("revised", start_time=at(-1))
    ]
    retained = [
        make_record("revised"),
        make_record("june", start_time=at(days=30)),
        make_record("undated", start_time=None),
    ]
    write_bronze(
        make_records_df(spark, *expired, *retained), folders.bronze, header_names=True
    )
    build_silver(spark, folders.bronze, folders.silver)
    build_gold(spark, folders.silver, folders.gold)
    june_files = {file for file in list_data_files(tmp_path) if "month=6" in file}

    archive_layers(spark, folders, cutoff)
    files = list_data_files(tmp_path)
    archive_layers(spark, folders, cutoff)
    assert june_files < files == list_data_files(tmp_path)
    for path, rows in (
        (f"{folders.archive}/bronze", expired),
        (folders.bronze, retained),
    ):
        assert collect_rows(
            read_layer(spark, path), *RECORD_SCHEMA.names
        ) == collect_rows(make_records_df(spark, *rows))
    rebuilt = gold_rows(silver_rows(read_layer(spark, folders.bronze)))
    assert collect_rows(
        read_layer(spark, folders.gold), *rebuilt.columns
    ) == collect_rows(rebuilt)


@pytest.mark.parametrize(("moves_done", "minutes"), [(0, 5), (2, 5), (4, 5), (2, 60)])
def test_interrupted_archiving_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, moves_done, minutes
):
    times = [APRIL, at(0), at(0), at(10)]
    table = Table(spark, str(tmp_path / "bronze"))
    archive_dir = f"{tmp_path}/archive"
    write_bronze(
        make_records_df(spark, *(make_record(start_time=time) for time in times)),
        table.path,
    )
    with dying_after_moves(moves_done):
        archive_rows(table, archive_dir, at(minutes))
    archive_rows(table, archive_dir, at(minutes))
    assert collect_rows(spark.read.parquet(archive_dir), "start_time") == [
        (time,) for time in times if time < at(minutes)
    ]
    assert collect_rows(spark.read.parquet(table.path), "start_time") == [
        (time,) for time in times if time >= at(minutes)
    ]


def test_daily_run_is_idempotent_and_trains_only_on_mondays(spark, tmp_path):
    folders = Folders.under(str(tmp_path))
    complete_records = [make_record(f"A-{i}") for i in range(9)]
    write_csv(
        tmp_path / "raw/a.csv",
        *complete_records,
        complete_records[0],
        make_record("incomplete", distance_mi=None),
    )
    layer_counts = [RowCounts(11, 11), RowCounts(11, 10), RowCounts(10, 10)]
    assert [stage.counts for stage in run_daily(spark, MONDAY, folders, retries=0)] == [
        *layer_counts,
        RowCounts(10, 9),
    ]
    model_files = list_data_files(folders.models)
    assert [
        stage.counts for stage in run_daily(spark, TUESDAY, folders, retries=0)
    ] == [*layer_counts, None]
    assert model_files and list_data_files(folders.models) == model_files


def test_daily_run_avoids_count_actions_on_layers(spark, tmp_path, monkeypatch):
    df_class, count_calls = type(spark.range(0)), []
    original_count = df_class.count
    monkeypatch.setattr(
        df_class,
        "count",
        lambda df: count_calls.append(df.columns) or original_count(df),
    )
    write_csv(tmp_path / "raw/a.csv", *(make_record(f"A-{i}") for i in range(9)))
    run_daily(spark, MONDAY, Folders.under(str(tmp_path)), retries=0)
    # Only the training set needs count(), since no write reports its row count.
    assert ["split_name" in columns for columns in count_calls] == [True]


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        ([], 0),
        ([make_record(None), make_record(start_time=None)], 0),
        ([make_record(None), *[make_record(distance_mi=None, city=None)] * 2], 1),
    ],
    ids=["empty", "invalid", "repeated and incomplete"],
)
def test_daily_run_row_counts_match_stored_layers(spark, tmp_path, rows, kept):
    folders = Folders.under(str(tmp_path))
    write_csv(tmp_path / "raw/a.csv", *rows)
    expected = [
        RowCounts(len(rows), len(rows)),
        RowCounts(len(rows), kept),
        RowCounts(kept, kept),
        RowCounts(kept, 0),
    ]
    assert [
        stage.counts for stage in run_daily(spark, MONDAY, folders, retries=0)
    ] == expected
    stored_counts = [
        read_layer(spark, layer).count()
        for layer in (folders.bronze, folders.silver, folders.gold)
    ]
    assert stored_counts == [len(rows), kept, kept]
    standalone_counts = [
        build_daily_stages(spark, MONDAY, folders)[stage_index].run()
        for stage_index in (2, 3)
    ]
    assert standalone_counts == expected[2:]


def flaky_stages(calls, failures):
    def make_stage(name, num_failures=0):
        def run():
            calls.append(name)
            if calls.count(name) <= num_failures:
                raise OSError("made-up failure")
            return RowCounts(1, 1)

        return Stage(name, run)

    return [make_stage("first"), make_stage("flaky", failures), make_stage("last")]


def test_retries_only_failed_stage_after_delay(monkeypatch):
    events = []
    monkeypatch.setattr("time.sleep", events.append)
    assert [
        result.attempts for result in run_stages(flaky_stages(events, failures=2))
    ] == [1, 3, 1]
    assert events == ["first", "flaky", 300, "flaky", 300, "flaky", "last"]


def test_skips_downstream_stages_when_retries_are_exhausted():
    calls = []
    with pytest.raises(OSError):
        run_stages(flaky_stages(calls, failures=3), pause=timedelta(0))
    assert calls == ["first", "flaky", "flaky", "flaky"]


@pytest.mark.parametrize(
    "elsewhere",
    [{"bronze": "data"}, {"gold": "./data/silver/"}, {"raw": "data/bronze/raw"}],
)
def test_rejects_folder_inside_layer_folder(elsewhere):
    with pytest.raises(ValueError, match="must not lie in"):
        Folders.under("data", **elsewhere)


def test_allows_folders_with_shared_prefix_or_inside_raw_folder():
    assert (
        Folders.under("s3a://data", raw="s3a://data", gold="s3a://data/silver-2").silver
        == "s3a://data/silver"
    )
