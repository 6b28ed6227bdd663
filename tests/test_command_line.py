from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from milepost.cli import catalogue
from milepost.cli.main import main
from milepost.plans.bronze import write_bronze
from milepost.schema import FEED_SCHEMA
from milepost.sources import inputs
from milepost.sources.landing import write_landing_files
from tests.building import (
    make_arrow_table,
    at,
    list_data_files,
    make_message,
    make_record,
    write_csv,
)
from tests.comparing import collect_rows

# This report is empty for freshly built layers, so it is tested separately below.
STALE_ROWS = "stale_gold_rows"


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def layers(spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("layers")
    write_landing_files(inputs.landing_lines(spark, awkward_dir), str(root / "raw"))
    write_bronze(inputs.reports(spark, awkward_dir), str(root / "bronze"))
    for command in ("silver", "gold", "train"):
        run(command, "--root", root)
    return root


@pytest.fixture
def feed_dir(tmp_path):
    (tmp_path / "feed").mkdir()
    rows = [make_message("A-1", 1, severity=4), make_message("A-3", 2)]
    pq.write_table(make_arrow_table(rows, FEED_SCHEMA), tmp_path / "feed/1.parquet")
    return tmp_path / "feed"


def test_end_to_end_from_raw_files_to_merged_layers(spark, tmp_path, feed_dir):
    write_csv(tmp_path / "deliveries/a.csv", make_record("A-1", end_time=at(30)))
    write_csv(tmp_path / "deliveries/b.txt", make_record("A-2"))
    args_file = tmp_path / "settings"
    args_file.write_text(f"--root={tmp_path}\n--raw={tmp_path / 'deliveries'}\n")
    for command in (
        ["bronze", "--by-header"],
        ["stream-bronze", "--until-done"],
        ["silver", "--with-stream"],
        ["gold", "--by-month"],
        ["train-clearance"],
        ["merge", feed_dir],
        ["backfill", feed_dir],
    ):
        run(*command, f"@{args_file}")
    run("compact", tmp_path / "bronze", tmp_path / "compacted")

    assert collect_rows(
        spark.read.parquet(str(tmp_path / "gold")), "id", "severity"
    ) == [("A-1", 4), ("A-2", 2), ("A-3", 2)]
    assert spark.read.parquet(str(tmp_path / "compacted")).count() == 3
    assert len(list_data_files(tmp_path / "compacted")) == 1


def test_time_format_and_fill_value_options_are_applied(spark, tmp_path):
    write_csv(
        tmp_path / "raw/a.csv",
        make_record(start_time="2023-05-10 12:00:00.5", temperature_f=None),
    )
    run("bronze", "--root", tmp_path, "--time-format", "yyyy-MM-dd HH:mm:ss[.S]")
    run("silver", "--root", tmp_path, "--fill-value", 55)
    silver = spark.read.parquet(str(tmp_path / "silver"))
    assert collect_rows(silver, "start_time", "temperature_f") == [
        (at() + timedelta(seconds=0.5), 55.0)
    ]


def test_stream_bronze_deduplicates_with_unique_by(spark, tmp_path):
    write_csv(
        tmp_path / "raw/a.csv",
        make_record("a"),
        make_record("a", severity=3),
        make_record("b"),
    )
    run("stream-bronze", "--root", tmp_path, "--until-done", "--unique-by", "id")
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "streamed_bronze")), "id"
    ) == [("a",), ("b",)]


def test_rejects_local_checkpoint_dir_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("milepost.cli.context.is_single_machine", lambda spark: False)
    with pytest.raises(SystemExit, match="this machine only"):
        run("stream-bronze", "--root", tmp_path, "--until-done")


def test_reports_read_previous_release_when_publish_is_rejected(spark, tmp_path):
    write_csv(
        tmp_path / "raw/a.csv",
        make_record("old", start_time=at(days=-400)),
        make_record("new"),
    )
    for command in (
        ["daily", "--date", "2024-03-12", "--retries", 0],
        ["publish"],
        ["archive", "2023-01-01"],
    ):
        run(*command, "--root", tmp_path)
    with pytest.raises(SystemExit, match="lacks 1 published ids"):
        run("publish", "--root", tmp_path)
    run(
        "report",
        "utc_start_times",
        "--published",
        "--root",
        tmp_path,
        "--output",
        tmp_path / "report",
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "report")), "id") == [
        ("new",),
        ("old",),
    ]


def test_catch_up_syncs_gold_with_streamed_silver(spark, tmp_path, feed_dir):
    def get_stale_rows(output):
        run("report", STALE_ROWS, "--root", tmp_path, "--output", tmp_path / output)
        return collect_rows(spark.read.parquet(str(tmp_path / output)))

    write_csv(tmp_path / "raw/a.csv", make_record("A-1"), make_record("A-2"))
    run("daily", "--root", tmp_path, "--date", "2024-03-12", "--retries", 0)
    run(
        "stream",
        "silver_upsert",
        feed_dir,
        tmp_path / "silver",
        "--until-done",
        "--root",
        tmp_path,
    )
    assert get_stale_rows("before") == [
        ("A-1", "update", "severity"),
        ("A-3", "insert", None),
    ]
    run("catch-up", "--root", tmp_path)
    assert get_stale_rows("after") == []


@pytest.mark.parametrize(("options", "ids"), [([], None), (["--count-ids"], 1)])
def test_daily_run_writes_stage_summary(spark, tmp_path, options, ids):
    write_csv(tmp_path / "raw/a.csv", make_record(), make_record())
    run(
        "daily",
        "--root",
        tmp_path,
        "--date",
        "2024-03-12",
        "--retries",
        0,
        "--output",
        tmp_path / "run",
        *options,
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "run"))) == [
        ("bronze", "done", 1, 2, ids),
        ("gold", "done", 1, 1, ids),
        ("model", "skipped", 0, None, None),
        ("silver", "done", 1, 1, ids),
    ]


def test_batch_and_streaming_predictions_match(spark, layers, tmp_path, feed_dir):
    path_args = "--root", tmp_path, "--models", layers / "models"
    run("predict", "--reports", feed_dir, "--output", tmp_path / "batch", *path_args)
    run("stream", "predict", feed_dir, tmp_path / "stream", "--until-done", *path_args)
    batch, stream = (
        collect_rows(spark.read.parquet(str(tmp_path / name)), "probability")
        for name in ("batch", "stream")
    )
    assert len(batch) == 2 and batch == stream


def test_query_prints_result_without_output_option(spark, empty_dir, capsys):
    run("query", "duplicate_audit", empty_dir)
    assert "duplicates_removed" in capsys.readouterr().out


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [name for name in catalogue.queries() if f"| `{name}` |" not in docs] == []


def test_error_names_missing_table_option(spark, layers):
    with pytest.raises(SystemExit, match="--state-profiles"):
        run("report", "state_rates", "--root", layers)


def test_output_does_not_overwrite_existing_data(spark, layers):
    with pytest.raises(SystemExit, match="holds data already"):
        run("report", "top_streets", "--root", layers, "--output", layers / "gold")


def test_error_names_missing_layer(spark, tmp_path):
    with pytest.raises(SystemExit, match="no table at .*silver"):
        run("gold", "--root", tmp_path)


@pytest.mark.parametrize("command", ["bronze", "daily"])
@pytest.mark.parametrize("raw", [".", "absent"])
def test_empty_or_missing_raw_dir_leaves_layers_unchanged(
    spark, layers, tmp_path, command, raw
):
    before = list_data_files(layers)
    with pytest.raises(SystemExit, match="no CSV files"):
        run(command, "--root", layers, "--raw", tmp_path / raw)
    assert list_data_files(layers) == before
