"""Test raw file reads and writes with synthetic lines, some of them deliberately malformed."""

import random
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from milepost.files import FileSystem
from milepost.functions.file_names import source_file
from milepost.quality.deliveries import check_headers
from milepost.session import overriding
from milepost.sources import inputs
from milepost.sources.landing import write_landing_files
from milepost.sources.raw_csv import read_by_header, read_by_position, read_lines
from milepost.streaming.queries import stream_bronze_ingest
from tests.building import (
    HEADER,
    csv_line,
    make_df,
    make_record,
    write_csv,
    write_inputs,
)
from tests.comparing import collect_rows

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_line_rows(file_name, texts):
    return [(file_name, line_no, text) for line_no, text in enumerate(texts, 1)]


@pytest.mark.parametrize("can_concatenate", [True, False])
def test_landing_files_preserve_line_content_and_order(
    spark, tmp_path, monkeypatch, can_concatenate
):
    monkeypatch.setattr(
        FileSystem, "can_concatenate", lambda self, folder: can_concatenate
    )
    files = {
        "a b+%41é.csv": ["", "header", *(f'"{n}", é🚧 ' for n in range(500)), " "],
        "blank.txt": [""],
    }
    lines = [
        line for name, texts in files.items() for line in make_line_rows(name, texts)
    ]
    random.Random(1).shuffle(lines)
    with overriding(spark, NO_COALESCE_SETTINGS):
        write_landing_files(
            make_df(spark, lines, LINE_SCHEMA).repartition(4), str(tmp_path)
        )
    for name, texts in files.items():
        assert (tmp_path / name).read_text(encoding="utf-8") == "\n".join(texts) + "\n"


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = make_line_rows(
        "long.csv", ["é" * (n % 9) for n in range(2000)]
    ) + make_line_rows("short.txt", ["", "x"])
    raw_dir = write_landing_files(make_df(spark, lines, LINE_SCHEMA), str(tmp_path))
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert collect_rows(read_lines(spark, raw_dir)) == lines


def test_large_file_has_single_ingestion_timestamp_and_correct_line_count(
    spark, tmp_path
):
    lines = make_line_rows(
        "long.csv", [HEADER, *(f"A-{n},2" for n in range(100_010))]
    ) + make_line_rows("short.csv", [HEADER, "B"])
    rows = [dict(zip(("file_name", "line_no", "line_text"), line)) for line in lines]
    data_dir = write_inputs(tmp_path, landing_lines=rows)
    expected = [("long.csv", 100_010), ("short.csv", 1)]
    with overriding(spark, NO_COALESCE_SETTINGS):
        raw_dir = write_landing_files(
            inputs.landing_lines(spark, data_dir), str(tmp_path / "raw")
        )
        loaded_df = stream_bronze_ingest(spark, data_dir, files_per_batch=1)
    assert (
        collect_rows(
            check_headers(read_lines(spark, raw_dir)), "file_name", "data_lines"
        )
        == expected
    )
    assert (
        collect_rows(
            loaded_df.groupBy("source_file", "ingestion_timestamp").count(),
            "source_file",
            "count",
        )
        == expected
    )
    assert loaded_df.select("ingestion_timestamp").distinct().count() == 2


def test_special_file_names_round_trip(spark, tmp_path):
    names = [
        "_a.csv",
        ".b",
        "c:d/e\\f",
        "g.csv.GZ",
        "h._COPYING_",
        "",
        "escaped-41.csv",
        "[i]{j}*?=.csv",
        "k\nl",
    ]
    lines = sorted((name, 1, "text") for name in names)
    assert (
        collect_rows(
            read_lines(
                spark,
                write_landing_files(make_df(spark, lines, LINE_SCHEMA), str(tmp_path)),
            )
        )
        == lines
    )


def test_every_loader_returns_one_row_per_data_line(spark, awkward_dir, tmp_path):
    lines = inputs.landing_lines(spark, awkward_dir)
    raw_dir = write_landing_files(lines, str(tmp_path))
    line_counts = collect_rows(
        check_headers(lines).where("data_lines > 0"), "file_name", "data_lines"
    )
    assert (
        collect_rows(
            stream_bronze_ingest(spark, awkward_dir).groupBy("source_file").count()
        )
        == line_counts
    )
    positional_df = read_by_position(spark, raw_dir).select(
        source_file().alias("source_file")
    )
    for loaded_df in (positional_df, read_by_header(spark, raw_dir)):
        assert collect_rows(loaded_df.groupBy("source_file").count()) == [
            row for row in line_counts if row[0].endswith(".csv")
        ]


def test_malformed_field_becomes_null_without_affecting_other_fields(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv",
        make_record(severity="2.0", start_lat="n/a", amenity="Y", city=" Ash, Upper "),
    )
    columns = "severity", "start_lat", "amenity", "start_lng", "city"
    assert collect_rows(read_by_position(spark, str(tmp_path)), *columns) == [
        (None, None, None, -80.0, " Ash, Upper ")
    ]


def test_fractional_seconds_require_timestamp_format_or_read_by_header(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv", make_record(start_time="2023-05-10 12:00:00.123456789")
    )
    expected = [(datetime(2023, 5, 10, 12, 0, 0, 123456),)]
    assert collect_rows(read_by_position(spark, str(tmp_path)), "start_time") == [
        (None,)
    ]
    assert (
        collect_rows(
            read_by_position(spark, str(tmp_path), "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"),
            "start_time",
        )
        == expected
    )
    assert collect_rows(read_by_header(spark, str(tmp_path)), "start_time") == expected


def test_header_validation_rejects_shifted_columns(spark, tmp_path):
    write_csv(tmp_path / "good.csv", make_record())
    assert (
        len(read_by_position(spark, str(tmp_path), check_headers=True).collect()) == 1
    )
    (tmp_path / "shifted.csv").write_text(
        f"Source,{HEADER}\nx,{csv_line(make_record())}\n"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="shifted.csv"):
        read_by_position(spark, str(tmp_path), check_headers=True).collect()


def test_header_mapping_applies_to_every_input_split(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Severity,ID\n" + "".join(f"{n % 4},A-{n}\n" for n in range(2000))
    )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        actual = collect_rows(read_by_header(spark, str(tmp_path)), "id", "severity")
    assert actual == sorted((f"A-{n}", n % 4) for n in range(2000))
