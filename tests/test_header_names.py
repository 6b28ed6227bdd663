"""Tests for layers and models that use the CSV header names as column names."""

import math
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler

from milepost.cli.main import main
from milepost.ml.severity import ForestConfig, predict_severity, train_severity_model
from milepost.operators.features import add_month
from milepost.plans.gold import build_gold, gold_rows
from milepost.plans.queries import header_named_layers
from milepost.plans.silver import silver_rows
from milepost.schema import RECORD_COLUMNS, STANDARD_HEADER
from milepost.sources.layers import read_layer
from milepost.sources.naming import with_header_names, with_record_names
from milepost.sources.tables import Table
from milepost.sqltext import load_sql
from tests.building import (
    list_data_files,
    make_message,
    messages,
    make_record,
    make_records_df,
    write_csv,
)
from tests.comparing import assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def reports(spark):
    rows = [
        make_record(f"A-{i}", severity=1 + i % 4, distance_mi=i % 4.0)
        for i in range(40)
    ]
    return make_records_df(spark, *rows, make_record("incomplete", distance_mi=None))


def test_column_names_round_trip(reports):
    renamed = with_header_names(add_month(reports))
    assert renamed.columns == [*STANDARD_HEADER, "year", "month"]
    assert with_record_names(renamed).columns == [*reports.columns, "year", "month"]


def test_builds_gold_from_silver_with_header_names(spark, reports, tmp_path):
    silver_dir = str(tmp_path / "silver")
    gold_dir = str(tmp_path / "gold")
    Table(spark, silver_dir).replace(with_header_names(silver_rows(reports)))
    build_gold(spark, silver_dir, gold_dir)
    assert collect_rows(
        read_layer(spark, gold_dir).drop("gold_processed_at")
    ) == collect_rows(gold_rows(reports))


def test_trains_and_predicts_on_gold_with_header_names(spark, reports, tmp_path):
    with_header_names(gold_rows(reports)).write.parquet(str(tmp_path / "gold"))
    training_result = train_severity_model(
        spark, str(tmp_path / "gold"), str(tmp_path / "models"), ForestConfig(trees=2)
    )
    assert training_result.complete_rows == 40
    main(
        [
            "predict",
            f"--root={tmp_path}",
            f"--output={tmp_path / 'scores'}",
            "--header-names",
        ]
    )
    columns = spark.read.parquet(str(tmp_path / "scores")).columns
    assert columns == [
        "ID",
        "Severity",
        "prediction",
        "probability",
        "Start_Time",
        "State",
    ]


def test_model_with_header_names_preserves_predictions_and_incomplete_rows(
    spark, reports, tmp_path
):
    gold = with_header_names(gold_rows(reports))
    assembler = VectorAssembler(
        inputCols=["hour_of_day", "Distance(mi)"], outputCol="features"
    )
    model = Pipeline(
        stages=[assembler, RandomForestClassifier(labelCol="Severity", numTrees=2)]
    ).fit(gold.dropna())
    model.save(str(tmp_path / "severity_model"))
    expected = [
        *collect_rows(model.transform(gold.dropna()), "ID", "prediction"),
        ("incomplete", None),
    ]
    assert (
        collect_rows(
            predict_severity(spark, str(tmp_path), rows=gold), "id", "prediction"
        )
        == expected
    )


def test_all_files_keep_header_names_after_rebuild_and_incremental_updates(
    spark, tmp_path
):
    write_csv(tmp_path / "raw/a.csv", make_record("kept"), make_record("revised"))
    messages(
        spark, make_message("revised", 0, humidity_pct=9.0), make_message("new", 0)
    ).write.parquet(f"{tmp_path}/feed")
    rebuild = [[layer, "--header-names"] for layer in ("bronze", "silver", "gold")]
    for command in [
        *rebuild,
        ["merge", f"{tmp_path}/feed"],
        ["backfill", f"{tmp_path}/feed"],
        ["catch-up"],
    ]:
        main([*command, f"--root={tmp_path}"])

    for layer in ("bronze", "silver", "gold"):
        for file in list_data_files(tmp_path / layer):
            columns = set(pq.read_schema(tmp_path / layer / file).names)
            assert {"ID", "Humidity(%)"} <= columns and columns.isdisjoint(
                RECORD_COLUMNS
            )
    expected = [("kept", 50.0), ("new", 50.0), ("revised", 9.0)]
    assert (
        collect_rows(spark.read.parquet(f"{tmp_path}/gold"), "ID", "Humidity(%)")
        == expected
    )


def test_merged_layer_column_stats_match_sql(spark, data_dir):
    records_sql = load_sql("sources/csv_scan_typed")
    sql_by_layer = {
        "bronze": load_sql("plans/bronze_ingest"),
        "silver": f"SELECT * EXCLUDE (received_at) FROM ({load_sql('plans/silver_upsert')})",
        "gold": f"SELECT * EXCLUDE (refreshed) FROM ({load_sql('plans/gold_incremental_refresh')})",
    }
    header_names = dict(zip(RECORD_COLUMNS, STANDARD_HEADER))
    expected = []
    for layer, sql in sql_by_layer.items():
        table = run_sql(
            f"WITH accident_reports AS ({records_sql}) FROM ({sql})", data_dir
        )
        rows = table.fetchall()
        for index, name in enumerate(table.columns):
            values = [row[index] for row in rows]
            finite_values = [
                value
                for value in values
                if type(value) in (int, float) and math.isfinite(value)
            ]
            mean = fmean(finite_values) if finite_values else None
            expected.append(
                (
                    layer,
                    header_names.get(name, name),
                    len(values),
                    values.count(None),
                    mean,
                )
            )
    assert_same_rows(
        collect_rows(header_named_layers(spark, data_dir).drop("column_type")), expected
    )
