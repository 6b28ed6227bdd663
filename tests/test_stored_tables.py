from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from milepost.schema import MONTH_COLUMNS
from milepost.sources.compaction import CompactionReport, compact, compact_small_files
from milepost.sources.layers import read_layer
from milepost.sources.merge import upsert
from milepost.sources.tables import MEGABYTE, Table, write_balanced_files
from tests.building import list_data_files, dying_after_moves, make_df
from tests.comparing import collect_rows

TABLE_SCHEMA = "id string, version int, year int, month int"
STORED_ROWS = [
    ("a", 1, 2023, 1),
    ("b", 1, 2023, 1),
    ("c", 1, 2023, 2),
    ("d", 1, 2024, 1),
    ("e", 1, None, None),
]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    table.replace(make_df(spark, STORED_ROWS, TABLE_SCHEMA))
    return table


def merge(table, *updates):
    upsert(
        table, make_df(table.spark, updates, TABLE_SCHEMA), ["id"], [F.desc("version")]
    )


def folders(files):
    return {str(Path(file).parent) for file in files}


def test_replace_overwrites_all_partitions(spark, table):
    assert table.replace(make_df(spark, [("z", 1, 2020, 5)], TABLE_SCHEMA)) == 1
    assert collect_rows(table.read()) == [("z", 1, 2020, 5)]


def test_empty_table_preserves_schema(spark, table):
    table.replace(make_df(spark, [], TABLE_SCHEMA))
    assert (
        Table.open(spark, table.path).read().dtypes
        == make_df(spark, [], TABLE_SCHEMA).dtypes
    )


def test_only_large_partitions_are_split_into_multiple_files(spark, tmp_path):
    df = spark.range(0, 200_000, numPartitions=20).selectExpr(
        "md5(string(id)) AS id", "2023 AS year"
    )
    df = df.withColumn("month", F.expr("if(id < '01', 1, 2)"))
    Table(spark, str(tmp_path), target_file_mb=1).replace(df)
    assert len(list_data_files(tmp_path / "year=2023/month=1")) == 1
    assert len(list_data_files(tmp_path / "year=2023/month=2")) > 2


def test_balanced_write_produces_exact_count_and_even_sizes_for_many_files(
    spark, tmp_path
):
    assert (
        write_balanced_files(
            spark.range(0, 100_100, numPartitions=4), str(tmp_path), 1001
        )
        == 100_100
    )
    row_counts = [
        pq.read_metadata(tmp_path / file).num_rows for file in list_data_files(tmp_path)
    ]
    assert len(row_counts) == 1001 and max(row_counts) - min(row_counts) <= 4


def test_reading_months_prunes_other_partitions(spark, table):
    for file in Path(table.path).glob("year=2023/month=1/*.parquet"):
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"not parquet")
    assert collect_rows(table.read_months((2023, 2), (2024, 6)), "id") == [
        ("c",),
        ("d",),
    ]
    assert collect_rows(table.read_partitions({(2023, 2), (None, None)}), "id") == [
        ("c",),
        ("e",),
    ]


def test_upsert_rewrites_only_changed_partitions(table):
    files_before = list_data_files(table.path)
    merge(
        table,
        ("a", 2, 2023, 1),
        ("a", 3, 2023, 1),
        ("n", 1, 2024, 3),
        ("d", 0, 2024, 1),
        ("c", 1, 2023, 2),
    )
    assert collect_rows(table.read()) == [
        ("a", 3, 2023, 1),
        *STORED_ROWS[1:],
        ("n", 1, 2024, 3),
    ]
    assert folders(files_before ^ list_data_files(table.path)) == {
        "year=2023/month=1",
        "year=2024/month=3",
    }


def test_upsert_removes_moved_row_from_old_partition_even_if_left_empty(table):
    moved_rows = [("a", 2, 2024, 1), ("c", 2, None, None), ("e", 2, 2024, 1)]
    merge(table, *moved_rows)
    assert collect_rows(table.read()) == sorted(
        [*moved_rows, STORED_ROWS[1], STORED_ROWS[3]]
    )


def test_upsert_matches_null_key_outside_update_key_range(table):
    for version in (1, 2):
        merge(table, (None, version, 2020, version), ("z", version, 2024, 1))
    assert collect_rows(table.read())[-2:] == [("z", 2, 2024, 1), (None, 2, 2020, 2)]


def test_repeated_upsert_rewrites_no_files(table):
    merge(table, ("a", 2, 2024, 1))
    files_before = list_data_files(table.path)
    merge(table, ("a", 2, 2024, 1))
    assert list_data_files(table.path) == files_before


def test_upsert_preserves_existing_columns_and_adds_new_ones(spark, table):
    upsert(
        table,
        make_df(
            spark,
            [("a", "new", 2023, 1)],
            "id string, note string, year int, month int",
        ),
        ["id"],
    )
    assert collect_rows(table.read(), "id", "version", "note")[:3] == [
        ("a", None, "new"),
        ("b", 1, None),
        ("c", 1, None),
    ]


def test_upsert_supports_unpartitioned_table(spark, tmp_path):
    write_balanced_files(make_df(spark, STORED_ROWS, TABLE_SCHEMA), str(tmp_path), 2)
    table = Table.open(spark, str(tmp_path))
    for _ in range(2):
        merge(table, ("a", 2, 2024, 5))
        assert collect_rows(table.read()) == [("a", 2, 2024, 5), *STORED_ROWS[1:]]


@pytest.mark.parametrize("partition_by", [MONTH_COLUMNS, ()])
def test_insert_rewrites_no_files_and_update_rewrites_only_matched_file(
    spark, tmp_path, partition_by
):
    table = Table(spark, str(tmp_path / "it's 100% a table"), partition_by)
    df = spark.range(0, 1000, numPartitions=10).selectExpr(
        "string(id)", "1 AS version", "2023 AS year", "1 AS month"
    )
    table.write_as_laid_out(df, "overwrite")

    def merge_and_diff_files(update):
        before = list_data_files(table.path)
        merge(table, update)
        after = list_data_files(table.path)
        return len(before - after), [
            pq.read_metadata(Path(table.path, file)).num_rows for file in after - before
        ]

    assert merge_and_diff_files(("new", 1, 2023, 1)) == (0, [1])
    assert merge_and_diff_files(("500", 2, 2023, 1)) == (1, [100])
    assert collect_rows(table.read().agg(F.count("*"), F.sum("version"))) == [
        (1001, 1002)
    ]
    assert len(list(Path(table.path).rglob("*.parquet"))) == 11


@pytest.mark.parametrize("partition_by", [MONTH_COLUMNS, ()])
@pytest.mark.parametrize(
    ("moves_done", "is_rebuilt"),
    [(0, False), (1, False), (2, False), (3, False), (2, True)],
)
def test_interrupted_upsert_is_recovered_from_saved_plan_unless_table_was_rebuilt(
    spark, tmp_path, partition_by, moves_done, is_rebuilt
):
    table = Table(spark, str(tmp_path / "table"), partition_by)
    table.replace(make_df(spark, STORED_ROWS[:2], TABLE_SCHEMA))
    with dying_after_moves(moves_done):
        merge(table, ("a", 2, 2024, 1))
    if moves_done:
        with pytest.raises(RuntimeError, match="has not finished"):
            read_layer(spark, table.path)
    if is_rebuilt:
        table.replace(make_df(spark, [("a", 7, 2023, 1)], TABLE_SCHEMA))
    merge(table, ("z", 1, 2024, 1))
    expected = (
        [("a", 7), ("z", 1)]
        if is_rebuilt
        else [("a", 2 if moves_done else 1), ("b", 1), ("z", 1)]
    )
    assert collect_rows(read_layer(spark, table.path), "id", "version") == expected


def test_small_files_are_compacted_in_place(spark, table):
    for i in range(2):
        merge(table, (f"new {i}", 1, 2023, 1))
    files_before = list_data_files(table.path)
    rows_before = collect_rows(table.read())
    assert compact_small_files(spark, table.path) == CompactionReport(6, 4)
    assert (
        collect_rows(table.read()) == rows_before
        and len(files_before & list_data_files(table.path)) == 3
    )


def test_compaction_writes_balanced_files_and_preserves_source(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    df = spark.range(30_000).selectExpr("md5(string(id DIV 2)) AS text")
    write_balanced_files(df, str(source), 20)
    files_before = list_data_files(source)
    source_size_mb = (
        sum((source / file).stat().st_size for file in files_before) / MEGABYTE
    )

    assert compact(
        spark, str(source), str(target), source_size_mb / 3.5
    ) == CompactionReport(20, 3)
    assert all(
        abs(pq.read_metadata(target / file).num_rows - 10_000) <= 20
        for file in list_data_files(target)
    )
    assert collect_rows(spark.read.parquet(str(target))) == collect_rows(df)
    assert list_data_files(source) == files_before
    with pytest.raises(FileExistsError):
        compact(spark, str(source), str(target))


def test_compaction_preserves_partitions(spark, table, tmp_path):
    table.append(make_df(spark, STORED_ROWS, TABLE_SCHEMA))
    assert compact(spark, table.path, str(tmp_path / "target")) == CompactionReport(
        8, 4
    )
    assert folders(list_data_files(tmp_path / "target")) == folders(
        list_data_files(table.path)
    )
