"""Helpers for comparing Spark results against reference SQL queries run in DuckDB."""

import contextlib
import io
import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from milepost.sources.inputs import SCHEMAS


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive datetimes and NaN as the string "NaN"."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted((tuple(map(_normalise_value, row)) for row in rows), key=_sort_key)


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.columns
    try:
        assert_same_rows(collect_rows(df), expected.fetchall())
    except AssertionError as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order. Doubles are compared with a tolerance, as sums depend on order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def final_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("\n+- == Initial Plan ==")[0]


def _normalise_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, type(value).__name__, value)
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_key, [
        (position, float(f"{value:.9g}"))
        for position, value in enumerate(row)
        if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
