"""Helpers for building small test inputs. All records, locations and files are synthetic."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.files import FileSystem
from milepost.schema import (
    FEED_SCHEMA,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    ROAD_FLAGS,
    STANDARD_HEADER,
)
from milepost.sources.inputs import SCHEMAS

NOON = datetime(2023, 5, 10, 12)
NAN, INFINITY = float("nan"), float("inf")
HEADER = ",".join(STANDARD_HEADER)

_DEFAULT_RECORD = dict.fromkeys(RECORD_COLUMNS) | dict.fromkeys(ROAD_FLAGS, False)
_DEFAULT_RECORD.update(
    severity=2, start_time=NOON, start_lat=40.0, start_lng=-80.0, distance_mi=0.5
)
_DEFAULT_RECORD.update(
    street="Main St",
    city="Ashby",
    county="Vale",
    state="ZN",
    country="AA",
    airport_code="QAAA",
)
_DEFAULT_RECORD.update(
    temperature_f=60.0,
    humidity_pct=50.0,
    pressure_in=30.0,
    visibility_mi=10.0,
    wind_speed_mph=5.0,
)


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp at the given offset from `NOON`."""
    return NOON + timedelta(minutes=minutes, **timedelta_kwargs)


def make_record(report_id: str | None = "A-1", **overrides) -> dict:
    """Build a record from valid defaults and the given overrides."""
    return _DEFAULT_RECORD | {"id": report_id} | overrides


def make_message(report_id: str | None, received_minutes: float, **overrides) -> dict:
    """Build a feed message that arrives `received_minutes` minutes after `NOON`."""
    return make_record(report_id, **overrides) | {"received_at": at(received_minutes)}


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schema, timestamp_utc=False)
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], columns: str) -> DataFrame:
    schema = StructType.fromDDL(columns)
    return spark.createDataFrame(
        make_arrow_table((dict(zip(schema.names, row)) for row in rows), schema), schema
    )


def make_records_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, RECORD_SCHEMA), RECORD_SCHEMA)


def messages(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, FEED_SCHEMA), FEED_SCHEMA)


def csv_line(row: Mapping, columns: Sequence[str] = RECORD_COLUMNS) -> str:
    def format_field(value) -> str:
        text = "" if value is None else "NaN" if value != value else str(value)
        return (
            '"' + text.replace('"', '\\"') + '"' if "," in text or '"' in text else text
        )

    return ",".join(format_field(row[column]) for column in columns)


def write_csv(path: Path, *rows: Mapping) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([HEADER, *map(csv_line, rows)]) + "\n", encoding="utf-8")


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            data_dir / f"{name}.parquet",
            write_statistics=False,
        )
    return str(data_dir)


@contextmanager
def dying_after_moves(successful_moves: int) -> Iterator[None]:
    """Make `FileSystem.move` fail after `successful_moves` calls, and assert that the block raises that error."""
    original_move = FileSystem.move
    call_counter = count()

    def move_or_fail(self, targets, **options):
        if next(call_counter) == successful_moves:
            raise OSError("made-up crash")
        original_move(self, targets, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made-up crash"
    ):
        patch.setattr(FileSystem, "move", move_or_fail)
        yield


def list_data_files(table_dir: Path | str) -> set[str]:
    """Return the paths of the Parquet files visible to table readers, relative to `table_dir`."""
    paths = (path.relative_to(table_dir) for path in Path(table_dir).rglob("*.parquet"))
    return {
        str(path)
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }
