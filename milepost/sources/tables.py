"""Storage layer tables: plain Parquet directories that any engine can read."""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from milepost.files import FileSystem
from milepost.schema import INT, MONTH_COLUMNS, TIME, build_schema
from milepost.session import (
    SMALL_SHUFFLE_TASKS,
    MAX_PARTITION_BYTES,
    overriding,
    prepare_session,
    sortable_split_bytes,
)

MEGABYTE = 1024 * 1024
TARGET_FILE_MB = 128
# Approximate ratio of shuffle size to Parquet size for accident records. AQE sizes tasks by shuffle bytes.
_SHUFFLED_PER_STORED_BYTE = 2.5
# Far more than the number of months, so two months rarely hash to the same partition and halve their file sizes.
_MONTH_SHUFFLE_PARTITIONS = 1009
# Stores the table schema, so reads skip schema inference and a merge can add a column to only some files.
SCHEMA_FILE = "_schema.json"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
WRITE_SETTINGS = {
    # Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Multiple row groups let several tasks read a target-size file and reduce memory use on write.
    "parquet.block.size": str(32 * MEGABYTE),
}
_MONTH_TASK_SETTINGS = {
    # Months never share a file, so coalescing partitions up to the file size would only inflate tasks, including
    # those of upstream shuffles.
    **SMALL_SHUFFLE_TASKS,
    # Each task then has one large month, rarely two, and concurrent writers let it skip the sort by month.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

Partition = tuple[int | None, ...]


@dataclass(frozen=True)
class Table:
    """A Parquet directory, optionally partitioned by integer columns. `schema` defaults to the stored schema."""

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = MONTH_COLUMNS
    schema: StructType | None = None
    target_file_mb: float = TARGET_FILE_MB

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table, detecting whether it is partitioned by month."""
        first_entry = next(FileSystem(spark, path).names_in(path), "")
        return cls(
            spark,
            path,
            MONTH_COLUMNS if first_entry.startswith(f"{MONTH_COLUMNS[0]}=") else (),
        )

    def exists(self) -> bool:
        return any(FileSystem(self.spark, self.path).names_in(self.path))

    def read(self) -> DataFrame:
        prepare_session(self.spark)
        return self.spark.read.schema(self.schema or self._stored_schema()).parquet(
            self.path
        )

    def read_months(
        self, start_month: tuple[int, int], end_month: tuple[int, int]
    ) -> DataFrame:
        """Read an inclusive range of (year, month) partitions, pruning all others."""
        bounds = [year * 12 + month for year, month in (start_month, end_month)]
        return self.read().where((F.col("year") * 12 + F.col("month")).between(*bounds))

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        return self.read().where(self.is_in(partitions))

    def is_in(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate that matches the given partitions and supports partition pruning."""
        values = [
            F.coalesce(F.col(column).cast("string"), F.lit(_NULL_PARTITION_VALUE))
            for column in self.partition_by
        ]
        return F.concat_ws("/", *values).isin(
            [
                "/".join(map(_format_partition_value, partition))
                for partition in partitions
            ]
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values in `df`. The result is bounded by the number of calendar months."""
        return {
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        }

    def file_sizes(self) -> DataFrame:
        """List the `path`, `length` and partition values of each data file without opening it."""
        files = self.spark.read.format("binaryFile").load(self.path)
        return files.select(
            F.col("_metadata.file_path").alias("path"), "length", *self.partition_by
        )

    def replace(self, df: DataFrame, rebalance: bool = True) -> int:
        """Overwrite the whole table and return the number of rows written.

        Pass `rebalance=False` if each partition of `df` already holds a single month.
        """
        return self._write(df, "overwrite", rebalance)

    def append(self, df: DataFrame) -> int:
        """Append `df`, which must match the table schema, and return the number of rows written."""
        return self._write(df, "append")

    def layout_of(self, df: DataFrame) -> StructType:
        """Return the schema `df` has when written and read back, with partition columns last."""
        types = {
            field.name: field.dataType
            for field in df.schema
            if field.name not in self.partition_by
        }
        return build_schema(**types | dict.fromkeys(self.partition_by, INT))

    def _stored_schema(self) -> StructType:
        """Load the schema file, or infer the schema from a data file if the table was written externally."""
        if schema_json := FileSystem(self.spark, self.path).read_note(
            f"{self.path}/{SCHEMA_FILE}"
        ):
            schema = StructType.fromJson(json.loads(schema_json))
        else:
            schema = self.layout_of(self.spark.read.parquet(self.path))
        return build_schema(
            **{
                f.name: TIME if f.dataType == TimestampNTZType() else f.dataType
                for f in schema
            }
        )

    def _write(self, df: DataFrame, mode: str, rebalance: bool = True) -> int:
        """Write files near the target size. Rebalancing coalesces each small month and splits large ones."""
        task_bytes = int(self.target_file_mb * MEGABYTE * _SHUFFLED_PER_STORED_BYTE)
        columns = self.partition_by
        rebalanced = (
            df.hint("rebalance", _MONTH_SHUFFLE_PARTITIONS, *columns)
            if columns
            else df.hint("rebalance")
        )
        settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes)}
        if columns:
            settings |= _MONTH_TASK_SETTINGS | {
                MAX_PARTITION_BYTES: str(sortable_split_bytes(df.sparkSession))
            }
        with overriding(df.sparkSession, settings):
            rows_written = self.write_as_laid_out(rebalanced if rebalance else df, mode)
        if not rows_written and not self.exists():
            # Write an empty file so that other readers can still infer the schema.
            null_partition = "/".join(
                [
                    self.path,
                    *(f"{column}={_NULL_PARTITION_VALUE}" for column in columns),
                ]
            )
            with overriding(df.sparkSession, WRITE_SETTINGS):
                df.drop(*columns).limit(0).write.parquet(null_partition)
        return rows_written

    def write_as_laid_out(self, df: DataFrame, mode: str) -> int:
        """Write one file per task and partition. Rows are counted in the write stage, so retries count only once."""
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write.option(
            "partitionOverwriteMode", "static"
        )
        with overriding(df.sparkSession, WRITE_SETTINGS):
            writer.parquet(self.path, mode, list(self.partition_by))
        FileSystem(self.spark, self.path).write_note(
            f"{self.path}/{SCHEMA_FILE}", self.layout_of(df).json()
        )
        return observation.get["rows"]


def write_balanced_files(
    df: DataFrame, path: str, file_count: int, mode: str = "overwrite"
) -> int:
    """Write an unpartitioned table as `file_count` evenly sized files (at least one) and return the row count."""
    return Table(df.sparkSession, path, partition_by=()).write_as_laid_out(
        df.repartition(max(1, file_count)), mode
    )


def overwrite_and_read(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = Table(df.sparkSession, path, partition_by, df.schema)
    table.replace(df)
    return table.read().select(*df.columns)


def _format_partition_value(value: int | None) -> str:
    return _NULL_PARTITION_VALUE if value is None else str(value)
