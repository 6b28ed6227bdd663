"""Standalone queries that run each reader and writer on the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators.features import add_month
from milepost.schema import MONTH_COLUMNS
from milepost.sources import inputs
from milepost.sources.landing import write_landing_files
from milepost.sources.raw_csv import read_by_position
from milepost.sources.tables import Table, overwrite_and_read, write_balanced_files
from milepost.workspace import new_folder


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV files as typed records without writing them to a table."""
    return read_by_position(
        spark,
        write_landing_files(
            inputs.landing_lines(spark, data_dir), new_folder(spark, "raw")
        ),
    )


def partitioned_parquet_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports partitioned by month and return the row count of each partition."""
    layer = overwrite_and_read(
        add_month(inputs.reports(spark, data_dir)),
        new_folder(spark, "layer"),
        MONTH_COLUMNS,
    )
    return layer.groupBy(*MONTH_COLUMNS).count().withColumnRenamed("count", "row_count")


def parquet_layer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports partitioned by month and read them back by path alone, including the partition columns."""
    layer_dir = new_folder(spark, "layer")
    Table(spark, layer_dir).replace(add_month(inputs.reports(spark, data_dir)))
    return Table.open(spark, layer_dir).read()


def sized_parquet_write(
    spark: SparkSession, data_dir: str, rows_per_file: int = 500_000
) -> DataFrame:
    """Write the reports to an unpartitioned table of evenly sized files and read them back."""
    reports = inputs.reports(spark, data_dir)
    table_dir = new_folder(spark, "table")
    write_balanced_files(reports, table_dir, reports.count() // rows_per_file)
    return Table.open(spark, table_dir).read()
