"""Bronze layer: all raw records, typed and partitioned by month but otherwise unmodified."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.dedup import preserve_signed_zeros
from milepost.operators.features import add_month
from milepost.operators.joins import null_safe_join
from milepost.plans.counts import RowCounts
from milepost.schema import BRONZE_SCHEMA, RECORD_COLUMNS
from milepost.sources import raw_csv
from milepost.sources.naming import (
    has_header_names,
    with_storage_names,
    with_record_names,
)
from milepost.sources.tables import TARGET_FILE_MB, Table

log = logging.getLogger(__name__)


def bronze_table(
    spark: SparkSession, bronze_dir: str, target_file_mb: float = TARGET_FILE_MB
) -> Table:
    return Table(spark, bronze_dir, schema=BRONZE_SCHEMA, target_file_mb=target_file_mb)


def write_bronze(
    records: DataFrame,
    bronze_dir: str,
    target_file_mb: float = TARGET_FILE_MB,
    header_names: bool = False,
) -> int:
    """Overwrite Bronze and return the row count. Records without a start time go to the null partition."""
    table = bronze_table(records.sparkSession, bronze_dir, target_file_mb)
    return table.replace(with_storage_names(add_month(records), header_names))


def build_bronze(
    spark: SparkSession,
    raw_dir: str,
    bronze_dir: str,
    by_header: bool = False,
    check_headers: bool = False,
    target_file_mb: float = TARGET_FILE_MB,
    time_format: str = raw_csv.TIME_FORMAT,
    header_names: bool = False,
) -> RowCounts:
    """Overwrite Bronze from the CSV files in `raw_dir`, mapping columns by position or by each file's header.

    `check_headers` and `time_format` apply only when mapping by position. With `header_names`, columns are stored
    under their standard CSV header names.
    """
    if by_header:
        records = raw_csv.read_by_header(spark, raw_dir)
    else:
        records = raw_csv.read_by_position(spark, raw_dir, time_format, check_headers)
    row_count = write_bronze(records, bronze_dir, target_file_mb, header_names)
    log.info("Bronze: loaded %d rows from %s", row_count, raw_dir)
    return RowCounts(row_count, row_count)


def backfill_bronze(records: DataFrame, bronze_dir: str) -> int:
    """Append distinct records that are not already in Bronze, and return the number appended.

    Reads only the affected month partitions and never rewrites existing files. Safe to rerun after an interruption.
    """
    table = Table(records.sparkSession, bronze_dir)
    row_hash = F.xxhash64(*RECORD_COLUMNS).alias("fingerprint")
    incoming_df = records.select(*RECORD_COLUMNS)
    partitions_df = table.read_partitions(table.partitions_of(add_month(incoming_df)))
    existing_df = with_record_names(partitions_df).select(*RECORD_COLUMNS, row_hash)
    # The hash only pre-filters existing rows. Duplicates are identified by comparing the column values.
    candidates_df = null_safe_join(
        existing_df,
        incoming_df.select(row_hash).distinct(),
        ["fingerprint"],
        "left_semi",
    )
    original_doubles, restored_columns = preserve_signed_zeros(incoming_df)
    new_df = (
        candidates_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*RECORD_COLUMNS)
        .agg(
            F.count("fingerprint").alias("stored_copies"),
            F.first(original_doubles).alias("original"),
        )
        .where("stored_copies = 0")
    )
    inserts_df = add_month(new_df.withColumns(restored_columns).select(*RECORD_COLUMNS))
    aligned_df = (
        with_record_names(partitions_df)
        .limit(0)
        .unionByName(inserts_df, allowMissingColumns=True)
    )
    appended_count = table.append(
        with_storage_names(aligned_df, has_header_names(partitions_df))
    )
    log.info("Bronze: added %d late records", appended_count)
    return appended_count
