"""Small-file compaction for Parquet tables."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from milepost.files import FileSystem
from milepost.sources.journal import (
    FILE,
    changing,
    collect_file_paths,
    recover_pending_commits,
    filter_by_files,
    with_file_path,
)
from milepost.sources.tables import (
    MEGABYTE,
    TARGET_FILE_MB,
    Table,
    write_balanced_files,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionReport:
    files_before: int
    files_after: int


def compact(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    target_file_mb: float = TARGET_FILE_MB,
) -> CompactionReport:
    """Copy a table to a new directory as files near the target size. Rows, partitions and the source are unchanged."""
    source = Table.open(spark, source_dir)
    target = replace(source, path=target_dir, target_file_mb=target_file_mb)
    if target.exists():
        raise FileExistsError(
            f"Compaction writes to a new folder, but {target_dir} holds data"
        )
    files_before, total_bytes = (
        source.file_sizes().agg(F.count("*"), F.sum("length")).first()
    )
    if source.partition_by:
        target.replace(source.read())
    else:
        write_balanced_files(
            source.read(),
            target_dir,
            int(total_bytes / (target_file_mb * MEGABYTE)),
            mode="append",
        )
    return _report_compaction(files_before, target)


def compact_small_files(
    spark: SparkSession, table_dir: str, target_file_mb: float = TARGET_FILE_MB
) -> CompactionReport:
    """Compact small files from merges and backfills in place, skipping files of at least half the target size."""
    table = replace(Table.open(spark, table_dir), target_file_mb=target_file_mb)
    if FileSystem(spark, table_dir).exists(f"{table_dir}/_spark_metadata"):
        raise FileExistsError(
            f"A stream keeps a log of the files in {table_dir}; compact it to a new folder instead"
        )
    recover_pending_commits(table)
    file_sizes = table.file_sizes()
    small_files = file_sizes.where(
        F.col("length") < target_file_mb * MEGABYTE / 2
    ).withColumnRenamed("path", FILE)
    files_per_partition = F.count("*").over(Window.partitionBy(*table.partition_by))
    files = collect_file_paths(
        small_files.withColumn("peers", files_per_partition).where("peers > 1")
    )
    files_before = file_sizes.count()
    if files:
        with changing(table) as journal:
            journal.add(filter_by_files(with_file_path(table.read()), files).drop(FILE))
            journal.retire(files)
    return _report_compaction(files_before, table)


def _report_compaction(files_before: int, table: Table) -> CompactionReport:
    report = CompactionReport(files_before, table.file_sizes().count())
    log.info("Compacted %d files into %d", report.files_before, report.files_after)
    return report
