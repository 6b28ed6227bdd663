"""Data retention: move expired reports from each layer to an archive table."""

import logging
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from milepost.files import FileSystem
from milepost.plans.folders import LAYERS, Folders
from milepost.sources.journal import (
    FILE,
    changing,
    collect_file_paths,
    recover_pending_commits,
    filter_by_files,
    with_file_path,
)
from milepost.sources.naming import (
    has_header_names,
    with_storage_names,
    with_record_names,
)
from milepost.sources.tables import Table

log = logging.getLogger(__name__)


def archive_layers(spark: SparkSession, folders: Folders, cutoff: datetime) -> None:
    """Move reports that started before `cutoff` from each layer to its subdirectory of `folders.archive`.

    The layers stay consistent: Silver keeps the record with the latest start time for each id, so that row expires
    exactly when all of the id's valid Bronze rows have expired.
    """
    for layer in LAYERS:
        archive_rows(
            Table.open(spark, getattr(folders, layer)),
            f"{folders.archive}/{layer}",
            cutoff,
        )


def archive_rows(table: Table, archive_dir: str, cutoff: datetime) -> None:
    """Move rows with a `start_time` before `cutoff`, unchanged, to an archive table with the same layout.

    Files with no expired rows are left untouched. Fully expired files are moved instead of copied if the archive is on
    the same file system. Both tables commit through one journal, so this is safe to rerun after an interruption.
    """
    recover_pending_commits(table)
    archive = replace(table, path=archive_dir)
    stored_df = table.read()
    df = with_record_names(with_file_path(stored_df))
    header_names = has_header_names(stored_df)
    is_expired = F.col("start_time") < cutoff.replace(tzinfo=UTC)
    is_retained = ~is_expired | F.isnull("start_time")

    affected_files = collect_file_paths(df.where(is_expired))
    partially_expired_files = collect_file_paths(
        filter_by_files(df, affected_files).where(is_retained)
    )
    is_same_file_system = (
        FileSystem(table.spark, table.path).uri
        == FileSystem(table.spark, archive_dir).uri
    )
    files_to_copy = partially_expired_files if is_same_file_system else affected_files
    with changing(table) as journal:
        if affected_files or not archive.exists():
            journal.add(
                with_storage_names(
                    filter_by_files(df, files_to_copy).where(is_expired).drop(FILE),
                    header_names,
                ),
                to=archive,
            )
        if partially_expired_files or len(affected_files) == len(
            stored_df.inputFiles()
        ):
            journal.add(
                with_storage_names(
                    filter_by_files(df, partially_expired_files)
                    .where(is_retained)
                    .drop(FILE),
                    header_names,
                )
            )
        journal.retire(files_to_copy)
        if is_same_file_system:
            journal.hand_over(
                set(affected_files) - set(partially_expired_files), to=archive
            )
    log.info(
        "Archived from %s: %d whole files and parts of %d",
        table.path,
        len(affected_files) - len(partially_expired_files),
        len(partially_expired_files),
    )
