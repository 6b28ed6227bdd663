"""Copy-on-write merges that rewrite only the affected files of a table.

New rows are appended. A file is rewritten, once, only if one of its rows is deleted or replaced. Changes are
committed through a journal, so an interrupted merge can be safely retried.
"""

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.dedup import keep_first
from milepost.operators.joins import null_safe_join
from milepost.session import MAX_PARTITION_BYTES, overriding, sortable_split_bytes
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
from milepost.workspace import Snapshot

log = logging.getLogger(__name__)


class Merge:
    """A single merge into a target table, which need not exist yet.

    Inputs and outputs use canonical column names; the table keeps its existing names on disk. `stored` holds the
    existing rows with `FILE`, or None if the table does not exist.
    """

    def __init__(self, table: Table):
        recover_pending_commits(table)
        existing = table.read() if table.exists() else None
        self._table = table
        self._header_names = existing is not None and has_header_names(existing)
        self.stored = (
            None if existing is None else with_record_names(with_file_path(existing))
        )

    def apply(
        self,
        inserts: DataFrame,
        deletes: DataFrame | None,
        keys: Sequence[str],
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Apply inserts and deletes. `deletes` are rows of `stored` with at least the keys and `FILE`."""
        changes = inserts.withColumn(FILE, F.lit(None).cast("string"))
        if deletes is not None:
            changes = changes.unionByName(
                deletes.select(*keys, FILE), allowMissingColumns=True
            )
        self.apply_changes(changes, keys, notes)

    def apply_changes(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Delete rows with a non-null `FILE` and insert the rest. New columns are added to the schema."""
        with Snapshot(changes, files=F.collect_set(FILE)) as snapshot:
            if snapshot.is_empty and self.stored is not None:
                return
            inserts = snapshot.rows.where(F.isnull(FILE))
            files = snapshot.measures["files"]
            self.exchange(
                inserts,
                snapshot.rows.where(F.isnotnull(FILE)).select(*keys, FILE),
                files,
                notes,
            )

    def exchange(
        self,
        inserts: DataFrame,
        deletes: DataFrame,
        files: Collection[str],
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Append `inserts` and rewrite `files`, dropping rows that match `deletes` on all of its columns."""
        if self.stored is not None:
            retained = null_safe_join(
                filter_by_files(self.stored, files),
                deletes,
                deletes.columns,
                "left_anti",
            )
            inserts = retained.unionByName(inserts, allowMissingColumns=True)
        with changing(self._table) as journal:
            rows_written = journal.add(
                with_storage_names(inserts.drop(FILE), self._header_names)
            )
            journal.retire(files)
            for name, text in (notes or {}).items():
                journal.note(name, text)
        log.info(
            "Merged into %s: replaced %d files, wrote %d rows",
            self._table.path,
            len(files),
            rows_written,
        )


def upsert(
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[Column] = (),
) -> None:
    """Insert or replace whole rows by key, including updates that move a row to another partition.

    An update replaces the existing row only if it sorts strictly before it by `precedence`, so stale and duplicate
    updates are no-ops. Without `precedence`, updates are always applied. For files with no matching keys,
    at most the key columns are read.
    """
    merge = Merge(table)
    pruning_aggs = {
        "partitions": F.collect_set(F.array(*table.partition_by)),
        "low": F.min(keys[0]),
        "high": F.max(keys[0]),
    }
    # Cap the split size: each task sorts all the updates it scans to deduplicate by key before the shuffle.
    split_size_override = overriding(
        updates.sparkSession,
        {MAX_PARTITION_BYTES: str(sortable_split_bytes(updates.sparkSession))},
    )
    with split_size_override, Snapshot(
        keep_first(updates, keys, precedence), **pruning_aggs
    ) as incoming:
        update_keys = incoming.rows.select(*keys)
        if merge.stored is None:
            merge.exchange(incoming.rows, update_keys, files=())
        elif not incoming.is_empty:
            candidates = merge.stored.where(
                _build_pruning_filter(table, keys, incoming.measures)
            )
            files = collect_file_paths(
                null_safe_join(candidates, update_keys, keys, "left_semi")
            )
            if precedence and files:
                matched = null_safe_join(
                    filter_by_files(merge.stored, files), update_keys, keys, "left_semi"
                )
                merge.apply_changes(
                    _resolve_conflicts(incoming.rows, matched, keys, precedence), keys
                )
            else:
                merge.exchange(incoming.rows, update_keys, files)


def _build_pruning_filter(
    table: Table, keys: Sequence[str], update_stats: Mapping
) -> Column:
    """Build a filter that prunes row groups by the updates' key range, and partitions if their columns are keys."""
    condition, first_key = F.lit(True), F.col(keys[0])
    if isinstance(update_stats["low"], str):
        condition &= (
            first_key.between(update_stats["low"], update_stats["high"])
            | first_key.isNull()
        )
    if table.partition_by and set(table.partition_by) <= set(keys):
        condition &= table.is_in(update_stats["partitions"])
    return condition


def _resolve_conflicts(
    updates: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[Column],
) -> DataFrame:
    """Return updates that strictly precede all existing rows with the same key, plus the rows they replace."""
    window = Window.partitionBy(*keys).orderBy(*precedence, F.asc_nulls_last(FILE))
    combined = updates.unionByName(existing, allowMissingColumns=True)
    return (
        combined.withColumn("_winner", F.first(FILE).over(window))
        .where(F.isnull("_winner"))
        .drop("_winner")
    )
