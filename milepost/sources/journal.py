"""Write-ahead journal for all-or-nothing replacement of a table's files.

New files are staged in a journal directory hidden from readers. A small commit plan then records the file moves.
The table is unchanged until the plan is written; after that, the next job can complete an interrupted commit.

Data files are never deleted. Replaced files move to the table's `_superseded` directory, which may be cleared
at any time and is removed by the next rebuild. Concurrent writers to a table are not supported.
"""

import json
import posixpath
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.files import FileSystem, ManagedFolder
from milepost.sources.tables import SCHEMA_FILE, Table

FILE = "_file"
_JOURNALS = "_journals"
_SUPERSEDED = "_superseded"
_PLAN, _DONE = "_plan.json", "_done.json"


def with_file_path(df: DataFrame) -> DataFrame:
    """Add each row's source file path as `FILE`. `df` must come directly from a table scan."""
    return df.select("*", F.col("_metadata.file_path").alias(FILE))


def collect_file_paths(df: DataFrame) -> list[str]:
    """Collect the distinct source file paths. These are a subset of the files Spark listed to plan the scan."""
    return [file for (file,) in df.select(FILE).distinct().collect()]


def filter_by_files(df: DataFrame, files: Collection[str]) -> DataFrame:
    """Filter to rows from the given files. All other files are pruned from the scan."""
    quoted_paths = ", ".join("'" + file.replace("'", r"\'") + "'" for file in files)
    return df.where(f"{FILE} IN ({quoted_paths})" if files else "false")


class Journal:
    """Pending file additions and removals for a table. Create one with `changing`."""

    def __init__(self, table: Table):
        self._table = table
        self._folder = ManagedFolder(table.spark, f"{table.path}/{_JOURNALS}", "change")
        self._staged = [self._folder]
        self._moves: list[dict[str, str]] = []
        self._notes: dict[str, str] = {}

    def add(self, df: DataFrame, to: Table | None = None) -> int:
        """Stage rows to append to this table, or to another with the same layout, and return the row count."""
        target = to or self._table
        staging = ManagedFolder(target.spark, f"{target.path}/{_JOURNALS}", "_rows")
        self._staged.append(staging)
        row_count = replace(target, path=staging.path).append(df)
        source_dir = staging.qualified(staging.path)
        target_dir = staging.qualified(target.path)
        relative_paths = staging.names_below(staging.path, len(target.partition_by))
        self._moves.append(
            {f"{source_dir}/{path}": f"{target_dir}/{path}" for path in relative_paths}
        )
        self._notes[f"{target_dir}/{SCHEMA_FILE}"] = target.layout_of(df).json()
        return row_count

    def retire(self, files: Iterable[str]) -> None:
        """Mark files for removal from the table. The suffix hides them from recursive searches for Parquet files."""
        superseded_dir = (
            f"{self._table.path}/{_SUPERSEDED}/{posixpath.basename(self._folder.path)}"
        )
        self._move_out(files, superseded_dir, suffix=".superseded")

    def hand_over(self, files: Iterable[str], to: Table) -> None:
        """Mark files to be moved unchanged to a table with the same layout on the same file system."""
        self._move_out(files, to.path)

    def note(self, name: str, text: str) -> None:
        """Write a small hidden metadata file to the table directory as part of the commit."""
        self._notes[f"{self._folder.qualified(self._table.path)}/{name}"] = text

    def _move_out(
        self, files: Iterable[str], destination: str, suffix: str = ""
    ) -> None:
        source_dir = self._folder.qualified(self._table.path)
        target_dir = self._folder.qualified(destination)
        relative_paths = (
            unquote("/".join(file.split("/")[-1 - len(self._table.partition_by) :]))
            for file in files
        )
        self._moves.append(
            {
                f"{source_dir}/{path}": f"{target_dir}/{path}{suffix}"
                for path in relative_paths
            }
        )

    def _commit(self) -> None:
        plan = {"moves": self._moves, "notes": self._notes}
        self._folder.publish_note(f"{self._folder.path}/{_PLAN}", json.dumps(plan))
        _apply_plan(self._table, self._folder.path, plan)

    def _clear(self) -> None:
        for folder in self._staged:
            folder.remove()


@contextmanager
def changing(table: Table) -> Iterator[Journal]:
    """Yield a journal that commits all its changes on exit, or discards them if the block raises."""
    journal = Journal(table)
    try:
        yield journal
    except BaseException:
        journal._clear()
        raise
    journal._commit()
    journal._clear()


def recover_pending_commits(table: Table) -> None:
    """Complete commits interrupted after their plan was written. Call this before reading a table to modify it."""
    fs = FileSystem(table.spark, table.path)
    for journal_dir in _list_pending_journals(table):
        _apply_plan(
            table, journal_dir, json.loads(fs.read_note(f"{journal_dir}/{_PLAN}"))
        )


def has_pending_commit(table: Table) -> bool:
    """Return whether the table has a commit plan that may be only partially applied."""
    return bool(_list_pending_journals(table))


def _list_pending_journals(table: Table) -> list[str]:
    fs = FileSystem(table.spark, table.path)
    journal_root = f"{table.path}/{_JOURNALS}"
    return [
        f"{journal_root}/{name}"
        for name in fs.names_in(journal_root)
        if fs.exists(f"{journal_root}/{name}/{_PLAN}")
    ]


def _apply_plan(table: Table, journal_dir: str, plan: dict) -> None:
    for moves in filter(None, plan["moves"]):
        FileSystem(table.spark, next(iter(moves))).move(moves, repeatable=True)
    for path, text in plan["notes"].items():
        fs = FileSystem(table.spark, path)
        if fs.read_note(path) != text:
            fs.write_note(path, text)
    FileSystem(table.spark, journal_dir).move(
        {f"{journal_dir}/{_PLAN}": f"{journal_dir}/{_DONE}"}
    )
