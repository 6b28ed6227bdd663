"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read.

This module only handles paths, sizes and small metadata files. Table data is always read and written by Spark tasks.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

# Spark's readers skip files and directories with these prefixes.
HIDDEN_PREFIXES = ("_", ".")
# Remote file system calls are I/O-bound, so large batches of them run concurrently.
_MAX_CONCURRENT_CALLS = 32
_CALLS_PER_THREAD = 16


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        return self._hadoop.getUri().toString()

    @property
    def is_local(self) -> bool:
        return self.uri.startswith("file:")

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names_in(self, directory: str) -> Iterator[str]:
        """Yield the names of non-hidden entries in arbitrary order, or nothing if the directory does not exist."""
        if not self.exists(directory):
            return
        entries = self._hadoop.listStatusIterator(self._path(directory))
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(HIDDEN_PREFIXES):
                yield name

    def names_below(self, directory: str, depth: int) -> Iterator[str]:
        """Yield the relative paths of entries nested `depth` subdirectories deep."""
        for name in self.names_in(directory):
            if depth:
                yield from (
                    f"{name}/{subpath}"
                    for subpath in self.names_below(f"{directory}/{name}", depth - 1)
                )
            else:
                yield name

    def has_match(self, pattern: str) -> bool:
        return bool(self._hadoop.globStatus(self._path(pattern)))

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
        return (
            self._hadoop.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def read_note(self, path: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        if not self.exists(path):
            return None
        with closing(self._hadoop.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def write_note(self, path: str, text: str) -> None:
        with closing(self._hadoop.create(self._path(path), True)) as stream:
            stream.write(text.encode())

    def publish_note(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        self.write_note(temp_path, text)
        self.move({temp_path: path})

    def move(
        self, target_by_source: Mapping[str, str], repeatable: bool = False
    ) -> None:
        """Move each source to its target. `repeatable` makes this idempotent: missing sources count as moved."""

        def move_path(source: str, target: str) -> None:
            if repeatable and not self.exists(source):
                return
            if not self._hadoop.rename(self._path(source), self._path(target)):
                raise OSError(f"Could not move {source} to {target}")

        for parent_dir in set(map(posixpath.dirname, target_by_source.values())):
            self.make_folder(parent_dir)
        _run_concurrently(move_path, target_by_source)

    def can_concatenate(self, directory: str) -> bool:
        return self._without_checksums().hasPathCapability(
            self._path(directory), "fs.capability.paths.concat"
        )

    def concatenate(self, sources_by_target: Mapping[str, Sequence[str]]) -> None:
        """Create each target by native concat of source files in the same directory. The sources may be deleted."""
        raw_fs = self._without_checksums()

        def concat_files(target: str, sources: Sequence[str]) -> None:
            paths = self._gateway.new_array(self._path, len(sources))
            for index, source in enumerate(sources):
                paths[index] = self._path(source)
            raw_fs.createNewFile(self._path(target))
            raw_fs.concat(self._path(target), paths)

        _run_concurrently(concat_files, sources_by_target)

    def _without_checksums(self):
        return self._hadoop.getRawFileSystem() if self.is_local else self._hadoop


class ManagedFolder(FileSystem):
    """A uniquely named directory under `parent_dir`. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        super().__init__(spark, parent_dir)
        self._own_path = f"{parent_dir}/{label}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._own_path

    def remove(self) -> None:
        self._hadoop.delete(self._path(self._own_path), True)

    def remove_at_exit(self) -> None:
        self._hadoop.deleteOnExit(self._path(self._own_path))


def _run_concurrently(func: Callable, arguments: Mapping) -> None:
    with ThreadPoolExecutor(
        min(_MAX_CONCURRENT_CALLS, 1 + len(arguments) // _CALLS_PER_THREAD)
    ) as pool:
        list(pool.map(func, arguments.keys(), arguments.values()))
