"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from milepost.files import ManagedFolder
from milepost.session import overriding

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Environment variable with the fallback directory for a local-mode session started without that setting.
LOCAL_CHECKPOINT_VARIABLE = "MILEPOST_LOCAL_CHECKPOINT_DIR"
_CURRENT_WORKSPACE = "milepost.workspace"
# A snapshot's shuffle files are unused once it is written. Without this they remain until the next garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured explicitly; there is no default."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and is_single_machine(spark):
        root = os.environ.get(LOCAL_CHECKPOINT_VARIABLE)
    if not root:
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return root.rstrip("/")


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created within the block on exit.

    DataFrames are lazy and may read those results, so write or collect any output inside the block. The workspace
    is session-wide: streaming queries and other threads that use it must finish before the block exits.
    """
    folder = _create_owned_folder(spark, "run")
    try:
        with overriding(spark, {_CURRENT_WORKSPACE: folder.path}):
            yield
    finally:
        folder.remove()


def _create_owned_folder(spark: SparkSession, label: str) -> ManagedFolder:
    return ManagedFolder(
        spark,
        spark.conf.get(_CURRENT_WORKSPACE, None)
        or f"{get_checkpoint_root(spark)}/milepost",
        label,
    )


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return _create_owned_folder(spark, label).path


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[ManagedFolder]:
    """Yield a temporary folder under the shared checkpoint directory and delete it on exit."""
    folder = _create_owned_folder(spark, label)
    try:
        yield folder
    finally:
        folder.remove()


class Snapshot:
    """A DataFrame materialised to the shared checkpoint directory and read back to truncate its lineage.

    `rows` is the stored DataFrame. `measures` holds the row count under "rows" and any aggregates passed as keyword
    arguments, all observed during the write. As a context manager, the snapshot deletes its files on exit.
    """

    def __init__(self, df: DataFrame, **measures: Column):
        spark = df.sparkSession
        self._folder = _create_owned_folder(spark, "snapshot")
        observation = Observation()
        aggregates = [
            value.alias(name)
            for name, value in {"rows": F.count("*"), **measures}.items()
        ]
        with overriding(spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.observe(observation, *aggregates).write.parquet(self._folder.path)
        self.measures = observation.get
        self.rows = spark.read.schema(df.schema).parquet(self._folder.path)

    @property
    def is_empty(self) -> bool:
        return self.measures["rows"] == 0

    def keep(self) -> DataFrame:
        """Return the DataFrame, retaining its files for lazy reads until the workspace or application exits."""
        self._folder.remove_at_exit()
        return self.rows

    def discard(self) -> None:
        self._folder.remove()

    def __enter__(self) -> "Snapshot":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()


def materialise(df: DataFrame) -> DataFrame:
    """Compute `df` once, for a result that is read several times or whose partitioning must not change."""
    return Snapshot(df).keep()
