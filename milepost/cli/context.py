"""Execution context for a command: the Spark session, CLI options and the tables they refer to."""

import logging
from argparse import Namespace
from dataclasses import dataclass, fields, replace
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from milepost.files import FileSystem
from milepost.functions.file_names import CSV_SUFFIX
from milepost.ml.severity import load_model
from milepost.plans.folders import Folders
from milepost.plans.releases import get_current_release
from milepost.sources import inputs
from milepost.sources.layers import read_layer
from milepost.sources.naming import with_header_names
from milepost.sources.tables import Table
from milepost.streaming.runner import Runner
from milepost.workspace import is_single_machine

log = logging.getLogger(__name__)

FOLDER_NAMES = tuple(field.name for field in fields(Folders))


@dataclass
class Context:
    spark: SparkSession
    options: Namespace

    @cached_property
    def folders(self) -> Folders:
        overrides = {name: getattr(self.options, name) for name in FOLDER_NAMES}
        folders = Folders.under(
            self.options.root,
            **{name: path for name, path in overrides.items() if path},
        )
        if not getattr(self.options, "published", False):
            return folders
        release = get_current_release(self.spark, folders.releases)
        if release is None:
            raise FileNotFoundError(f"Nothing has been published in {folders.releases}")
        return replace(folders, silver=release.silver, gold=release.gold)

    @cached_property
    def bronze(self) -> DataFrame:
        return read_layer(self.spark, self.folders.bronze)

    @cached_property
    def silver(self) -> DataFrame:
        return read_layer(self.spark, self.folders.silver)

    @cached_property
    def gold(self) -> DataFrame:
        return read_layer(self.spark, self.folders.gold)

    @cached_property
    def model(self) -> PipelineModel:
        return load_model(self.spark, self.folders.models)

    @cached_property
    def feed(self) -> DataFrame:
        return inputs.read_input(self.spark, "accident_feed", self.required("feed"))

    @cached_property
    def stations(self) -> DataFrame:
        return inputs.read_input(
            self.spark, "weather_stations", self.required("stations")
        )

    @cached_property
    def state_profiles(self) -> DataFrame:
        return inputs.read_input(
            self.spark, "state_profiles", self.required("state_profiles")
        )

    def paths(self, *option_names: str) -> list[str]:
        """Resolve option names to layer directories or other paths, skipping any that are unset."""
        paths = (
            getattr(self.folders if name in FOLDER_NAMES else self.options, name)
            for name in option_names
        )
        return [path for path in paths if path]

    def required(self, option_name: str) -> str:
        """Return the value of a conditionally required option, or exit with an error if it is unset."""
        value = getattr(self.options, option_name)
        if value is None:
            raise SystemExit(
                f"milepost: error: this needs --{option_name.replace('_', '-')}"
            )
        return value

    def require_deliveries(self) -> None:
        """Raise if the raw directory has no CSV files (e.g. a wrong path), since a rebuild would empty the layers."""
        if not FileSystem(self.spark, self.folders.raw).has_match(
            f"{self.folders.raw}/*{CSV_SUFFIX}"
        ):
            raise FileNotFoundError(f"There are no CSV files in {self.folders.raw}")

    def runner(self, stream_name: str) -> Runner:
        """Create a stream runner. On a cluster, a local checkpoint path needs file:// to mark it as a shared mount."""
        checkpoint_dir = self.folders.checkpoints
        is_local = FileSystem(
            self.spark, checkpoint_dir
        ).is_local and not checkpoint_dir.startswith("file:")
        if is_local and not is_single_machine(self.spark):
            raise SystemExit(
                f"milepost: error: {checkpoint_dir} is on this machine only; name shared storage as --checkpoints"
            )
        return Runner(
            f"{checkpoint_dir}/{stream_name}",
            self.options.until_done,
            self.options.interval,
        )

    def deliver(self, result_df: DataFrame) -> None:
        """Write the result to a new `--output` directory, or show its first rows if the option is unset."""
        if self.options.header_names:
            result_df = with_header_names(result_df)
        if self.options.output is None:
            result_df.show(truncate=40)
            return
        table = Table(self.spark, self.options.output, partition_by=())
        if table.exists():
            raise SystemExit(
                f"milepost: error: {table.path} holds data already; name a new folder"
            )
        log.info("Wrote %d rows to %s", table.append(result_df), table.path)
