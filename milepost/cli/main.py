"""Road-accident data on Spark: build the layers, train and apply models, report, and follow the live feed."""

import logging
import os
import tempfile
from argparse import ArgumentParser
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from milepost.cli import catalogue, commands
from milepost.cli.context import FOLDER_NAMES, Context
from milepost.plans.daily import MAX_RETRIES, RETRY_DELAY
from milepost.plans.releases import MAX_MISSING_ID_RATIO
from milepost.session import sized_shuffle_partitions
from milepost.sources.raw_csv import TIME_FORMAT
from milepost.sources.tables import TARGET_FILE_MB
from milepost.streaming.runner import Runner
from milepost.workspace import LOCAL_CHECKPOINT_VARIABLE, temporary_workspace

OptionAdder = Callable[[ArgumentParser], None]


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. The cluster and its settings come from `spark-submit` or Spark's defaults file."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("milepost").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"milepost {options.command}").getOrCreate()
    # Only a session on a single machine looks at this; a cluster has to name a shared folder.
    os.environ.setdefault(LOCAL_CHECKPOINT_VARIABLE, tempfile.gettempdir())
    job = Context(spark, options)
    try:
        with temporary_workspace(spark), sized_shuffle_partitions(
            spark, *job.paths(*options.reads)
        ):
            options.run(job)
    except (FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"milepost: error: {error}") from error


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="milepost",
        description=__doc__,
        epilog="Options can be kept in a file, one to a line, and passed as @FILE.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        run: Callable[[Context], None],
        *option_groups: OptionAdder,
        reads: Sequence[str] = (),
    ) -> Callable:
        """Register a command, and return the function that adds its own options. `reads` names its large inputs."""
        command = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run, reads=reads)
        for add_options in option_groups:
            add_options(command)
        return command.add_argument

    option = add(commands.bronze, _folders, _names, _file_size)
    option(
        "--by-header",
        action="store_true",
        help="bind cells by each file's header instead of by position",
    )
    option(
        "--check-headers",
        action="store_true",
        help="when binding by position, fail on a header that differs",
    )
    option(
        "--time-format",
        default=TIME_FORMAT,
        help="how times are written, by position (default: %(default)s)",
    )

    option = add(
        commands.silver,
        _folders,
        _names,
        _fill_value,
        reads=["bronze", "streamed_bronze"],
    )
    option("--with-stream", action="store_true", help="read streamed Bronze as well")

    option = add(commands.gold, _folders, _names)
    option(
        "--by-month",
        action="store_true",
        help="partition Gold, so that recent reports lie in few files",
    )

    option = add(commands.publish, _folders, _names, reads=["bronze"])
    option(
        "--max-loss",
        type=float,
        default=MAX_MISSING_ID_RATIO,
        help="share of ids that may go missing (default: %(default)s)",
    )

    option = add(commands.archive, _folders)
    option(
        "cut_off",
        type=datetime.fromisoformat,
        help="the earliest start time that stays, such as 2022-09-11",
    )

    option = add(commands.daily, _folders, _output, reads=["raw"])
    option(
        "--date",
        type=date.fromisoformat,
        default=date.today(),
        help="the day of the run (default: today)",
    )
    option(
        "--retries",
        type=int,
        default=MAX_RETRIES,
        help="further attempts at a failed stage (default: %(default)s)",
    )
    option(
        "--pause-seconds",
        type=int,
        default=RETRY_DELAY.seconds,
        help="wait before each (default: %(default)s)",
    )
    option(
        "--count-ids",
        action="store_true",
        help="read each layer again afterwards to count its distinct ids",
    )

    for option in (
        add(commands.backfill, _folders, reads=["bronze", "feed"]),
        add(commands.merge, _folders, _fill_value, reads=["silver", "feed"]),
    ):
        option("feed", help="Parquet table of feed messages")

    add(commands.catch_up, _folders, reads=["silver"])

    option = add(commands.compact, _file_size)
    option("source", help="folder of the table")
    option(
        "target",
        nargs="?",
        help="new folder (default: combine the small files in place)",
    )

    add(commands.train, _folders, _published)
    add(commands.promote, _folders, _published)
    add(commands.restore_model, _folders)
    add(commands.tune, _folders, _published, _output)
    add(commands.train_clearance, _folders, _published, _output)

    option = add(commands.predict, _folders, _published, _output, reads=["reports"])
    option(
        "--reports",
        metavar="PATH",
        help="Parquet table of raw reports to score instead of Gold",
    )

    option = add(
        commands.report,
        _make_name_argument(catalogue.REPORTS),
        _folders,
        _published,
        _output,
        reads=["silver", "feed"],
    )
    for table in ("feed", "stations", "state-profiles"):
        option(
            f"--{table}",
            metavar="PATH",
            help="Parquet table, for the reports that need it",
        )
    option(
        "--cut-off",
        type=date.fromisoformat,
        metavar="DATE",
        help="first day that a backtest does not train on",
    )

    option = add(
        commands.query,
        _make_name_argument(catalogue.queries()),
        _output,
        reads=["data_dir"],
    )
    option("data_dir", help="folder of the input tables")

    option = add(
        commands.stream_bronze, _folders, _make_streaming_options(files_per_batch=1)
    )
    option(
        "--unique-by",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="drop repeats of this key, and late rows",
    )

    option = add(
        commands.stream,
        _make_name_argument(catalogue.FEED_STREAMS),
        _folders,
        _make_streaming_options(files_per_batch=0),
    )
    option("feed", help="folder in which Parquet files of messages land")
    option("table", help="folder of the table to keep current")
    option(
        "--state-profiles", metavar="PATH", help="Parquet table of the states' regions"
    )
    return parser


def _folders(command: ArgumentParser) -> None:
    group = command.add_argument_group(
        "folders", "Each defaults to the subfolder of the root that has its name."
    )
    group.add_argument(
        "--root", metavar="DIR", default="data", help="default: %(default)s"
    )
    for name in FOLDER_NAMES:
        group.add_argument(f"--{name.replace('_', '-')}", metavar="DIR")


def _output(command: ArgumentParser) -> None:
    command.add_argument(
        "--output",
        metavar="DIR",
        help="new folder for the result (default: show its first rows)",
    )
    _names(command)


def _names(command: ArgumentParser) -> None:
    command.add_argument(
        "--header-names",
        action="store_true",
        help="store columns under the CSV header's names",
    )


def _fill_value(command: ArgumentParser) -> None:
    command.add_argument(
        "--fill-value",
        type=float,
        default=0.0,
        help="for missing readings (default: %(default)s)",
    )


def _published(command: ArgumentParser) -> None:
    command.add_argument(
        "--published",
        action="store_true",
        help="read Silver and Gold from the published release",
    )


def _file_size(command: ArgumentParser) -> None:
    command.add_argument(
        "--file-mb",
        type=float,
        default=TARGET_FILE_MB,
        help="size to aim at (default: %(default)s)",
    )


def _make_name_argument(names: Iterable[str]) -> OptionAdder:
    return lambda command: command.add_argument(
        "name", choices=sorted(names), metavar="NAME", help="%(choices)s"
    )


def _make_streaming_options(files_per_batch: int) -> OptionAdder:
    def add_options(command: ArgumentParser) -> None:
        option = command.add_argument
        option(
            "--files-per-batch",
            type=int,
            default=files_per_batch,
            help="0 for no limit (default: %(default)s)",
        )
        option(
            "--interval",
            default=Runner.interval,
            help="time between batches (default: %(default)s)",
        )
        option(
            "--until-done",
            action="store_true",
            help="stop when the waiting files are done",
        )

    return add_options
