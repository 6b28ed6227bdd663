"""Daily pipeline: load raw files through Bronze, Silver and Gold, and retrain the severity model on Mondays."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.ml.severity import train_severity_model
from milepost.operators.literals import literal_rows
from milepost.plans.bronze import build_bronze
from milepost.plans.counts import RowCounts
from milepost.plans.folders import Folders
from milepost.plans.gold import build_gold
from milepost.plans.silver import build_silver
from milepost.sources.layers import read_layer

log = logging.getLogger(__name__)

MAX_RETRIES = 2
RETRY_DELAY = timedelta(minutes=5)
_MONDAY = 0


@dataclass(frozen=True)
class Stage:
    """A job that fully overwrites its output, so a retry leaves no partial data from a failed attempt."""

    name: str
    run: Callable[[], RowCounts]
    is_due: bool = True


@dataclass(frozen=True)
class StageResult:
    name: str
    attempts: int
    counts: RowCounts | None

    @property
    def status(self) -> str:
        return "done" if self.attempts else "skipped"


def run_daily(
    spark: SparkSession,
    run_date: date,
    folders: Folders,
    retries: int = MAX_RETRIES,
    pause: timedelta = RETRY_DELAY,
    header_names: bool = False,
) -> list[StageResult]:
    """Rebuild every layer from the raw directory. Each stage reads the previous stage's stored output."""
    return run_stages(
        build_daily_stages(spark, run_date, folders, header_names), retries, pause
    )


def build_daily_stages(
    spark: SparkSession, run_date: date, folders: Folders, header_names: bool = False
) -> list[Stage]:
    """Build the daily stages. Row counts are passed downstream and only recomputed if the upstream stage did not run."""
    rows_written: dict[str, int] = {}

    def run_silver() -> RowCounts:
        counts = build_silver(
            spark, folders.bronze, folders.silver, header_names=header_names
        )
        rows_written["silver"] = counts.rows_out
        return counts

    def run_gold() -> RowCounts:
        silver_count = rows_written.get("silver")
        counts = build_gold(
            spark,
            folders.silver,
            folders.gold,
            header_names=header_names,
            silver_rows=silver_count,
        )
        rows_written["gold"] = counts.rows_out
        return counts

    def train_model() -> RowCounts:
        evaluation = train_severity_model(spark, folders.gold, folders.models)
        gold_count = (
            rows_written["gold"]
            if "gold" in rows_written
            else read_layer(spark, folders.gold).count()
        )
        return RowCounts(gold_count, evaluation.complete_rows)

    return [
        Stage(
            "bronze",
            lambda: build_bronze(
                spark, folders.raw, folders.bronze, header_names=header_names
            ),
        ),
        Stage("silver", run_silver),
        Stage("gold", run_gold),
        Stage("model", train_model, is_due=run_date.weekday() == _MONDAY),
    ]


def run_stages(
    stages: Sequence[Stage], retries: int = MAX_RETRIES, pause: timedelta = RETRY_DELAY
) -> list[StageResult]:
    """Run the stages in order, retrying only the stage that failed. Abort the run if its retries are exhausted."""
    return [
        (
            _run_stage(stage, retries, pause)
            if stage.is_due
            else StageResult(stage.name, 0, None)
        )
        for stage in stages
    ]


def describe_run(
    spark: SparkSession,
    results: Sequence[StageResult],
    folders: Folders,
    count_ids: bool = True,
) -> DataFrame:
    """Return each stage's status and attempts, with its layer's row count and distinct id count after the run.

    If `count_ids` is false, no layer is re-read: row counts come from the stage results and id counts are null.
    """

    def get_layer_counts(result: StageResult) -> tuple[int | None, int | None]:
        if result.name == "model":
            return None, None
        if not count_ids:
            return result.counts.rows_out, None
        return (
            read_layer(spark, getattr(folders, result.name))
            .agg(F.count("*"), F.count_distinct("id"))
            .first()
        )

    rows = [
        (result.name, result.status, result.attempts, *get_layer_counts(result))
        for result in results
    ]
    return literal_rows(
        spark,
        rows,
        "stage string, status string, attempts int, row_count bigint, id_count bigint",
    )


def _run_stage(stage: Stage, retries: int, pause: timedelta) -> StageResult:
    for attempt in range(1, retries + 1):
        try:
            return StageResult(stage.name, attempt, stage.run())
        except Exception as error:
            log.warning(
                "Attempt %d at stage %s failed; trying again in %s: %s",
                attempt,
                stage.name,
                pause,
                error,
            )
            time.sleep(pause.total_seconds())
    return StageResult(stage.name, retries + 1, stage.run())
