"""Retrain the severity model and promote the candidate only if it is at least as accurate as the live model."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from milepost.files import FileSystem, ManagedFolder
from milepost.ml.dataset import train_test_split
from milepost.ml.severity import (
    MODEL_NAME,
    ForestConfig,
    load_model,
    evaluate_models,
    list_archived_models,
)
from milepost.sources.layers import read_layer

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelComparison:
    """Metrics for both models on the same test set. Accuracy is None for a missing model or an empty test set."""

    train_rows: int
    test_rows: int
    majority_share: float | None
    current_accuracy: float | None
    candidate_accuracy: float | None

    @property
    def candidate_wins(self) -> bool:
        """Whether to promote the candidate. It wins ties because it was trained on newer data."""
        return self.candidate_accuracy is not None and self.candidate_accuracy >= (
            self.current_accuracy or 0
        )


def promote_if_better(
    spark: SparkSession,
    gold_dir: str,
    model_dir: str,
    config: ForestConfig = ForestConfig(),
) -> ModelComparison:
    """Fit a candidate on the Gold table and promote it if it matches or beats the live model on the test set.

    The split is stable as Gold grows, so neither model was trained on the test rows.
    """
    train_df, test_df = train_test_split(read_layer(spark, gold_dir))
    train_count = train_df.count()
    models = load_model(spark, model_dir, missing_ok=True), config.fit(
        train_df, train_count
    )
    test_count, majority_share, accuracies = evaluate_models(models, test_df)
    result = ModelComparison(train_count, test_count, majority_share, *accuracies)
    log.info(
        "Severity model: the %s one stays live after %s",
        "new" if result.candidate_wins else "current",
        result,
    )
    if result.candidate_wins:
        staging = ManagedFolder(spark, model_dir, "_candidate")
        models[1].save(staging.path)
        _activate_model(spark, model_dir, staging.path)
    return result


def rollback_model(spark: SparkSession, model_dir: str) -> None:
    """Swap the live model with the most recently archived one. A second call undoes the rollback."""
    archived = list_archived_models(spark, model_dir)
    if not archived:
        raise FileNotFoundError(f"No model in {model_dir} has been replaced")
    _activate_model(spark, model_dir, archived[max(archived)])


def _activate_model(spark: SparkSession, model_dir: str, source_path: str) -> None:
    """Archive the live model and move `source_path` into its place.

    The live directory is missing between the two moves, so `load_model` falls back to the model just archived.
    """
    fs = FileSystem(spark, model_dir)
    live_path = f"{model_dir}/{MODEL_NAME}"
    if fs.exists(live_path):
        fs.move(
            {
                live_path: f"{live_path}_replaced/{max(list_archived_models(spark, model_dir), default=0) + 1}"
            }
        )
    fs.move({source_path: live_path})
