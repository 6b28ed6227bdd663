"""Severity model: a random forest classifier trained on Gold features."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.files import FileSystem
from milepost.ml.dataset import FEATURES, SEED, is_complete, train_test_split
from milepost.ml.fitting import fit_deterministic
from milepost.ml.metrics import accuracy_by, hit, majority_share
from milepost.schema import HEADER_TO_COLUMN, SEVERITIES
from milepost.sources.layers import read_layer
from milepost.sources.naming import with_record_names

log = logging.getLogger(__name__)

MODEL_NAME = "severity_model"
PREDICTION_COLUMNS = (
    "id",
    "severity",
    "prediction",
    "probability",
    "start_time",
    "state",
)
# Declare the classes so that probability[k] maps to severity k, even if the training set lacks the highest severity.
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": max(SEVERITIES) + 1}}


@dataclass(frozen=True)
class ForestConfig:
    """Features and hyperparameters of a severity model."""

    features: Sequence[str] = FEATURES
    trees: int = 50
    max_depth: int = 10
    seed: int = SEED
    # Whether to use the `weight` column as sample weights.
    is_weighted: bool = False

    def fit(
        self, train_df: DataFrame, train_count: int | None = None
    ) -> PipelineModel | None:
        """Fit on complete rows, or return None if there are none. Pass `train_count` if known to skip the count."""
        train_count = train_df.count() if train_count is None else train_count
        if not train_count:
            return None
        return fit_deterministic(
            self.classifier(), self.features, with_label(train_df), train_count
        )

    def classifier(self) -> RandomForestClassifier:
        # Cache node IDs to avoid traversing every tree again at each level.
        classifier = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            seed=self.seed,
            cacheNodeIds=True,
            checkpointInterval=20,
        )
        if self.is_weighted:
            classifier.setWeightCol("weight")
        return classifier


@dataclass(frozen=True)
class Evaluation:
    """Test set metrics. `accuracy` and `majority_share` are None if the training or test set is empty."""

    train_rows: int
    test_rows: int
    accuracy: float | None
    majority_share: float | None

    @property
    def complete_rows(self) -> int:
        return self.train_rows + self.test_rows


def with_label(rows: DataFrame) -> DataFrame:
    """Add severity as the classifier's `label` column."""
    return rows.select(
        "*", F.col("severity").cast("double").alias("label", metadata=_LABEL_METADATA)
    )


def score(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """Add `probability`, indexed by severity, and the most likely severity as `prediction`, in batch or streaming.

    Both columns are null for incomplete rows. If `model` is None (no training data), all severities are equally likely.
    """
    if model is None:
        log.warning(
            "There is no severity model, so every grade is scored as equally likely"
        )
        features = FEATURES
        scored_df = rows
        probability = F.lit([0.0] + [1 / len(SEVERITIES)] * len(SEVERITIES))
    else:
        features = model.stages[0].getInputCols()
        scored_df = model.transform(rows)
        probability = vector_to_array(F.col("probability"))
    scored_df = scored_df.select(
        *rows.columns, F.when(is_complete(features), probability).alias("probability")
    )
    predicted_class = F.array_position("probability", F.array_max("probability")) - 1
    return scored_df.withColumn("prediction", predicted_class.cast("double"))


def evaluate_models(
    models: Sequence[PipelineModel | None], test_df: DataFrame
) -> tuple[int, float | None, list[float | None]]:
    """Compute the test row count, majority class share and accuracy of each non-None model in a single pass."""
    hit_columns = [f"hit_{i}" for i in range(len(models))]
    for name, model in zip(hit_columns, models):
        if model is None:
            test_df = test_df.withColumn(name, F.lit(None).cast("int"))
        else:
            test_df = (
                score(model, test_df)
                .withColumn(name, hit())
                .drop("probability", "prediction")
            )
    test_count, baseline, *accuracies = test_df.agg(
        F.count("*"), majority_share(), *map(F.avg, hit_columns)
    ).first()
    return test_count, baseline, accuracies


def fit_and_evaluate(
    train_df: DataFrame, test_df: DataFrame, config: ForestConfig = ForestConfig()
) -> tuple[PipelineModel | None, Evaluation]:
    train_count = train_df.count()
    model = config.fit(train_df, train_count)
    if model is None:
        return None, Evaluation(0, test_df.count(), None, None)
    return model, Evaluation(
        train_count, **accuracy_by(score(model, test_df)).first().asDict()
    )


def save_model(
    model: PipelineModel | None, model_dir: str, name: str = MODEL_NAME
) -> None:
    """Overwrite the saved model, including its feature order. If `model` is None, keep the existing one."""
    if model is None:
        log.warning("There were no rows to fit %s on, so nothing was saved", name)
    else:
        model.write().overwrite().save(f"{model_dir}/{name}")


def load_model(
    spark: SparkSession,
    model_dir: str,
    name: str = MODEL_NAME,
    missing_ok: bool = False,
) -> PipelineModel | None:
    """Load the saved model. With `missing_ok`, return None instead of raising if no model was ever saved."""
    path = f"{model_dir}/{name}"
    if FileSystem(spark, path).exists(path):
        return _adapt_external_model(PipelineModel.load(path))
    if archived := list_archived_models(spark, model_dir, name):
        log.warning(
            "A promotion stopped before its new model was in place, so the one before it is used"
        )
        return _adapt_external_model(PipelineModel.load(archived[max(archived)]))
    if missing_ok:
        return None
    raise FileNotFoundError(f"There is no model at {path}; train one first")


def list_archived_models(
    spark: SparkSession, model_dir: str, name: str = MODEL_NAME
) -> dict[int, str]:
    """Return the paths of archived models keyed by version. Higher versions were archived more recently."""
    archive_dir = f"{model_dir}/{name}_replaced"
    return {
        int(version): f"{archive_dir}/{version}"
        for version in FileSystem(spark, archive_dir).names_in(archive_dir)
    }


def train_severity_model(
    spark: SparkSession,
    gold_dir: str,
    model_dir: str,
    config: ForestConfig = ForestConfig(),
) -> Evaluation:
    """Fit on 80% of the Gold table's complete rows, evaluate accuracy on the rest, and save the model."""
    model, evaluation = fit_and_evaluate(
        *train_test_split(read_layer(spark, gold_dir)), config
    )
    log.info("Severity model: %s", evaluation)
    save_model(model, model_dir)
    return evaluation


def predict_severity(
    spark: SparkSession,
    model_dir: str,
    gold_dir: str | None = None,
    rows: DataFrame | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Score `rows` with the saved model, defaulting to the Gold table at `gold_dir`."""
    if rows is None:
        if gold_dir is None:
            raise ValueError("Pass the rows to score or the folder of the Gold table")
        rows = read_layer(spark, gold_dir)
    model = load_model(spark, model_dir, missing_ok=missing_ok)
    log.info("Severity model: making %d predictions", rows.count())
    return score(model, with_record_names(rows)).select(*PREDICTION_COLUMNS)


def _adapt_external_model(model: PipelineModel) -> PipelineModel:
    """Adapt an externally trained model, which may use CSV header names as features or fail on incomplete rows."""
    assembler = model.stages[0]
    features = [HEADER_TO_COLUMN.get(name, name) for name in assembler.getInputCols()]
    assembler.setParams(inputCols=features, handleInvalid="keep")
    return model
