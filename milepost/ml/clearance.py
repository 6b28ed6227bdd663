"""Regression model that predicts how long an accident will affect traffic."""

import logging
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.times import to_micros, micros_between, minutes_between
from milepost.ml.dataset import FEATURES, SEED, complete_rows, with_split
from milepost.ml.fitting import fit_deterministic
from milepost.ml.severity import save_model
from milepost.plans.gold import gold_rows
from milepost.workspace import materialise

log = logging.getLogger(__name__)

MODEL_NAME = "clearance_model"
# Longer closures are road works rather than accidents being cleared.
MAX_DURATION = timedelta(hours=24)
_INPUT_COLUMNS = (*FEATURES, "severity")


def train_clearance_model(silver_df: DataFrame, model_dir: str) -> DataFrame:
    """Fit on the training set, save the model, and return predicted and actual minutes for every example."""
    examples_df = materialise(clearance_examples(silver_df))
    model = fit_clearance_model(examples_df.where("split_name = 'train'"))
    save_model(model, model_dir, MODEL_NAME)
    return predict_minutes(model, examples_df).select(
        "id", "minutes", "split_name", "predicted_minutes"
    )


def clearance_examples(silver_df: DataFrame) -> DataFrame:
    """Return complete feature rows for accidents cleared within a day, with `minutes` and `split_name`."""
    cleared_df = silver_df.where(
        micros_between("start_time", "end_time").between(1, to_micros(MAX_DURATION))
    )
    labelled_df = gold_rows(
        cleared_df.withColumn("minutes", minutes_between("start_time", "end_time")),
        ["minutes"],
    )
    return with_split(
        complete_rows(labelled_df).select("id", "minutes", *_INPUT_COLUMNS)
    )


def fit_clearance_model(train_df: DataFrame) -> PipelineModel | None:
    """Fit a random forest on log-transformed minutes, so that the long tail does not inflate predictions."""
    train_count = train_df.count()
    if not train_count:
        return None
    regressor = RandomForestRegressor(
        numTrees=20,
        maxDepth=6,
        minInstancesPerNode=10,
        featureSubsetStrategy="0.7",
        seed=SEED,
    )
    return fit_deterministic(
        regressor,
        _INPUT_COLUMNS,
        train_df.withColumn("label", F.log1p("minutes")),
        train_count,
    )


def predict_minutes(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add `predicted_minutes` to complete feature rows, defaulting to 0 if `model` is None (no training data)."""
    if model is None:
        log.warning("There is no clearance model, so every prediction is 0 minutes")
        return df.withColumn("predicted_minutes", F.lit(0.0))
    return model.transform(df).select(
        *df.columns, F.expm1("prediction").alias("predicted_minutes")
    )
