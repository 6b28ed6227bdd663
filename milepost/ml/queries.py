"""ML jobs that run on the input tables in a data directory. Trained models are never reused across jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from milepost.ml import clearance, dataset, diagnostics, promotion, severity
from milepost.plans import datasets
from milepost.plans.gold import gold_rows, refresh_gold
from milepost.plans.silver import get_latest_versions, silver_rows
from milepost.sources import inputs
from milepost.workspace import materialise, new_folder


def ml_training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled feature vectors used to train the severity model."""
    return dataset.build_training_vectors(datasets.gold(spark, data_dir))


def ml_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the complete Gold rows to a deterministic 80/20 train/test split."""
    return dataset.with_split(
        dataset.complete_rows(datasets.gold(spark, data_dir)).select("id", "severity")
    )


def ml_random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the severity model on the training set and return its predictions for the test set."""
    return _score_test_rows(_materialise_gold(spark, data_dir)).select(
        *severity.PREDICTION_COLUMNS
    )


def ml_batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the severity model, then score every row of the Gold table."""
    gold_dir = datasets.create_gold_folder(spark, data_dir)
    return severity.predict_severity(
        spark, datasets.create_model_folder(spark, gold_dir), gold_dir, missing_ok=True
    )


def predict_new_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score reports from the feed with a saved model trained only on historical data."""
    model_dir = datasets.create_model_folder(
        spark, datasets.create_gold_folder(spark, data_dir)
    )
    new_reports_df = materialise(_build_gold_from_feed(spark, data_dir))
    return severity.predict_severity(
        spark, model_dir, rows=new_reports_df, missing_ok=True
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the model's features and severity."""
    return diagnostics.compute_correlations(datasets.gold(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between historical data and the feed, as a signal to retrain."""
    return diagnostics.compute_feature_drift(
        datasets.gold(spark, data_dir), _build_gold_from_feed(spark, data_dir)
    )


def clearance_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the clearance time model, and return predicted and actual times."""
    return clearance.train_clearance_model(
        datasets.silver(spark, data_dir), new_folder(spark, "models")
    )


def _materialise_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialise(datasets.gold(spark, data_dir))


def _build_gold_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_rows(silver_rows(inputs.feed(spark, data_dir)))


def _score_test_rows(gold_df: DataFrame) -> DataFrame:
    train_df, test_df = dataset.train_test_split(gold_df)
    return severity.score(severity.ForestConfig().fit(train_df), test_df)
