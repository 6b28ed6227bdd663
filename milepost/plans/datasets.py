"""Layers, models and raw files built on demand for queries that start from a data directory's input tables."""

from pyspark.sql import DataFrame, SparkSession

from milepost.ml.dataset import train_test_split
from milepost.ml.severity import ForestConfig, save_model
from milepost.plans.gold import SOURCE_COLUMNS, gold_rows
from milepost.plans.silver import deduplicate_narrow, select_silver_columns, silver_rows
from milepost.sources import inputs
from milepost.sources.landing import write_landing_files
from milepost.sources.layers import read_layer
from milepost.workspace import new_folder


def silver(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Derive Silver rows from the historical reports. Pass only the required `columns` to reduce the cost."""
    reports = inputs.reports(spark, data_dir)
    return select_silver_columns(reports, *columns) if columns else silver_rows(reports)


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive Gold rows from the historical reports."""
    return gold_rows(
        deduplicate_narrow(inputs.reports(spark, data_dir), SOURCE_COLUMNS)
    )


def create_gold_folder(spark: SparkSession, data_dir: str) -> str:
    """Write Gold rows for the historical reports to a new directory and return its path."""
    gold_dir = new_folder(spark, "gold")
    gold(spark, data_dir).write.parquet(gold_dir)
    return gold_dir


def create_model_folder(spark: SparkSession, gold_dir: str) -> str:
    """Return a new directory with a severity model trained on Gold. No model is saved if the training set is empty."""
    model_dir = new_folder(spark, "models")
    train_df, _ = train_test_split(read_layer(spark, gold_dir))
    save_model(ForestConfig().fit(train_df), model_dir)
    return model_dir


def create_raw_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the landing lines to files in a new raw directory and return its path."""
    return write_landing_files(
        inputs.landing_lines(spark, data_dir), new_folder(spark, "raw")
    )
