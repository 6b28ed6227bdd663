"""Training data preparation and train/test splitting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Input columns of the severity model, in feature vector order.
FEATURES = (
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "is_rush_hour",
    "temperature_f",
    "humidity_pct",
    "visibility_mi",
    "wind_speed_mph",
    "infrastructure_count",
    "distance_mi",
    "extreme_temp",
    "poor_visibility",
    "heavy_wind",
)
SEED = 42
TEST_FRACTION = 0.2


def is_complete(features: Sequence[str] = FEATURES) -> Column:
    """Return a predicate that is true when no feature is null, NaN or infinite."""
    return F.expr(
        " AND ".join(
            f"coalesce(abs(`{feature}`) < double('inf'), false)" for feature in features
        )
    )


def complete_rows(gold_df: DataFrame) -> DataFrame:
    return gold_df.where(is_complete())


def build_training_vectors(gold_df: DataFrame) -> DataFrame:
    """Return the id, label and feature vector of every complete row."""
    return complete_rows(gold_df).select(
        "id", "severity", F.array(*FEATURES).cast("array<double>").alias("features")
    )


def deterministic_uniform(seed: int | str) -> Column:
    """Hash the id and seed to a uniform value in [0, 1), independent of partitioning and row order."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), "id"))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / float(16**8)


def with_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `split_name` ("train" or "test"). Each id's assignment is stable as the table grows."""
    return df.withColumn(
        "split_name",
        F.when(deterministic_uniform(seed) < test_fraction, "test").otherwise("train"),
    )


def train_test_split(gold_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the complete rows into training and test sets using `with_split`."""
    split_df = with_split(complete_rows(gold_df))
    return split_df.where("split_name = 'train'"), split_df.where("split_name = 'test'")
