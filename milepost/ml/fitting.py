"""Deterministic model fitting: the same rows always produce the same model."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from milepost.session import estimate_task_count


def fit_deterministic(
    estimator: Estimator,
    features: Sequence[str],
    df: DataFrame,
    row_count: int,
    keys: Sequence[str] = ("id",),
) -> PipelineModel:
    """Fit on the feature columns, plus `label` and `weight` if present. `keys` must uniquely identify each row."""
    with laid_out(features, df, row_count, keys) as train_df:
        return fit_prepartitioned(estimator, features, train_df)


@contextmanager
def laid_out(
    features: Sequence[str],
    df: DataFrame,
    row_count: int,
    keys: Sequence[str] = ("id",),
) -> Iterator[DataFrame]:
    """Yield the rows deterministically partitioned and sorted, for repeated fits on any subset of the features.

    MLlib samples by row position. Partitioning and sorting by key alone produces the same model on any cluster,
    even when a lost partition is recomputed. The result is cached because MLlib plans its input three times
    and would otherwise repeat the shuffle each time.
    """
    columns = [
        *features,
        *(column for column in ("label", "weight") if column in df.columns),
    ]
    train_df = (
        df.repartition(estimate_task_count(row_count), *keys)
        .sortWithinPartitions(*keys)
        .select(*columns)
        .persist()
    )
    try:
        yield train_df
    finally:
        train_df.unpersist()


def fit_prepartitioned(
    estimator: Estimator, features: Sequence[str], train_df: DataFrame
) -> PipelineModel:
    """Fit on a DataFrame already partitioned and sorted by `laid_out`."""
    assembler = VectorAssembler(
        inputCols=list(features), outputCol="features", handleInvalid="keep"
    )
    return Pipeline(stages=[assembler, estimator]).fit(train_df)
