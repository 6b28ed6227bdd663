"""Test that jobs with multiple random forests share computation and match fitting and scoring each separately."""

import random
from dataclasses import replace
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from milepost.ml import promotion
from milepost.ml.dataset import FEATURES, train_test_split
from milepost.ml.severity import ForestConfig, fit_and_evaluate, save_model, score

ROW_COUNT = 1500


@pytest.fixture(scope="module")
def gold(spark, tmp_path_factory):
    """Return synthetic rows whose severity is derived from three features plus noise."""
    rng = random.Random(7)
    rows = []
    for i in range(ROW_COUNT):
        values = [rng.random() for _ in FEATURES]
        rows.append(
            (
                f"A-{i}",
                1 + int(values[0] + values[4] + values[9] + rng.random()),
                *values,
            )
        )
    gold_dir = str(tmp_path_factory.mktemp("noisy") / "gold")
    schema = "id string, severity int, " + ", ".join(
        f"{feature} double" for feature in FEATURES
    )
    spark.createDataFrame(rows, schema).coalesce(2).write.parquet(gold_dir)
    return spark.read.parquet(gold_dir)


@pytest.fixture
def watched(spark, gold):
    """Return an instrumented gold DataFrame and an accumulator that counts the rows read."""
    read_count = spark.sparkContext.accumulator(0)

    def count_read(_):
        read_count.add(1)
        return True

    return (
        gold.where(F.udf(count_read, "boolean").asNondeterministic()("id")),
        read_count,
    )


def test_promotion_evaluates_both_models_in_one_pass(
    spark, gold, watched, tmp_path, monkeypatch
):
    instrumented_df, read_count = watched
    configs = ForestConfig(trees=3, max_depth=1), ForestConfig(trees=6, max_depth=4)
    (model, current_eval), (_, candidate_eval) = (
        fit_and_evaluate(*train_test_split(gold), config) for config in configs
    )
    save_model(model, str(tmp_path))
    monkeypatch.setattr(promotion, "read_layer", lambda *_: instrumented_df)
    assert promotion.promote_if_better(
        spark, "gold", str(tmp_path), configs[1]
    ) == promotion.ModelComparison(
        candidate_eval.train_rows,
        candidate_eval.test_rows,
        candidate_eval.majority_share,
        current_eval.accuracy,
        candidate_eval.accuracy,
    )
    assert read_count.value == 3 * ROW_COUNT
