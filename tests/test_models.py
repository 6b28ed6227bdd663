"""Evaluate models on held-out data and check the metrics against plain Python calculations."""

import math
from collections import Counter
from dataclasses import replace
from datetime import date
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from milepost.ml import queries
from milepost.ml.dataset import FEATURES, complete_rows, train_test_split, with_split
from milepost.ml.promotion import promote_if_better, rollback_model
from milepost.ml.severity import (
    Evaluation,
    ForestConfig,
    load_model,
    predict_severity,
    score,
    train_severity_model,
)
from milepost.plans import datasets
from milepost.plans.folders import Folders
from milepost.plans.gold import gold_rows
from milepost.plans.silver import clean_records
from milepost.sources import inputs
from milepost.sqltext import load_sql
from milepost.streaming.queries import stream_predict
from tests.building import (
    INFINITY,
    NAN,
    at,
    list_data_files,
    dying_after_moves,
    make_record,
    make_records_df,
)
from tests.comparing import assert_matches_sql, collect_rows

SMALL_FOREST = ForestConfig(trees=5, max_depth=4)


@pytest.fixture(scope="module")
def folders(spark, sample_dir, tmp_path_factory):
    return Folders.under(
        str(tmp_path_factory.mktemp("trained")),
        gold=datasets.create_gold_folder(spark, sample_dir),
    )


@pytest.fixture(scope="module")
def gold(spark, folders):
    return spark.read.parquet(folders.gold)


@pytest.fixture(scope="module")
def evaluation(spark, folders):
    return train_severity_model(spark, folders.gold, folders.models)


@pytest.fixture(scope="module")
def model(spark, folders, evaluation):
    return load_model(spark, folders.models)


@pytest.fixture(scope="module")
def learnable(spark):
    """Return gold rows where distance determines severity (never 4), plus three incomplete rows."""
    rows = [
        make_record(
            f"A-{n}",
            severity=1 + n % 3,
            distance_mi=n % 3.0,
            start_time=at(days=n // 3),
        )
        for n in range(150)
    ]
    rows += [
        make_record(f"B-{n}", distance_mi=distance)
        for n, distance in enumerate([None, NAN, INFINITY])
    ]
    return gold_rows(make_records_df(spark, *rows))


def accuracy_gain_over_baseline(predictions):
    pairs = [
        pair
        for pair in collect_rows(predictions, "severity", "prediction")
        if pair[1] is not None
    ]
    majority_count = max(Counter(label for label, _ in pairs).values())
    return (
        sum(label == prediction for label, prediction in pairs) - majority_count
    ) / len(pairs)


def test_split_holds_out_20_percent_and_is_deterministic_per_id(spark):
    ids = spark.range(20_000).selectExpr("concat('A-', id) AS id")
    split_by_id = dict(collect_rows(with_split(ids)))
    assert abs(Counter(split_by_id.values())["test"] - 4000) <= 2 * math.sqrt(20_000)
    assert (
        dict(collect_rows(with_split(ids.where("id LIKE '%7'").repartition(3)))).items()
        <= split_by_id.items()
    )


def test_model_beats_majority_baseline_on_test_set(evaluation, model):
    assert evaluation.accuracy >= evaluation.majority_share + 0.05
    assembler, forest = model.stages
    assert (
        tuple(assembler.getInputCols()),
        forest.getNumTrees,
        forest.getMaxDepth(),
    ) == (FEATURES, 50, 10)


def test_model_is_independent_of_partitioning_and_test_labels(gold):
    relabelled = (
        with_split(gold)
        .withColumn("severity", F.expr("if(split_name = 'test', 1, severity)"))
        .repartition(7)
    )
    original_model, relabelled_model = (
        SMALL_FOREST.fit(train_test_split(df)[0]) for df in (gold, relabelled)
    )
    assert collect_rows(
        score(original_model, gold), "id", "probability"
    ) == collect_rows(score(relabelled_model, gold), "id", "probability")


def test_probabilities_sum_to_one_and_prediction_is_argmax(spark, folders, gold, model):
    predictions = predict_severity(spark, folders.models, folders.gold)
    assert collect_rows(predictions, "id") == collect_rows(gold, "id")
    complete_ids = {
        report_id for (report_id,) in collect_rows(complete_rows(gold), "id")
    }
    for report_id, prediction, probability in collect_rows(
        predictions, "id", "prediction", "probability"
    ):
        if report_id in complete_ids:
            assert (
                len(probability) == 5
                and probability[0] == 0
                and sum(probability) == pytest.approx(1)
            )
            assert prediction == probability.index(max(probability))
        else:
            assert prediction is None and probability is None


def test_unseen_class_has_zero_probability(learnable):
    scored = score(
        SMALL_FOREST.fit(complete_rows(learnable)), learnable.drop("severity")
    )
    assert Counter(collect_rows(scored.select(F.get("probability", 4)))) == {
        (0.0,): 150,
        (None,): 3,
    }


def test_saved_and_fitted_model_predictions_match(spark, sample_dir, gold, model):
    fitted_predictions = queries.ml_random_forest_fit(spark, sample_dir)
    assert collect_rows(fitted_predictions) == collect_rows(
        score(model, train_test_split(gold)[1]), *fitted_predictions.columns
    )


def test_new_report_predictions_beat_majority_baseline(spark, sample_dir):
    assert (
        accuracy_gain_over_baseline(queries.predict_new_reports(spark, sample_dir))
        >= 0.03
    )


def test_streaming_predictions_match_batch_for_valid_messages(spark, sample_dir, model):
    stream_predictions = stream_predict(spark, sample_dir)
    batch_predictions = score(
        model, gold_rows(clean_records(inputs.feed(spark, sample_dir)), ["received_at"])
    )
    assert collect_rows(stream_predictions) == collect_rows(
        batch_predictions, *stream_predictions.columns
    )
    assert accuracy_gain_over_baseline(stream_predictions) >= 0.03


def test_training_on_empty_input_keeps_saved_model(spark, empty_dir, folders, model):
    files_before = list_data_files(folders.models)
    result = train_severity_model(
        spark, datasets.create_gold_folder(spark, empty_dir), folders.models
    )
    assert (
        result == Evaluation(0, 0, None, None)
        and list_data_files(folders.models) == files_before
    )


def test_scoring_without_saved_model_raises(spark, gold, tmp_path):
    with pytest.raises(FileNotFoundError, match="train one first"):
        predict_severity(spark, str(tmp_path), rows=gold)


def test_batch_predictions_beat_majority_baseline(spark, sample_dir):
    scored = queries.ml_batch_predict(spark, sample_dir).where("prediction IS NOT NULL")
    pairs = collect_rows(scored, "severity", "prediction")
    majority_share = max(Counter(label for label, _ in pairs).values()) / len(pairs)
    assert (
        fmean(label == prediction for label, prediction in pairs)
        >= majority_share + 0.05
    )


def test_retrained_model_is_promoted_only_if_no_worse_and_can_be_rolled_back(
    spark, folders, tmp_path
):
    def promote(depth):
        return promote_if_better(
            spark, folders.gold, str(tmp_path), ForestConfig(trees=3, max_depth=depth)
        ).candidate_wins

    def get_current_model_depth():
        return load_model(spark, str(tmp_path)).stages[-1].getMaxDepth()

    assert promote(0)
    with dying_after_moves(1):
        promote(5)
    assert get_current_model_depth() == 0
    assert (promote(5), promote(0), get_current_model_depth()) == (True, False, 5)
    rollback_model(spark, str(tmp_path))
    assert get_current_model_depth() == 0


@pytest.mark.parametrize(
    ("query", "row_count"),
    [
        (queries.ml_batch_predict, 0),
        (stream_predict, 0),
    ],
)
def test_queries_handle_empty_input(spark, empty_dir, query, row_count):
    assert len(collect_rows(query(spark, empty_dir))) == row_count


def test_every_cleared_accident_gets_finite_non_negative_prediction(spark, data_dir):
    predictions = queries.clearance_time_model(spark, data_dir)
    assert_matches_sql(
        predictions.drop("predicted_minutes"),
        load_sql("ml/clearance_examples"),
        data_dir,
    )
    assert all(
        0 <= minutes < INFINITY
        for (minutes,) in collect_rows(predictions, "predicted_minutes")
    )


def test_clearance_time_model_beats_median_baseline(spark, sample_dir):
    rows = collect_rows(
        queries.clearance_time_model(spark, sample_dir),
        "split_name",
        "minutes",
        "predicted_minutes",
    )
    train_median = median(
        minutes for split_name, minutes, _ in rows if split_name == "train"
    )
    test_rows = [row[1:] for row in rows if row[0] == "test"]
    mae = fmean(abs(minutes - predicted) for minutes, predicted in test_rows)
    assert mae <= 0.95 * fmean(abs(minutes - train_median) for minutes, _ in test_rows)
