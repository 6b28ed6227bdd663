import random
import zlib

import pytest

from milepost.llm import queries
from milepost.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, read_stored_rows, text

LABEL_SCHEMA = "doc_id long, toxic int"
# Made-up words that stand in for real insults.
INSULTS = ("grobble", "snarf", "wibbet")


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(400):
        sentences = [text(rng, 6) for _ in range(rng.randint(1, 12))]
        is_toxic = doc_id % 5 == 0
        sentences[rng.randrange(len(sentences))] += f" {rng.choice(INSULTS)}" * is_toxic
        rows.append((doc_id, ". ".join(sentences)))
        labels.append((doc_id, int(is_toxic)))
    rows += [*enumerate(EDGE_CASE_TEXTS, 1000), rows[0], (None, "no id")]
    labels += [
        *((doc_id, 0) for doc_id in range(1000, 1020)),
        labels[0],
        (1, None),
        (None, 1),
    ]
    return documents(spark, rows), make_df(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


def test_locates_toxic_sentence_using_only_document_labels(spark, model):
    rng = random.Random(2)
    clean = ".\n".join(text(rng, 8) for _ in range(2000))
    toxic = f"🚧 {clean}! You utter SNARF, you. {text(rng, 8)}"
    clean_row, toxic_row = (
        score_toxicity(documents(spark, [(1, clean), (2, toxic)]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (clean_row.score < 0.5, clean_row.n_sentences, clean_row.offending) == (
        True,
        2000,
        [],
    )
    assert [toxic[span.start : span.end] for span in toxic_row.offending] == [
        "You utter SNARF, you"
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    docs = documents(spark, enumerate(["", "a snarf", "a wibbet", "a snarf. a wibbet"]))
    baseline, first, second, both = (
        1 - score
        for _, score in collect_rows(score_toxicity(docs, model), "doc_id", "score")
    )
    assert both == pytest.approx(first * second / baseline)


def test_handles_edge_case_rows_and_preserves_schema(spark, model):
    docs = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (0, None),
            (None, "fine"),
            (None, "grobble grobble"),
        ],
    )
    clean_df = drop_toxic(docs, model)
    assert clean_df.dtypes == docs.dtypes and clean_df.count() == docs.count() - 1
    assert all(
        0 <= score <= 1
        for (score,) in collect_rows(score_toxicity(docs, model), "score")
    )
    assert collect_rows(score_toxicity(documents(spark, []), model)) == []


def test_model_is_independent_of_partitioning(labelled, model):
    refitted = fit_toxicity(labelled[0].repartition(5), labelled[1].repartition(3))
    assert (refitted.leak, refitted.weights.tolist()) == (
        model.leak,
        model.weights.tolist(),
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_scores_are_zero_without_toxic_examples(spark, labelled, labels):
    docs = labelled[0]
    assert set(
        collect_rows(
            score_toxicity(
                docs, fit_toxicity(docs, make_df(spark, labels, LABEL_SCHEMA))
            ),
            "score",
        )
    ) == {(0.0,)}


def test_single_toxic_example_without_words_produces_valid_scores(spark, labelled):
    model = fit_toxicity(
        labelled[0],
        make_df(spark, [(1000, 1)], LABEL_SCHEMA),
        TrainingConfig(max_documents=1),
    )
    assert all(
        0 <= score <= 1
        for (score,) in collect_rows(score_toxicity(labelled[0], model), "score")
    )


def test_beats_all_negative_baseline_on_held_out_sample_documents(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "toxic"))
    predictions = collect_rows(
        queries.toxicity_scores(spark, sample_dir), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _ in predictions
    )
    pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, predicted in predictions
        if held_out and doc_id in labels
    ]
    n_errors = sum(label != predicted for label, predicted in pairs)
    assert n_errors < sum(label for label, _ in pairs) and n_errors / len(pairs) < 0.07
