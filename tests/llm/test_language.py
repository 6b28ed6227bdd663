import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from milepost.llm import queries
from milepost.llm.language import code_lengths, fit_language_model, identify_languages
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    read_stored_rows,
    text,
    with_clashing_columns,
)

TRAINING_SCHEMA = "lang string, text string"
TRAINING = [
    *(("forward", text(random.Random(seed), 80)) for seed in range(5)),
    *(("backward", text(random.Random(seed), 80)[::-1]) for seed in (5, 6, 6)),
    ("forward", None),
    ("silent", ""),
    (None, "unlabelled"),
]


def reference_code_length(lang: str, content: str, order: int) -> float:
    """Compute the code length in bits, byte by byte, using PPM with escape method C and exclusion."""

    def extract_contexts(data: bytes) -> list[tuple[list[bytes], int]]:
        padded = b"\xff" * order + data
        return [
            ([padded[i + skip : i + order] for skip in range(order + 1)], byte)
            for i, byte in enumerate(data)
        ]

    context_counts, bits = defaultdict(Counter), 0.0
    for example in (
        example for label, example in TRAINING if label == lang and example
    ):
        for backoff_contexts, byte in extract_contexts(example.encode()):
            for context in backoff_contexts:
                context_counts[context][byte] += 1
    for backoff_contexts, byte in extract_contexts(content.encode()):
        excluded = set()
        for counts in filter(None, map(context_counts.get, backoff_contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training(spark):
    return with_clashing_columns(make_df(spark, TRAINING, TRAINING_SCHEMA))


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(spark, training, order):
    texts = [
        text(random.Random(9), 30),
        text(random.Random(9), 30)[::-1],
        "x",
        "Ünseen 🚧 bytes",
    ]
    result_df = identify_languages(
        documents(spark, enumerate(texts)), fit_language_model(training, order)
    ).orderBy("doc_id")
    for row, content in zip(result_df.collect(), texts, strict=True):
        bits, lang = min(
            (reference_code_length(lang, content, order), lang)
            for lang in ("forward", "backward")
        )
        assert (row.lang_pred, row.code_bits) == (lang, pytest.approx(bits))


def test_pruned_model_respects_max_grams_and_probabilities_sum_to_one(training):
    model = fit_language_model(training, order=2, max_grams=900)
    assert (
        50
        < sum(len(level[0]) for tree in model.trees.values() for level in tree)
        <= 900
    )
    for context in (b"ka", b"re", b"?a", b"??"):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp2(
            -code_lengths(model.trees["forward"], ngrams)
        ).sum() == pytest.approx(1)


def test_handles_edge_case_rows(spark, training):
    mostly_backward = (
        text(random.Random(1), 2000) + text(random.Random(2), 200_000)[::-1]
    )
    docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (0, None), (20, "12 ¾"), (None, mostly_backward)],
    )
    predictions = collect_rows(
        identify_languages(docs, fit_language_model(training)),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    ] == [(n, 0) for n in (0, 0, 1, 2, 5, 20)]
    assert predictions[-1] == (None, "backward", 1.0) and all(
        0 <= score <= 1 for _, _, score in predictions
    )


def test_breaks_ties_alphabetically_by_language(spark):
    model = fit_language_model(
        make_df(spark, [("b", "same"), ("a", "same")], TRAINING_SCHEMA)
    )
    assert collect_rows(
        identify_languages(documents(spark, [(1, "same")]), model), "lang_pred", "score"
    ) == [("a", 0.5)]


def test_empty_tables(spark):
    model = fit_language_model(make_df(spark, [], TRAINING_SCHEMA))
    assert collect_rows(identify_languages(documents(spark, [(1, "word")]), model)) == [
        (1, "und", 0.0, None)
    ]
    assert collect_rows(identify_languages(documents(spark, []), model)) == []


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = collect_rows(
        queries.language_predictions(spark, sample_dir),
        "doc_id",
        "held_out",
        "lang_pred",
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _ in predictions
    )
    correct = [
        labels[doc_id] == lang for doc_id, held_out, lang in predictions if held_out
    ]
    assert len(predictions) == len(labels) and sum(correct) / len(correct) > 0.98
