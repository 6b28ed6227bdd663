import math

import numpy as np
import pytest

from milepost.llm import queries
from milepost.llm.embedding_dedup import Quantised, near_duplicate_vectors
from milepost.sqltext import load_sql
from tests.building import INFINITY, NAN, make_df
from tests.comparing import sort_rows, collect_rows
from tests.llm.texts import brute_force_classes, run_corpus_sql, with_clashing_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def cosine(a, b) -> float:
    if (
        a is None
        or b is None
        or len(a) != len(b)
        or None in a + b
        or not all(map(math.isfinite, a + b))
    ):
        return -2
    if not any(a) or not any(b):
        return -2
    return math.sumprod(
        [x / math.hypot(*a) for x in a], [x / math.hypot(*b) for x in b]
    )


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_cosine_bounds_are_tight_upper_bounds(dimensions):
    vectors = np.random.default_rng(1).normal(size=(200, dimensions))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    excess = (
        Quantised.of(vectors).cosine_bounds(np.arange(200), np.arange(200))
        - vectors @ vectors.T
    )
    assert 0 <= excess.min() and excess.max() < 0.04


@pytest.mark.parametrize("tile_side", [16, 2048])
def test_components_match_brute_force(spark, tile_side):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(3, 16))
    # The noise puts many cosine similarities just above or below the threshold, with a third of the rows per cluster.
    vectors = [
        (centroids[n % 3] + rng.normal(size=16) * 0.17).tolist() for n in range(300)
    ]
    rows = [(n, vector, int(n % 30 == 0)) for n, vector in enumerate(vectors)]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [INFINITY, 1.0],
        [1.0, 2.0],
        [1e300, 2e300],
        [1e-300, 2e-300],
    ]
    rows += [(1000 + n, vector, 0) for n, vector in enumerate(edge_cases * 2)]
    rows += [
        rows[1],
        (2000, vectors[1], None),
        (2001, vectors[1], None),
        (None, vectors[2], 0),
        (5, [3.0], 0),
    ]

    expected = brute_force_classes(
        [row[0] for row in rows],
        lambda a, b: rows[a][2] is not None
        and rows[a][2] == rows[b][2]
        and cosine(rows[a][1], rows[b][1]) >= 0.98,
    )
    result_df = near_duplicate_vectors(
        with_clashing_columns(make_df(spark, rows, EMBEDDING_SCHEMA)),
        tile_side=tile_side,
    )
    assert collect_rows(result_df) == sort_rows(
        (*row, row[0] is not None and row[0] == row[2]) for row in expected
    )


def test_cosine_threshold_is_inclusive(spark):
    vectors = make_df(
        spark,
        [(1, [3.0, 4.0], 0), (2, [4.0, 3.0], 0), (3, [-4.0, 3.0], 0)],
        EMBEDDING_SCHEMA,
    )
    assert collect_rows(near_duplicate_vectors(vectors, 0.96), "component_id") == [
        (1,),
        (1,),
        (3,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(near_duplicate_vectors(make_df(spark, [], EMBEDDING_SCHEMA))) == []
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(load_sql("llm/vector_classes"), sample_dir)
    assert collect_rows(
        queries.embedding_near_duplicates(spark, sample_dir)
    ) == sort_rows(expected)
