import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import queries
from milepost.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    build_parity_sketches,
    similar_documents,
)
from milepost.llm.tiles import link_tiles
from milepost.llm.words import mix64
from milepost.sqltext import load_sql
from tests.comparing import sort_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    brute_force_classes,
    run_corpus_sql,
    documents,
    apply_random_edits,
    random_words,
    text,
)


def make_shingles(content: str | None, width: int) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), content or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def corpus() -> list[tuple]:
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two\vWORDS\n",
        "É b c",
        "é b c",
        "a b c d",
        "a b c d",
    ]
    for size in (6, 12, 17, 33, 66, 130, 260, 3000):
        original = random_words(rng, size)
        texts += [
            " ".join(apply_random_edits(rng, original, rng.randint(0, 1 + size // 30)))
            for _ in range(10)
        ]
        texts += [
            " ".join(original[: size - size * step // 20]) for step in range(1, 8)
        ]
    cluster_words = random_words(rng, 150)
    boilerplate = text(rng, 60)
    texts += [
        " ".join(apply_random_edits(rng, cluster_words, rng.randint(0, 4)))
        for _ in range(150)
    ]
    texts += [f"{text(rng, rng.randint(0, 12))} {boilerplate}" for _ in range(40)]
    rows = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    return [
        *rows,
        rows[-1],
        (None, texts[-50]),
        (None, None),
        (rows[30][0], text(rng, 30)),
    ]


@settings(deadline=None)
@given(st.lists(st.text("abAÉé🚧 \n\x00", max_size=20), max_size=6), st.integers(1, 4))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [
        set(hashes)
        for hashes in SimilarityConfig(words=width).shingle_sets(pa.array(["", *texts]))
    ][1:]
    unhashed = [make_shingles(content, width) for content in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 600), st.floats(0, 1), st.integers(30, 99), st.integers(0, 10**9))
def test_sets_at_threshold_share_blocking_key_and_pass_hamming_filter(
    n_shared, split_ratio, percent, seed
):
    similarity = SimilarityConfig(percent=percent)
    n_different = similarity.slack(n_shared)
    values = mix64(seed + np.arange(n_shared + n_different))
    split_index = int(n_different * split_ratio)
    sets = np.sort(values[: split_index + n_shared]), np.sort(values[split_index:])
    a, b = (
        {key for sketch in similarity.sketches(shingles) for key in sketch["keys"]}
        for shingles in sets
    )
    assert a & b or not n_different
    parity_sketches = build_parity_sketches(
        np.concatenate(sets), np.array([*map(len, sets)]), width=2
    )
    assert (
        np.bitwise_count(parity_sketches[:, 0] ^ parity_sketches[:, 1]).sum()
        <= n_different
    )


@pytest.mark.parametrize(
    ("similarity", "tile_side"),
    [
        (SimilarityConfig(3, 90), 1024),
        (SimilarityConfig(5, 80), 40),
        (SimilarityConfig(2, 40), 1024),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, similarity, tile_side):
    rows = corpus()
    sets = [make_shingles(content, similarity.words) for _, content in rows]

    def are_similar(a: int, b: int) -> bool:
        n_shared = len(sets[a] & sets[b])
        return n_shared > 0 and 100 * n_shared >= similarity.percent * (
            len(sets[a]) + len(sets[b]) - n_shared
        )

    expected = brute_force_classes([doc_id for doc_id, _ in rows], are_similar)
    expected = sort_rows((*row, len(shingles)) for row, shingles in zip(expected, sets))
    link_counts_df = similar_documents(
        documents(spark, rows), similarity, count_links=True, tile_side=tile_side
    )
    assert (
        collect_rows(link_counts_df, "doc_id", "n_links", "component_id", "n_shingles")
        == expected
    )
    with_pivots_df = similar_documents(documents(spark, rows), similarity, tile_side=12)
    assert collect_rows(with_pivots_df, "doc_id", "component_id") == sort_rows(
        row[::2] for row in expected
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    def count_tile_rows(tiles, *args):
        row_counts.append(tiles.count())
        return link_tiles(tiles, *args)

    row_counts, page = [], text(random.Random(5), 200)
    monkeypatch.setattr("milepost.llm.jaccard_join.link_tiles", count_tile_rows)
    docs = documents(
        spark, [(doc_id, f"{page} visitor {doc_id}") for doc_id in range(3000)]
    )
    assert set(
        collect_rows(similar_documents(docs, tile_side=100), "component_id")
    ) == {(0,)}
    assert sum(row_counts) < 4 * 3000


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark):
    rng = random.Random(4)
    long_text = text(rng, 150_000)
    other_text = text(rng, 50)
    rows = [
        (7, long_text),
        (3, long_text + " more"),
        (3, long_text + " more"),
        (None, long_text),
        (9, other_text),
        (1, None),
        (2, None),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_rows(deduplicated_df, "doc_id", "content_id") == [
        (doc_id, "content_id") for doc_id in (1, 2, 3, 9)
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(similar_documents(documents(spark, []))) == []


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(load_sql("llm/shingle_classes"), sample_dir)
    assert collect_rows(queries.shingle_components(spark, sample_dir)) == sort_rows(
        expected
    )
