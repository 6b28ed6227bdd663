import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import queries
from milepost.llm.decontamination import (
    ExcerptIndex,
    TilingConfig,
    contamination,
    drop_contaminated,
    find_greedy_tiles,
)
from milepost.llm.words import mix64
from tests.building import make_df
from tests.comparing import sort_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    read_stored_rows,
    text,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_tiles(item: list, words: list, min_tile: int) -> list[tuple]:
    item, words, tiles = list(item), list(words), []

    def match_length(a: int, b: int) -> int:
        length = 0
        while (
            a + length < len(item)
            and b + length < len(words)
            and item[a + length] == words[b + length]
        ):
            length += 1
        return length

    while True:
        matches = [
            (-match_length(a, b), a, b)
            for a, x in enumerate(item)
            for b, y in enumerate(words)
            if x == y
        ]
        neg_len, a, b = min(matches, default=(0, 0, 0))
        if -neg_len < min_tile:
            return tiles
        tiles.append((a, b, -neg_len))
        item[a : a - neg_len], words[b : b - neg_len] = ["marked item"] * -neg_len, [
            "marked text"
        ] * -neg_len


def split_words(content: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (content or "").lower())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiles_match_brute_force(item, words, min_tile):
    tiles = find_greedy_tiles(
        mix64(np.array(item, int)), mix64(np.array(words, int)), min_tile
    )
    assert list(tiles) == reference_tiles(item, words, min_tile)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.integers(0, 2), max_size=12),
    st.lists(st.lists(st.integers(0, 3), max_size=9), min_size=3, max_size=3),
    st.lists(st.integers(0, 2), max_size=20),
    st.integers(1, 4),
)
def test_excerpt_index_matches_brute_force_on_repeated_passages(
    item, passages, order, min_tile
):
    words = [word for index in order for word in passages[index]]
    tiles = ExcerptIndex(mix64(np.array(words, int)), min_tile).tiles(
        mix64(np.array(item, int))
    )
    assert tiles == reference_tiles(item, words, min_tile)


def test_coverage_matches_all_pairs_tiling(spark):
    rng = random.Random(5)
    template = random_words(rng, 9)
    items = [
        (n, " ".join(template + random_words(rng, rng.randint(3, 30))))
        for n in range(12)
    ]
    rows = list(enumerate(EDGE_CASE_TEXTS[:-1]))
    for doc_id in range(100, 200):
        words = apply_random_edits(rng, rng.choice(items)[1].split(), rng.randint(0, 7))
        offset = rng.randrange(len(words))
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        *words[offset:],
                        *random_words(rng, rng.randint(0, 9)),
                        *words[: rng.randint(0, offset)],
                    ]
                ),
            )
        )
    rows += [rows[-1], (None, items[0][1]), (100, "clean")]

    def reference_contamination(content: str | None) -> tuple:
        tilings = (
            (
                n,
                split_words(item),
                reference_tiles(split_words(item), split_words(content), 4),
            )
            for n, item in items
        )
        matches = sorted(
            (-sum(tile[2] for tile in tiles) / len(words), n)
            for n, words, tiles in tilings
        )
        matches = [
            (n, -neg_coverage) for neg_coverage, n in matches if neg_coverage <= -0.5
        ]
        return bool(matches), len(matches), *(matches[0] if matches else (None, 0.0))

    benchmark = make_df(
        spark,
        [*items, items[0], (50, None), (51, ""), (None, "two words")],
        ITEM_SCHEMA,
    )
    result_df = contamination(documents(spark, rows), benchmark).drop("spans")
    assert collect_rows(result_df) == sort_rows(
        (doc_id, *reference_contamination(content)) for doc_id, content in rows
    )


def test_locates_reordered_passages_at_end_of_long_document(spark):
    first = "Which river rises in the north"
    second = "and never reaches any sea"
    content = (
        f"🚧 {text(random.Random(6), 200_000)}. {second.upper()}, they ask; {first}?"
    )
    row = contamination(
        documents(spark, [(1, content)]),
        make_df(spark, [(7, f"{first}, {second}?")], ITEM_SCHEMA),
    ).first()
    assert (row.item_id, row.coverage) == (7, 1.0)
    assert [content[span.start : span.end] for span in row.spans] == [
        second.upper(),
        first,
    ]


def test_document_containing_entire_benchmark_matches_every_item(spark):
    rng = random.Random(7)
    template = text(rng, 9)
    items = [(n, f"{template} {text(rng, 60)}") for n in range(2000)]
    docs = documents(
        spark,
        [(1, "\n".join(item for _, item in items)), (2, items[5][1]), (3, template)],
    )
    result_df = contamination(docs, make_df(spark, items, ITEM_SCHEMA))
    assert collect_rows(result_df, "doc_id", "n_items", "item_id") == [
        (1, 2000, 0),
        (2, 1, 5),
        (3, 0, None),
    ]


def test_coverage_counts_each_passage_occurrence_once(spark):
    docs = documents(
        spark,
        [(1, "a b c d"), (2, "a b c d x a b c d"), (3, "a b c d " * 2000), (4, None)],
    )
    clean_df = drop_contaminated(
        docs,
        make_df(spark, [(1, "a b c d " * 3)], ITEM_SCHEMA),
        TilingConfig(min_coverage=0.6),
    )
    assert clean_df.dtypes == docs.dtypes and collect_rows(clean_df, "doc_id") == [
        (1,),
        (4,),
    ]


def test_empty_tables(spark):
    rows = [(1, "a b c d e")]
    assert collect_rows(
        contamination(documents(spark, rows), make_df(spark, [], ITEM_SCHEMA))
    ) == [(1, False, 0, None, 0.0, [])]
    assert (
        collect_rows(
            contamination(documents(spark, []), make_df(spark, rows, ITEM_SCHEMA))
        )
        == []
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(split_words(item))
        for (item,) in read_stored_rows(sample_dir, "benchmark", "text")
    ]
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    texts = {doc_id: " ".join(split_words(content)) for doc_id, content in rows}
    exact_match_ids = {
        doc_id
        for doc_id, content in texts.items()
        if any(item in content for item in items)
    }
    flags_by_id = dict(
        collect_rows(
            queries.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
    )
    assert flags_by_id.keys() == texts.keys() and all(
        map(flags_by_id.get, exact_match_ids)
    )
    assert 0 < sum(flags_by_id.values()) <= 1.2 * len(exact_match_ids)
