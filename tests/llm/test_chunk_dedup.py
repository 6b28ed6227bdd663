import random
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from milepost.llm import queries
from milepost.llm.chunk_dedup import (
    GEAR,
    GEAR_SHIFT,
    chunk_texts,
    gear_hashes,
    remove_repeated_passages,
)
from tests.comparing import sort_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, read_stored_rows, text


def split_into_chunks(*texts: str) -> list[list[str]]:
    _, chunk_ends = chunk_texts(pa.array(texts), window=64)
    return [
        [content[a:b] for a, b in pairwise([0, *ends])]
        for content, ends in zip(texts, chunk_ends.to_pylist())
    ]


def test_gear_hashes_match_sequential_rolling_hash():
    code_points = [ord(char) for char in text(random.Random(1), 30) + "🚧"]
    state = 0
    expected = []
    for code_point in code_points:
        state = ((state << GEAR_SHIFT) + int(GEAR[code_point % len(GEAR)])) % 2**32
        expected.append(state)
    assert gear_hashes(np.array(code_points, np.uint32)).tolist() == expected


def test_chunks_cover_text_and_are_independent_of_batching():
    texts = [
        text(random.Random(2), 500),
        *EDGE_CASE_TEXTS[1:],
        text(random.Random(3), 500),
    ]
    batch_chunks = split_into_chunks(*texts)
    assert list(map("".join, batch_chunks)) == texts
    assert batch_chunks == [split_into_chunks(content)[0] for content in texts]
    assert max(map(len, batch_chunks[0])) <= 64


def test_repeated_pattern_yields_identical_chunks_of_target_size():
    for pattern in ("-", "and "):
        for chunks in split_into_chunks(
            "x" + pattern * 900, "other start " + pattern * 1001
        ):
            assert len(set(chunks[8:-8])) == 1 and len(chunks[12]) == 32


def test_insertion_changes_only_adjacent_chunks():
    original = text(random.Random(4), 3000)
    before, after = split_into_chunks(
        original, original[:9000] + "inserted" + original[9000:]
    )
    assert len(before) > 500 and len(set(before) - set(after)) <= 5


def test_removes_long_repeated_passages_from_all_but_first_document(spark):
    rng = random.Random(5)
    passages = [text(rng, 60)[:264] for _ in range(40)]
    # Skew the data: the first passage appears in a third of the documents.
    parts = [
        (text(rng, 30), passages[n % 40 if n < 80 else 0], text(rng, 30))
        for n in range(120)
    ]
    actual = (
        remove_repeated_passages(documents(spark, enumerate(map("|".join, parts))))
        .orderBy("doc_id")
        .collect()
    )
    for row, (head, passage, tail) in zip(actual, parts, strict=True):
        assert row.shared_chars >= 120
        if row.doc_id < 40:
            assert (row.text, row.removed_spans) == (f"{head}|{passage}|{tail}", [])
        else:
            assert (
                row.text.startswith(head[:-8])
                and row.text.endswith(tail[8:])
                and passage[80:200] not in row.text
            )
            assert len(row.text) + row.removed_chars == len(head + passage + tail) + 2


def test_handles_edge_case_rows(spark):
    rng = random.Random(6)
    long_text = "🚧" + text(rng, 200_000)
    unique_text = text(rng, 100)
    duplicate_text = text(rng, 100)
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS[:-2], 20),
        (50, long_text),
    ]
    unchanged += [(60, unique_text * 3), (70, duplicate_text), (70, duplicate_text)]
    result_df = remove_repeated_passages(
        documents(spark, [*unchanged, (51, long_text), (None, duplicate_text)])
    )
    assert collect_rows(result_df, "doc_id", "text") == sort_rows(
        [*unchanged, (51, ""), (None, "")]
    )
    assert collect_rows(remove_repeated_passages(documents(spark, []))) == []


def test_sample_matches_sequential_chunk_deduplication(spark, sample_dir):
    rows = sorted(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    seen = set()
    expected = []
    for (doc_id, _), chunks in zip(
        rows, split_into_chunks(*(content for _, content in rows))
    ):
        runs = [
            (is_seen, "".join(run))
            for is_seen, run in groupby(chunks, seen.__contains__)
        ]
        expected.append(
            (
                doc_id,
                "".join(run for is_seen, run in runs if not is_seen or len(run) < 120),
            )
        )
        seen.update(chunks)
    assert (
        collect_rows(queries.repeated_passages(spark, sample_dir), "doc_id", "text")
        == expected
    )
