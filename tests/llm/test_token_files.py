import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer, pre_tokenizers

from milepost.llm import queries
from milepost.llm.packing import OpenBins, pack_sequences
from milepost.llm.token_store import StripeLayout, read_token_store, write_token_store
from milepost.llm.tokens import TextEncoder, get_tokenizer_path
from milepost.session import overriding
from tests.comparing import final_plan, sort_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, read_stored_rows, text

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    *"aZé7.,' \n\t\x00\x1c\x85\xa0\u3000\u0301Σİ中🚧",
    "'s",
    "the",
    "<|endoftext|>",
    "...",
]


@cache
def tokenizer(name: str) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def reference_token_ids(name: str, content: str | None, end_id: int) -> list[int]:
    return [
        *tokenizer(name).encode(content or "", add_special_tokens=False).ids,
        end_id,
    ]


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, get_tokenizer_path(BYTES), end_id=2)


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_fragment_encoding_matches_full_text_encoding(spark, name, monkeypatch):
    monkeypatch.setattr("milepost.llm.tokens._MEMO_BYTES", 5000)
    encoder = TextEncoder(spark, get_tokenizer_path(name), end_id=1)
    assert encoder._cuts

    @settings(deadline=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
            | st.text(),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
            reference_token_ids(name, content, 1) for content in texts
        ]

    assert_matches_reference()


def test_fragment_hash_collisions_do_not_affect_token_ids(spark, monkeypatch):
    monkeypatch.setattr(
        "milepost.llm.tokens.hash_runs",
        lambda values, lengths: lengths.astype(np.uint64),
    )
    encoder = TextEncoder(spark, get_tokenizer_path(BYTES), end_id=1)
    rng = random.Random(4)
    for content in (text(rng, 300) for _ in range(5)):
        assert encoder.encode(pa.array([content]))[0].tolist() == reference_token_ids(
            BYTES, content, 1
        )


def test_invalid_utf8_is_encoded_as_replacement_characters(spark):
    # Deliberately invalid UTF-8.
    content = b"one tw\xffo three"
    ids, _ = TextEncoder(spark, get_tokenizer_path(BYTES), end_id=1).encode(
        pa.array([content]).view(pa.string())
    )
    assert ids.tolist() == reference_token_ids(
        BYTES, content.decode(errors="replace"), 1
    )


def test_falls_back_to_full_text_encoding_when_splitting_is_unsafe(spark, tmp_path):
    prefix_space_tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTES))
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    prefix_space_tokenizer.save(str(tmp_path / "spaced.json"))
    ids, _ = TextEncoder(spark, str(tmp_path / "spaced.json"), end_id=1).encode(
        pa.array(["One, two.\nThree"])
    )
    assert ids.tolist() == [*prefix_space_tokenizer.encode("One, two.\nThree").ids, 1]


def test_token_store_round_trips_all_rows_in_doc_id_order(spark, encoder, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        text(rng, 150_000),
        *(text(rng, rng.randint(0, 50)) for _ in range(200)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [rows[-1], (rows[-1][0], "same id"), (None, "no id")]
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_store(documents(spark, rows), str(tmp_path), encoder)

    stored = collect_rows(
        read_token_store(spark, str(tmp_path)), "start", "doc_id", "ids"
    )
    assert len(list(tmp_path.glob("tokens/*.orc"))) > 1
    assert sort_rows(row[1:] for row in stored) == sort_rows(
        (n, reference_token_ids(BYTES, content, 2)) for n, content in rows
    )
    assert [row[1] for row in stored] == [
        None,
        *sorted(doc_id for doc_id, _ in rows[:-1]),
    ]
    assert [row[0] for row in stored] == list(
        accumulate((len(row[2]) for row in stored[:-1]), initial=0)
    )


def test_point_lookup_skips_stripes_and_row_groups(spark, encoder, tmp_path):
    rng = random.Random(2)
    docs = documents(spark, [(2 * i, text(rng, 100)) for i in range(6000)])
    with overriding(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_store(
            docs,
            str(tmp_path),
            encoder,
            StripeLayout(stripe_bytes=1 << 18, bloom_false_positives=1e-4),
        )
    assert orc.ORCFile(next(tmp_path.glob("tokens/*.orc"))).nstripes > 2

    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = spark.read.orc(str(tmp_path / "tokens")).where(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # An odd doc_id is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
    assert 0 < count_scanned_rows(5000) <= 1000 and count_scanned_rows(5001) == 0
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(doc_id,5000)" in final_plan(
            read_token_store(spark, str(tmp_path)).where("doc_id = 5000")
        )


def test_empty_input_produces_empty_store_and_no_sequences(spark, encoder, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), encoder)
    assert collect_rows(read_token_store(spark, str(tmp_path))) == []
    assert collect_rows(pack_sequences(documents(spark, []), encoder)) == []


def test_stored_sample_matches_reference_encoding(spark, sample_dir):
    start, expected = 0, []
    for doc_id, content in sorted(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = reference_token_ids(WORDS, content, 1)
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert collect_rows(queries.stored_token_ids(spark, sample_dir)) == expected


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bin_packing_matches_reference_best_fit(sizes, max_open_bins):
    bins, loads = OpenBins(20, max_open_bins), []
    for size in sizes:
        best_load = max((load for load in loads if load + size <= 20), default=0)
        if best_load:
            loads.remove(best_load)
        loads = sorted([*loads, best_load + size])
        closed_loads = (
            [loads.pop()] if loads[-1] == 20 or len(loads) > max_open_bins else []
        )
        assert [sum(contents) for contents in bins.place(size, size)] == closed_loads
    assert sorted(map(sum, bins.close_all())) == loads


@pytest.mark.parametrize("open_sequences", [1, 1024])
def test_documents_can_be_reconstructed_from_packed_sequences(
    spark, encoder, open_sequences
):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        text(rng, 20_000),
        *(" a" * size for size in (62, 63, 64, 127, 128)),
    ]
    rows = [
        *enumerate([*texts, *(text(rng, rng.randint(0, 30)) for _ in range(200))]),
        (None, "no id"),
        (3, texts[3]),
    ]
    sequences = pack_sequences(
        documents(spark, rows).repartition(3), encoder, 64, open_sequences
    ).collect()

    expected = []
    for doc_id, content in rows:
        ids = reference_token_ids(BYTES, content, 2)
        offsets = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        expected += [
            (doc_id, piece_index, a, ids[a:b])
            for piece_index, (a, b) in enumerate(pairwise(offsets))
        ]
    pieces = [
        (*p[:3], row.ids[p.offset : p.offset + p.length])
        for row in sequences
        for p in row.pieces
    ]
    assert sort_rows(pieces) == sort_rows(expected)
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert all(
        sum(piece.length for piece in row.pieces) == len(row.ids) <= 64
        for row in sequences
    )


def test_sample_packing_preserves_all_tokens_with_high_fill_ratio(spark, sample_dir):
    ids = {
        n: reference_token_ids(BYTES, content, 2)
        for n, content in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    }
    seq_lengths = defaultdict(int)
    doc_lengths = defaultdict(int)
    for piece in queries.packed_pieces(spark, sample_dir).orderBy("offset").collect():
        assert piece.offset == seq_lengths[piece.sequence_id]
        assert piece.ids_crc32 == crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        seq_lengths[piece.sequence_id] += piece.length
        doc_lengths[piece.doc_id] += piece.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert (
        max(seq_lengths.values()) == 1024
        and sum(seq_lengths.values()) / len(seq_lengths) > 0.995 * 1024
    )
