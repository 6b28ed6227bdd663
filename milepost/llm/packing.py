"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task keeps a bounded number of sequences open. A piece goes into the one with the least free space that fits it.
If none fits, a new one is opened, evicting the fullest if over the limit (Csirik and Johnson, Bounded Space On-Line
Bin Packing: Best is Better than First, 1991). There is no shuffle, and task memory does not grow with input size.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.blocks import (
    Columns,
    to_list_array,
    lengths_to_offsets,
    map_batches,
    iter_text_blocks,
)
from milepost.llm.corpus import select_texts
from milepost.llm.tokens import ENCODING_BLOCK_BYTES, TextEncoder

_SEQUENCES_SCHEMA = "ids array<int>, pieces array<struct<doc_id: long, piece: int, start: long, length: long, offset: long>>"
_TOKENS_PER_BATCH = 1 << 19


class Piece(NamedTuple):
    doc_id: int | None
    number: int
    start: int
    ids: np.ndarray


class OpenBins:
    """At most `limit` open bins, indexed by free space. Bit f of the bitset is set if any bin has f units free."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._by_free = defaultdict(list)
        self._bitset = self._count = 0

    def place(self, item: object, size: int) -> list[list]:
        """Add an item to the best-fitting bin and return the contents of any bins closed as a result."""
        if self._bitset >> size:
            free_space = self._least_free(size)
            contents = self._take(free_space)
        else:
            free_space, contents = self._capacity, []
        contents.append(item)
        if free_space == size:
            return [contents]
        self._by_free[free_space - size].append(contents)
        self._bitset |= 1 << (free_space - size)
        self._count += 1
        return [self._take(self._least_free(0))] if self._count > self._limit else []

    def close_all(self) -> list[list]:
        return [self._take(self._least_free(0)) for _ in range(self._count)]

    def _least_free(self, min_free_space: int) -> int:
        candidate_bits = self._bitset >> min_free_space
        return min_free_space + (candidate_bits & -candidate_bits).bit_length() - 1

    def _take(self, free_space: int) -> list:
        contents = self._by_free[free_space].pop()
        if not self._by_free[free_space]:
            self._bitset ^= 1 << free_space
        self._count -= 1
        return contents


def pack_sequences(
    docs: DataFrame,
    encoder: TextEncoder,
    length: int = 1024,
    open_sequences: int = 1024,
    look_ahead: int = 2048,
) -> DataFrame:
    """Return one row per packed sequence of at most `length` tokens, with `sequence_id`, token `ids` and `pieces`.

    Each piece has a `doc_id`, its index (`piece`) and `start` within that document, its `length`, and its `offset` in
    the sequence. Only documents longer than `length` are split; the first piece may be short and the rest are full.
    Pieces are buffered in groups of `look_ahead` and packed longest first, so short ones fill the gaps; a value of 1
    packs them in input order. Which pieces share a sequence depends on row order, so materialise the result before
    reusing it.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields only the end token.
    Other columns are ignored.
    """
    if min(length, open_sequences, look_ahead) < 1:
        raise ValueError("length, open_sequences and look_ahead must be positive")
    pack = partial(
        _pack_partition,
        encoder=encoder,
        length=length,
        limit=open_sequences,
        look_ahead=look_ahead,
    )
    sequences = map_batches(select_texts(docs), pack, _SEQUENCES_SCHEMA)
    return sequences.select(
        F.monotonically_increasing_id().alias("sequence_id"), "ids", "pieces"
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    length: int,
    limit: int,
    look_ahead: int,
) -> Iterator[Columns]:
    def iter_packed_sequences() -> Iterator[list[Piece]]:
        bins = OpenBins(length, limit)
        blocks = iter_text_blocks(batches, ENCODING_BLOCK_BYTES)
        for buffer in batched(
            (
                piece
                for block in blocks
                for piece in _split_into_pieces(block, encoder, length)
            ),
            look_ahead,
        ):
            for piece in sorted(buffer, key=lambda piece: -len(piece.ids)):
                yield from bins.place(piece, len(piece.ids))
        yield from bins.close_all()

    for sequences in batched(iter_packed_sequences(), 1 + _TOKENS_PER_BATCH // length):
        token_ids = np.concatenate(
            [piece.ids for pieces in sequences for piece in pieces]
        )
        offsets_by_sequence = [
            list(accumulate((len(piece.ids) for piece in pieces), initial=0))
            for pieces in sequences
        ]
        piece_metadata = [
            [
                (piece.doc_id, piece.number, piece.start, len(piece.ids), offset)
                for piece, offset in zip(pieces, offsets)
            ]
            for pieces, offsets in zip(sequences, offsets_by_sequence)
        ]
        yield {
            "ids": to_list_array(
                token_ids,
                lengths_to_offsets([offsets[-1] for offsets in offsets_by_sequence]),
            ),
            "pieces": piece_metadata,
        }


def _split_into_pieces(
    block: pa.RecordBatch, encoder: TextEncoder, length: int
) -> Iterator[Piece]:
    token_ids, offsets = encoder.encode(block["text"])
    for doc_id, doc_start, doc_end in zip(
        block["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
    ):
        start = doc_start
        for piece_index, end in enumerate(reversed(range(doc_end, doc_start, -length))):
            # Copy the slice; a view held by an open sequence would keep the whole block in memory.
            yield Piece(
                doc_id, piece_index, start - doc_start, token_ids[start:end].copy()
            )
            start = end
