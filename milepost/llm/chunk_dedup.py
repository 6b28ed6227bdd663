"""Deduplicate passages across documents using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk boundary is placed wherever the hash is the minimum of a
sliding window. Boundaries therefore depend only on nearby characters, so an insertion affects only those around it.
Unlike testing the hash against a mask, this guarantees a boundary in every window, so a sufficiently long duplicate
passage is always detected. Chunks are compared by 64-bit digests.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.blocks import (
    Columns,
    to_list_array,
    lengths_to_offsets,
    map_blocks,
    concat_ranges,
)
from milepost.llm.corpus import (
    content_id,
    join_results,
    broadcast_if_small,
    select_texts,
)
from milepost.llm.spans import covered_length, merge_spans, replace_spans
from milepost.llm.words import to_characters, hash_runs, mix64
from milepost.operators.joins import null_safe_join
from milepost.workspace import Snapshot

GEAR = mix64(np.arange(251)).astype(np.uint32)
# Each step shifts the 32-bit hash by two bits, so it depends only on the last 16 characters.
GEAR_SHIFT = 2
GEAR_MEMORY = 32 // GEAR_SHIFT


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking and duplicate passage detection.

    Chunks average about `window` / 2 characters. Adjacent duplicate chunks count as a passage when they total at
    least `min_passage` characters.

    Up to `window` + 16 characters at the start of a duplicate passage and `window` at its end fall in chunks that
    extend beyond it, and are not removed. The defaults detect every passage of 264 characters, and most of 180.
    """

    window: int = 64
    min_passage: int = 120

    def __post_init__(self) -> None:
        if self.window < 2:
            raise ValueError("A window needs at least two positions")


def remove_repeated_passages(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove from each document the passages that also appear in a document with a smaller id.

    Returns one row per input row with `doc_id`, `shared_chars` (characters in passages shared with any other
    document), `removed_chars`, `removed_spans` and the remaining `text`.

    Null texts, empty texts and repeats within a document are left unchanged. Rows with the same id are treated as one
    document and are not deduplicated against each other. Rows with a null id sort last and never cause removals from
    other rows. Other columns are ignored.
    """
    chunk_schema = (
        "doc_id long, content_id binary, digests array<long>, ends array<int>"
    )
    chunked_docs = map_blocks(
        select_texts(docs, content_id()),
        partial(_chunk_block, window=config.window),
        chunk_schema,
    )
    with Snapshot(
        chunked_docs.withColumn("row", F.monotonically_increasing_id())
    ) as snapshot:
        passages = _find_duplicate_passages(snapshot.rows, config.min_passage)
        doc_passages = passages.join(
            snapshot.rows.select("row", "doc_id", "content_id"), "row"
        ).drop("row")
        results = broadcast_if_small(
            doc_passages.dropDuplicates(["doc_id", "content_id"]), 1 + F.size("removed")
        )
    return join_results(docs.select("doc_id", "text"), results, "left").select(
        "doc.doc_id",
        F.coalesce("shared_chars", F.lit(0)).alias("shared_chars"),
        covered_length(F.col("removed")).alias("removed_chars"),
        F.coalesce("removed", F.array()).alias("removed_spans"),
        replace_spans(F.col("doc.text"), F.col("removed"), "").alias("text"),
    )


def _find_duplicate_passages(chunked_docs: DataFrame, min_passage: int) -> DataFrame:
    def merge_into_passages(spans: Column) -> Column:
        return F.filter(
            merge_spans(spans), lambda span: span["end"] - span["start"] >= min_passage
        )

    starts = F.slice(F.array_prepend("ends", 0), 1, F.size("ends"))
    chunk_structs = F.arrays_zip(
        F.col("digests").alias("digest"),
        starts.alias("start"),
        F.col("ends").alias("end"),
    )
    chunks = chunked_docs.select("row", "doc_id", F.inline(chunk_structs))
    doc_id_ranges = chunks.groupBy("digest").agg(
        F.min("doc_id").alias("first"),
        F.max(F.coalesce("doc_id", F.lit(2**63 - 1))).alias("last"),
    )
    duplicate_chunks = null_safe_join(
        chunks, doc_id_ranges.where("first < last").drop("last"), ["digest"]
    )
    chunk_span = F.struct(
        "start", "end", (~F.equal_null("doc_id", "first")).alias("later")
    )
    duplicates_by_row = duplicate_chunks.groupBy("row").agg(
        F.collect_list(chunk_span).alias("chunks")
    )
    return duplicates_by_row.select(
        "row",
        covered_length(merge_into_passages(F.col("chunks"))).alias("shared_chars"),
        merge_into_passages(F.filter("chunks", lambda span: span["later"])).alias(
            "removed"
        ),
    ).where("shared_chars > 0")


def gear_hashes(code_points: np.ndarray) -> np.ndarray:
    """Compute the rolling hash `hash = (hash << GEAR_SHIFT) + gear(character)` at every position, vectorised."""
    hashes, width = GEAR[code_points % len(GEAR)], 1
    while width < GEAR_MEMORY:
        hashes[width:] += hashes[:-width] << (width * GEAR_SHIFT)
        width *= 2
    return hashes


def chunk_texts(texts: pa.Array, window: int) -> tuple[pa.ListArray, pa.ListArray]:
    """Split each text into chunks and return their digests and end offsets."""
    characters = to_characters(texts)
    code_points = np.delete(characters.points, characters.bounds[1:] - 1)
    lengths = np.diff(characters.bounds) - 1
    offsets = lengths_to_offsets(lengths)

    # Zero-pad each text so its chunk boundaries do not depend on adjacent texts in the block.
    padding = window + GEAR_MEMORY
    positions = concat_ranges(
        offsets[:-1] + padding * np.arange(1, len(offsets)), lengths
    )
    padded = np.zeros(offsets[-1] + padding * len(offsets), np.uint32)
    padded[positions] = code_points
    hashes = gear_hashes(padded)
    rolling_min = np.pad(_rolling_extreme(np.minimum, hashes, window), window - 1)
    boundaries = np.flatnonzero(
        (hashes == _rolling_extreme(np.maximum, rolling_min, window))[positions]
    )

    is_end = np.zeros(len(code_points) + 1, bool)
    boundary_keys = (np.searchsorted(offsets, boundaries, side="right") << 32) + hashes[
        positions[boundaries]
    ]
    is_end[
        _downsample_periodic_boundaries(boundaries, boundary_keys, window // 2) + 1
    ] = is_end[offsets] = True
    ends = np.flatnonzero(is_end[1:]) + 1

    chunk_offsets = np.searchsorted(ends, offsets, side="right")
    digests = hash_runs(code_points + 1, np.diff(ends, prepend=0))
    return to_list_array(digests, chunk_offsets), to_list_array(
        ends - np.repeat(offsets[:-1], np.diff(chunk_offsets)), chunk_offsets
    )


def _downsample_periodic_boundaries(
    boundaries: np.ndarray, boundary_keys: np.ndarray, target_size: int
) -> np.ndarray:
    """Keep about one boundary per `target_size` characters in periodic text.

    A short repeating pattern produces a boundary with the same key in every period.
    """
    indices = np.arange(len(boundaries))
    run_starts = np.maximum.accumulate(
        np.where(np.diff(boundary_keys, prepend=0), indices, 0)
    )
    periods_per_chunk = np.maximum(1, target_size // np.diff(boundaries, prepend=-1))
    return boundaries[(indices - run_starts) % periods_per_chunk == 0]


def _rolling_extreme(reducer: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """Return the rolling minimum or maximum over `window` consecutive values."""
    width = 1
    while width < window:
        step = min(width, window - width)
        values = reducer(values[:-step], values[step:])
        width = width + step
    return values


def _chunk_block(block: pa.RecordBatch, window: int) -> Columns:
    digests, ends = chunk_texts(block["text"], window)
    return {
        "doc_id": block["doc_id"],
        "content_id": block["content_id"],
        "digests": digests,
        "ends": ends,
    }
