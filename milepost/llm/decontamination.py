"""Detect benchmark items in documents using greedy string tiling, even when their passages are reordered.

A seed is a word n-gram of the minimum tile length. Documents are scanned once against a Bloom filter of the items'
seeds, and only the words around hits are retained. These excerpts are joined to items on seed, and each candidate
pair is tiled by repeatedly marking the longest common run of unmarked words in both (Wise, String Similarity via
Greedy String Tiling and Running Karp-Rabin Matching, 1993).

A document may quote an entire benchmark, so candidate items are joined to an excerpt in buckets of bounded size, and
each item is compared only with the parts of the excerpt that match its seeds.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.blocks import (
    Columns,
    to_list_array,
    map_batches,
    map_blocks,
    concat_ranges,
)
from milepost.llm.corpus import (
    content_id,
    join_results,
    broadcast_if_small,
    text_or_empty,
)
from milepost.llm.words import (
    GOLDEN_RATIO_64,
    to_characters,
    hash_runs,
    letters_and_digits,
    split_words,
)
from milepost.operators.joins import null_safe_join
from milepost.workspace import Snapshot, materialise

# Caps the Bloom filter at 32 MB. A saturated filter only adds false positives, which the join removes.
_MAX_FILTER_WORDS = 1 << 22
_FILTER_WORDS_PER_SEED = 8
# Bit offsets into a seed's hash. The six bits at each offset select one bit to set in the seed's filter word.
_FILTER_PROBES = (40, 46, 52, 58)
_WORDS_PER_BUCKET = 1 << 17
_MATCHES_SCHEMA = "content_id binary, item_id long, coverage double, spans array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class TilingConfig:
    """Match thresholds: tiles of at least `min_tile` words must cover at least `min_coverage` of an item's words."""

    min_tile: int = 4
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_tile < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "A tile needs a word, and min_coverage must be above 0 and at most 1"
            )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return one row per distinct text and matching item, with `content_id`, `item_id`, `coverage` and tile `spans`.

    `benchmark` must have `item_id` and `text` columns and can be any size. Words are runs of letters and digits,
    compared in lower case. Documents and items that are null, empty or shorter than the minimum tile never match.
    Duplicate items are counted once. Other columns are ignored.
    """
    distinct_items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty()
    ).distinct()
    item_schema = "item_id long, item_words array<long>, seeds array<long>"
    tokenized_items = map_blocks(
        distinct_items, partial(_tokenize_items, tiling=tiling), item_schema
    )
    with Snapshot(
        tokenized_items.withColumn("item", F.monotonically_increasing_id()),
        seeds=F.sum(F.size("seeds")),
    ) as items:
        seeds = items.rows.select("item", F.posexplode("seeds").alias("place", "seed"))
        scan_block = partial(
            _extract_excerpts,
            bloom=_build_bloom_filter(seeds, items.measures["seeds"] or 0),
            tiling=tiling,
        )
        excerpt_schema = "content_id binary, words array<long>, starts array<int>, ends array<int>, hits array<long>"
        raw_excerpts = map_blocks(
            docs.select(content_id(), text_or_empty()), scan_block, excerpt_schema
        )
        with Snapshot(raw_excerpts.dropDuplicates(["content_id"])) as excerpts:
            hits = excerpts.rows.select(
                "content_id", F.explode(F.array_distinct("hits")).alias("seed")
            )
            candidates = (
                hits.join(_prefix_filter_seeds(seeds, tiling), "seed")
                .select("content_id", "item")
                .distinct()
            )
            buckets = _bucket_candidates(
                candidates.join(items.rows.drop("seeds"), "item")
            ).join(excerpts.rows.drop("hits"), "content_id")
            return materialise(
                map_batches(
                    buckets,
                    partial(_match_candidate_buckets, tiling=tiling),
                    _MATCHES_SCHEMA,
                )
            )


def contamination(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the match count `n_items` for every row, regardless of its id.

    `item_id`, `coverage` and `spans` describe the item with the highest coverage, with ties broken by smallest id.
    For a clean document they are null, 0 and empty respectively.
    """
    best_match = F.min_by(
        F.struct("item_id", "coverage", "spans"),
        F.struct(-F.col("coverage"), "item_id", "spans"),
    )
    matches = find_benchmark_matches(docs, benchmark, tiling)
    match_summary = matches.groupBy("content_id").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    return join_results(
        docs.select("doc_id", "text"),
        broadcast_if_small(match_summary, F.size("best.spans")),
        "left",
    ).selectExpr(
        "doc.doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0) AS coverage",
        "coalesce(best.spans, array()) AS spans",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop rows whose text matches any benchmark item, preserving all columns."""
    contaminated_ids = (
        find_benchmark_matches(docs, benchmark, tiling).select("content_id").distinct()
    )
    return join_results(docs, broadcast_if_small(contaminated_ids), "left_anti").select(
        "doc.*"
    )


def find_greedy_tiles(
    item_words: np.ndarray, text_words: np.ndarray, min_tile: int
) -> Iterator[tuple[int, int, int]]:
    """Yield tiles as (item position, text position, length), longest first, with ties broken by earliest position."""
    item_hasher = _RollingHash(item_words)
    text_hasher = _RollingHash(text_words)

    def has_common_ngram(length: int) -> bool:
        return bool(
            np.isin(item_hasher.hashed(length)[1], text_hasher.hashed(length)[1]).any()
        )

    max_length = min(len(item_words), len(text_words))
    while max_length >= min_tile and has_common_ngram(min_tile):
        length = min_tile
        while length < max_length:
            mid = (length + max_length + 1) // 2
            length, max_length = (
                (mid, max_length) if has_common_ngram(mid) else (length, mid - 1)
            )
        text_positions, text_hashes = text_hasher.hashed(length)
        item_positions, item_hashes = item_hasher.hashed(length)
        for ngram_idx in np.flatnonzero(np.isin(item_hashes, text_hashes)):
            item_slice = slice(
                item_positions[ngram_idx], item_positions[ngram_idx] + length
            )
            for text_pos in text_positions[text_hashes == item_hashes[ngram_idx]]:
                text_slice = slice(text_pos, text_pos + length)
                if item_hasher.marked[item_slice].any():
                    break
                if not text_hasher.marked[text_slice].any() and np.array_equal(
                    item_words[item_slice], text_words[text_slice]
                ):
                    item_hasher.marked[item_slice] = text_hasher.marked[text_slice] = (
                        True
                    )
                    yield int(item_slice.start), int(text_pos), length
        max_length = length - 1


class _RollingHash:
    """Karp-Rabin prefix sums of a word sequence, for hashing any n-gram in constant time."""

    def __init__(self, words: np.ndarray):
        self.marked = np.zeros(len(words), bool)
        self._sums = np.cumulative_sum(
            words * np.cumprod(np.full(len(words), GOLDEN_RATIO_64)),
            include_initial=True,
        )
        self._inverse_powers = np.cumprod(
            np.full(len(words), pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64)
        )

    def hashed(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of all n-grams of the given length that contain no marked words."""
        marked_counts = np.cumulative_sum(self.marked, include_initial=True)
        positions = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return (
            positions,
            (self._sums[positions + length] - self._sums[positions])
            * self._inverse_powers[positions],
        )


class ExcerptIndex:
    """Seed index over an excerpt, so the cost of tiling an item scales with their overlap, not the excerpt length."""

    def __init__(self, words: np.ndarray, min_tile: int):
        self._words, self._min_tile = words, min_tile
        _, seeds = _RollingHash(words).hashed(min_tile)
        self._places = np.argsort(seeds)
        self._seeds = seeds[self._places]

    def tiles(self, item_words: np.ndarray) -> list[tuple[int, int, int]]:
        """Return the same tiles as running `find_greedy_tiles` on the full excerpt."""
        starts, lengths = self._stretches(item_words)
        positions = concat_ranges(starts, lengths + 1)
        shared_words = self._words.take(positions, mode="clip")
        shared_words[np.cumsum(lengths + 1) - 1] = 0
        return [
            (item_pos, int(positions[shared_pos]), length)
            for item_pos, shared_pos, length in find_greedy_tiles(
                item_words, shared_words, self._min_tile
            )
        ]

    def _stretches(self, item_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of the excerpt segments covered by the item's seeds.

        Ties go to the earliest match, so duplicates of a segment can be capped at the item's maximum tile count.
        """
        seeds = np.unique(_RollingHash(item_words).hashed(self._min_tile)[1])
        left, right = (
            np.searchsorted(self._seeds, seeds, side) for side in ("left", "right")
        )
        hits = np.sort(self._places[concat_ranges(left, right - left)])
        starts = hits[np.diff(hits, prepend=-np.inf) > self._min_tile]
        lengths = (
            hits[np.diff(hits, append=np.inf) > self._min_tile]
            + self._min_tile
            - starts
        )

        digests = hash_runs(self._words[concat_ranges(starts, lengths)], lengths)
        order = np.argsort(digests, stable=True)
        duplicate_ranks = np.arange(len(order)) - np.searchsorted(
            digests[order], digests[order]
        )
        selected_indices = np.sort(
            order[duplicate_ranks < len(item_words) // self._min_tile]
        )
        return starts[selected_indices], lengths[selected_indices]


def _tokenize_items(block: pa.RecordBatch, tiling: TilingConfig) -> Columns:
    words = split_words(to_characters(block["text"]), letters_and_digits)
    ngram_hashes, is_complete = words.windows(tiling.min_tile)
    seeds = to_list_array(
        ngram_hashes[is_complete],
        np.searchsorted(np.flatnonzero(is_complete), words.bounds),
    )
    return {
        "item_id": block["item_id"],
        "item_words": to_list_array(words.hashes, words.bounds),
        "seeds": seeds,
    }


def _build_bloom_filter(seeds: DataFrame, n_seeds: int) -> Broadcast:
    filter_size = min(
        _MAX_FILTER_WORDS, 1 << (n_seeds * _FILTER_WORDS_PER_SEED).bit_length()
    )
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {probe}) & 63))"
        for probe in _FILTER_PROBES
    )
    bitmasks = seeds.groupBy(F.pmod("seed", F.lit(filter_size)).alias("word")).agg(
        F.bit_or(F.expr(bitmask_expr)).alias("bits")
    )
    filter_words = bitmasks.toArrow()
    bloom = np.zeros(filter_size, np.uint64)
    bloom[filter_words["word"].to_numpy()] = (
        filter_words["bits"].to_numpy().view(np.uint64)
    )
    return seeds.sparkSession.sparkContext.broadcast(bloom)


def _extract_excerpts(
    block: pa.RecordBatch, bloom: Broadcast, tiling: TilingConfig
) -> Columns:
    """Extract the words covered by Bloom filter hits, dropping texts with no hits.

    Each segment ends with a sentinel 0 that matches no word.
    """
    characters = to_characters(block["text"])
    words = split_words(characters, letters_and_digits)
    ngram_hashes, is_complete = words.windows(tiling.min_tile)
    filter_words = bloom.value[(ngram_hashes & (len(bloom.value) - 1)).view(np.int64)]
    hits = np.flatnonzero(is_complete & (filter_words != 0))
    for probe in _FILTER_PROBES:
        hits = hits[filter_words[hits] >> (ngram_hashes[hits] >> probe & 63) & 1 == 1]

    is_covered = np.zeros(len(ngram_hashes), bool)
    is_covered[hits[:, None] + np.arange(tiling.min_tile)] = True
    excerpt_indices = np.flatnonzero(is_covered | np.roll(is_covered, 1))
    offsets = np.searchsorted(excerpt_indices, words.bounds)
    hit_offsets = np.searchsorted(hits, words.bounds)
    text_starts = np.repeat(characters.bounds[:-1], np.diff(offsets))
    columns = {
        "content_id": block["content_id"],
        "words": to_list_array(
            words.hashes[excerpt_indices] * is_covered[excerpt_indices], offsets
        ),
        "starts": to_list_array(words.starts[excerpt_indices] - text_starts, offsets),
        "ends": to_list_array(words.ends[excerpt_indices] - text_starts, offsets),
        "hits": to_list_array(ngram_hashes[hits], hit_offsets),
    }
    return {
        name: column.filter(np.diff(hit_offsets) > 0)
        for name, column in columns.items()
    }


def _prefix_filter_seeds(seeds: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Select a subset of each item's seeds such that any matching document must contain at least one.

    The most frequent seeds are skipped as long as their combined coverage stays below `min_coverage`. This prevents
    a template shared by many questions from pairing each of them with every document that contains the template.
    """

    def select_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            seed_lists = []
            for item_seeds in batch["ranked"].to_pylist():
                covered_positions = set()
                n_words = len(item_seeds) + tiling.min_tile - 1
                for n_skipped, seed in enumerate(item_seeds):
                    covered_positions.update(
                        range(seed["place"], seed["place"] + tiling.min_tile)
                    )
                    if len(covered_positions) / n_words >= tiling.min_coverage:
                        seed_lists.append(
                            [entry["seed"] for entry in item_seeds[n_skipped:]]
                        )
                        break
            yield {"item": batch["item"], "seeds": seed_lists}

    seeds_with_counts = null_safe_join(seeds, seeds.groupBy("seed").count(), ["seed"])
    seeds_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "place", "seed")), asc=False
    )
    ranked_seeds = seeds_with_counts.groupBy("item").agg(
        seeds_by_frequency.alias("ranked")
    )
    selected_seeds = map_batches(
        ranked_seeds, select_seeds, "item long, seeds array<long>"
    )
    return selected_seeds.select(
        "item", F.explode(F.array_distinct("seeds")).alias("seed")
    )


def _bucket_candidates(candidates: DataFrame) -> DataFrame:
    """Group each text's candidate `items` into buckets of bounded word count, one row per bucket."""
    cumulative_words = F.sum(F.size("item_words")).over(
        Window.partitionBy("content_id").orderBy("item")
    )
    bucketed = candidates.withColumn(
        "lot", F.floor(cumulative_words / _WORDS_PER_BUCKET)
    )
    return bucketed.groupBy("content_id", "lot").agg(
        F.collect_list(F.struct("item_id", "item_words")).alias("items")
    )


def _match_candidate_buckets(
    batches: Iterator[pa.RecordBatch], tiling: TilingConfig
) -> Iterator[Columns]:
    for batch in batches:
        row_indices = []
        item_ids = []
        coverages = []
        spans = []
        for row_idx in range(len(batch)):
            words, starts, ends = (
                batch[name][row_idx].values.to_numpy()
                for name in ("words", "starts", "ends")
            )
            excerpt_index = ExcerptIndex(words.view(np.uint64), tiling.min_tile)
            for item in batch["items"][row_idx]:
                item_words = item["item_words"].values.to_numpy().view(np.uint64)
                tiles = excerpt_index.tiles(item_words)
                coverage = sum(length for _, _, length in tiles) / len(item_words)
                if coverage >= tiling.min_coverage:
                    row_indices.append(row_idx)
                    item_ids.append(item["item_id"].as_py())
                    coverages.append(coverage)
                    spans.append(
                        sorted(
                            (starts[pos], ends[pos + length - 1])
                            for _, pos, length in tiles
                        )
                    )
        content_ids = batch["content_id"].take(pa.array(row_indices, pa.int64()))
        yield {
            "content_id": content_ids,
            "item_id": item_ids,
            "coverage": coverages,
            "spans": spans,
        }
