"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

Each shingle flips one bit of its set's sketch. Shingles common to two sets cancel out, so the Hamming distance between
two sketches is at most the size of the sets' symmetric difference. If the threshold allows a difference of d, the
sketches of a matching pair differ in at most d blocks: any d + 1 blocks of one include at least one block of the other.

1. Group sets into size bands, each with its own block count. A band's sketch is sparse and very wide, and each block
   is identified by a key, the XOR of its set bit positions.
2. Prune sets with more than d keys that appear in no other set, as they cannot match. This removes most of a corpus.
3. Group the remaining sets by their d + 1 rarest keys, so that boilerplate text generates few candidate pairs.
4. Filter candidate pairs by the Hamming distance of compact sketches, then verify them against their shingles.
5. If a candidate group exceeds one tile, first compare its most typical set (the pivot) with the rest. Sets that match
   the pivot are already connected and need no pairwise comparison, so large near-duplicate clusters take linear time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.blocks import (
    Columns,
    flatten_list_array,
    map_blocks,
    concat_ranges,
    iter_text_blocks,
)
from milepost.llm.corpus import (
    content_id,
    join_results,
    broadcast_if_small,
    select_texts,
)
from milepost.llm.tiles import Comparator, assign_components, assign_tiles, link_tiles
from milepost.llm.words import between_spaces, to_characters, mix64, split_words
from milepost.operators.joins import null_safe_join
from milepost.workspace import Snapshot, materialise

_SHINGLES_PER_TILE_SIDE = 500_000
_SKETCH_SCHEMA = """
    doc_id long, content_id binary, n_shingles long, set_digest binary,
    sketches array<struct<band: int, slack: int, keys: array<long>>>
"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of `words`-word shingles have a Jaccard similarity of at least `percent` / 100."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must lie between 1 and 100"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes. A text with too few words forms one shingle."""
        words = split_words(to_characters(texts), between_spaces)
        window_hashes, _ = words.windows(self.words)
        for start, end in pairwise(words.bounds.tolist()):
            shingles = np.sort(
                window_hashes[start : min(end, max(start + 1, end - self.words + 1))]
            )
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )

    def slack(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any matching set."""
        return size * (100 - self.percent) // self.percent

    def sketches(self, shingles: np.ndarray) -> Iterator[dict]:
        """Yield the set's keys for each band that could hold the smaller set of a match. Band b ends below 2 ** b."""
        size = len(shingles)
        min_match_size = -(-size * self.percent // 100)
        for band in range(min_match_size.bit_length(), size.bit_length() + 1):
            band_slack = self.slack(2**band - 1)
            if slack := min(self.slack(size), band_slack):
                # Using more than slack + 1 blocks lets a set skip its most frequent keys.
                keys = _block_keys(shingles, band, band_slack * 5 // 4 + 8, slack + 1)
                yield {"band": band, "slack": slack, "keys": keys.view(np.int64)}


def _block_keys(
    shingles: np.ndarray, band: int, num_blocks: int, min_keys: int
) -> np.ndarray:
    """Return the keys of non-empty blocks. Empty blocks are common to many sets, so they only pad to `min_keys`."""
    parity = np.zeros(num_blocks, np.uint64)
    np.bitwise_xor.at(
        parity, ((shingles >> 32) * num_blocks >> 32).view(np.int64), shingles
    )
    keys = parity ^ mix64(np.arange(num_blocks) + (band << 32))
    non_empty_keys = keys[parity != 0]
    return np.concatenate(
        [non_empty_keys, keys[parity == 0][: max(0, min_keys - len(non_empty_keys))]]
    )


def build_parity_sketches(
    shingles: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Build parity sketches for concatenated sets, as one column of `width` 64-bit words per set."""
    sketches = np.zeros((width, len(sizes)), np.uint64)
    indices = ((shingles >> 6) % width).view(np.int64), np.repeat(
        np.arange(len(sizes)), sizes
    )
    np.bitwise_xor.at(sketches, indices, np.uint64(1) << (shingles & 63))
    return sketches


def similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
    tile_side: int = 1024,
) -> DataFrame:
    """Cluster similar documents, returning `doc_id`, `n_shingles`, `component_id` and `content_id` for every row.

    `component_id` is the minimum id in the connected component. `count_links` adds `n_links`, the number of other
    rows that a row matches directly. This requires comparing every candidate pair, so it disables step 5 (pivots).

    Words are split on ASCII whitespace and compared with A to Z lowercased; shingles are compared by 64-bit hashes.
    Identical sets are deduplicated before the join, which runs in tiles of at most about `tile_side` sets per side.

    A text that is null or has no words has no shingles and matches nothing. Duplicate rows count as copies. Matching
    uses only the text, not the id; null ids are ignored when choosing `component_id`. Other columns are ignored.
    """
    texts = select_texts(docs, content_id())
    sketched = map_blocks(
        texts, partial(_sketch_block, similarity=similarity), _SKETCH_SCHEMA
    )
    with Snapshot(
        sketched.withColumn("row", F.monotonically_increasing_id())
    ) as snapshot:
        non_empty = snapshot.rows.where("n_shingles > 0").drop("sketches")
        distinct_sets = non_empty.groupBy("set_digest").agg(
            F.min("row").alias("node"),
            F.count("*").alias("copies"),
            F.min("doc_id").alias("least_id"),
        )
        with_node_ids = null_safe_join(non_empty, distinct_sets, ["set_digest"])
        empty_docs = snapshot.rows.where("n_shingles = 0").drop("sketches")
        rows = materialise(
            with_node_ids.unionByName(empty_docs, allowMissingColumns=True).drop(
                "set_digest"
            )
        )
        deduped = snapshot.rows.join(
            broadcast_if_small(rows.where("row <> node").select("row")),
            "row",
            "left_anti",
        )
        candidates = Snapshot(
            _find_candidate_groups(
                deduped.select(F.col("row").alias("node"), F.inline("sketches"))
            )
        )

    nodes = rows.where("row = node")
    with candidates, Snapshot(
        _fetch_texts(texts, nodes, candidates.rows)
    ) as candidate_texts:
        edges = _verify_candidate_edges(
            candidate_texts.rows, similarity, count_links, tile_side
        )
        components = assign_components(
            nodes.select("node", "copies", "least_id"), edges
        )
    clustered = null_safe_join(rows.where("n_shingles > 0"), components, ["node"])
    singletons = rows.where("n_shingles = 0").withColumns(
        {"n_links": F.expr("0L"), "component_id": F.col("doc_id")}
    )
    columns = [
        "doc_id",
        "n_shingles",
        "component_id",
        "content_id",
        *(["n_links"] if count_links else []),
    ]
    return clustered.unionByName(singletons).select(*columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each component, plus every row without words, preserving all columns.

    If that document has duplicates with the same id and text, one row is kept. If different texts in a component
    share that id, or none of them has an id, one row is kept for each of those texts.
    """
    non_empty = similar_documents(docs, similarity).where("n_shingles > 0")
    keep_flags = non_empty.groupBy("doc_id", "content_id").agg(
        F.bool_or(F.equal_null("doc_id", "component_id")).alias("stays"),
        F.count("*").alias("rows"),
    )
    duplicates = broadcast_if_small(keep_flags.where("NOT stays OR rows > 1"))
    deduped = join_results(docs, duplicates, "left_anti").select("doc")
    if not duplicates.where("stays").isEmpty():
        exact_duplicates = join_results(
            docs, duplicates.where("stays"), "left_semi"
        ).groupBy("doc.doc_id", "doc.text")
        deduped = deduped.unionByName(
            exact_duplicates.agg(F.min_by("doc", F.to_json("doc")).alias("doc")).select(
                "doc"
            )
        )
    return deduped.select("doc.*")


def _sketch_block(block: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    shingle_sets = list(similarity.shingle_sets(block["text"]))
    return {
        "doc_id": block["doc_id"],
        "content_id": block["content_id"],
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "set_digest": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ],
        "sketches": [list(similarity.sketches(shingles)) for shingles in shingle_sets],
    }


def _find_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return each candidate `node` with the `hosts` (group ids) of its rarest keys. Matching nodes share a host.

    A key's host is the minimum node with that key. Near-duplicates share many keys but few hosts, so grouping by host
    instead of by key limits fan-out. `typical` scores a node by the total frequency of its rarest shared keys.
    """

    def explode_keys(df: DataFrame) -> DataFrame:
        return df.select("node", "band", "slack", F.explode("keys").alias("key"))

    def compute_key_stats(keys: DataFrame) -> DataFrame:
        return keys.groupBy("key", "band").agg(
            F.count("*").alias("holders"), F.min("node").alias("host")
        )

    unique_key_counts = (
        compute_key_stats(explode_keys(sketches))
        .where("holders = 1")
        .groupBy(F.col("host").alias("node"), "band")
        .count()
    )
    with_counts = sketches.select("node", "band", "slack").join(
        unique_key_counts, ["node", "band"], "left"
    )
    candidates = broadcast_if_small(
        with_counts.where("coalesce(count, 0) <= slack").select("node", "band")
    )

    keys = explode_keys(sketches.join(candidates, ["node", "band"]))
    grouped = null_safe_join(keys, compute_key_stats(keys), ["key", "band"]).groupBy(
        "node", "band", "slack"
    )
    sorted_keys = F.sort_array(F.collect_list(F.struct("holders", "key", "host")))
    rarest = grouped.agg(
        F.slice(sorted_keys, 1, F.col("slack") + 1).alias("rarest")
    ).select("node", F.inline("rarest"))
    total_frequency = F.sum("holders").alias("typical")
    return (
        rarest.where("holders > 1")
        .groupBy("node")
        .agg(F.collect_set("host").alias("hosts"), total_frequency)
    )


def _fetch_texts(
    texts: DataFrame, nodes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Join the few candidate nodes back to their texts. Shingles are not stored, so each tile recomputes them."""
    lookup = nodes.join(candidates, "node", "left_semi").select(
        "doc_id", "content_id", "node", "copies", "n_shingles"
    )
    joined = join_results(texts.drop("content_id"), broadcast_if_small(lookup), "inner")
    return (
        joined.select("node", "copies", "n_shingles", "doc.text")
        .dropDuplicates(["node"])
        .join(candidates, "node")
    )


def _verify_candidate_edges(
    candidates: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    tile_side: int,
) -> DataFrame:
    load = F.greatest(
        F.lit(1 / tile_side), F.col("n_shingles") / _SHINGLES_PER_TILE_SIDE
    )

    def find_edges(
        members: DataFrame, passive: Column | None = None, once: bool = True
    ) -> DataFrame:
        tiles = assign_tiles(members, ["host"], load, passive).join(
            candidates.drop("n_shingles", "typical"), "node"
        )
        return link_tiles(
            tiles,
            ["host"],
            partial(_make_jaccard_comparator, similarity=similarity, once=once),
        )

    members = candidates.select(
        "node", "n_shingles", "typical", F.explode("hosts").alias("host")
    )
    if count_links:
        return find_edges(members)
    pivot = F.max_by("node", F.struct("typical", "node")).alias("pivot")
    with Snapshot(
        members.groupBy("host").agg(pivot, F.sum(load).alias("load")).where("load > 1")
    ) as oversized_groups:
        if oversized_groups.is_empty:
            return find_edges(members)
        members = materialise(
            members.join(oversized_groups.rows.drop("load"), "host", "left")
        )

    # Each tile in this pass has a single pivot, so it is the `neighbour` of every node matched in that tile.
    pivot_edges = materialise(
        find_edges(
            members.where("pivot IS NOT NULL"),
            passive=F.expr("node <> pivot"),
            once=False,
        )
    )
    matched = pivot_edges.select(
        "node", F.col("neighbour").alias("pivot"), F.lit(True).alias("is_settled")
    ).distinct()
    return pivot_edges.union(
        find_edges(
            members.join(matched, ["node", "pivot"], "left"),
            passive=F.isnotnull("is_settled"),
        )
    )


def _make_jaccard_comparator(
    tile: pa.Table, similarity: SimilarityConfig, once: bool
) -> Comparator:
    """Build a tile's comparator. With `once`, a pair that shares several hosts is emitted only for the minimum one."""
    blocks = iter_text_blocks(tile.to_batches())
    shingles = np.concatenate(
        [
            hashes
            for block in blocks
            for hashes in similarity.shingle_sets(block["text"])
        ]
    )
    sizes = tile["n_shingles"].to_numpy()
    starts = np.cumsum(sizes) - sizes
    # Unrelated sketches differ in half their bits, which at this width is twice the maximum distance for a match.
    sketches = build_parity_sketches(
        shingles, sizes, width=1 + similarity.slack(int(sizes.max())) // 16
    )
    vocabulary, shingle_ids = np.unique(shingles, return_inverse=True)
    hosts, host_offsets = flatten_list_array(tile["hosts"])
    unique_hosts, host_ids = np.unique(hosts, return_inverse=True)
    earlier_host_mask = once & (unique_hosts < tile["host"][0].as_py())
    shingle_mask = np.ones(len(vocabulary), bool)

    def meets_threshold(difference: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return difference * (100 + similarity.percent) <= total_size * (
            100 - similarity.percent
        )

    def compare(
        rows: np.ndarray, other_rows: np.ndarray, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        distance = np.zeros(pair_mask.shape, np.int64)
        for word in sketches:
            distance += np.bitwise_count(word[rows, None] ^ word[other_rows])
        matches = pair_mask & meets_threshold(
            distance, sizes[rows, None] + sizes[other_rows]
        )
        for i in np.flatnonzero(matches.any(axis=1)):
            row, columns = rows[i], np.flatnonzero(matches[i])
            host_overlap = _intersection_sizes(
                host_ids,
                host_offsets[:-1],
                np.diff(host_offsets),
                row,
                other_rows[columns],
                earlier_host_mask,
            )
            matches[i], columns = False, columns[host_overlap == 0]
            shingle_overlap = _intersection_sizes(
                shingle_ids, starts, sizes, row, other_rows[columns], shingle_mask
            )
            total_size = sizes[row] + sizes[other_rows[columns]]
            matches[i, columns] = meets_threshold(
                total_size - 2 * shingle_overlap, total_size
            )
        i, j = np.nonzero(matches)
        return rows[i], other_rows[j]

    return compare


def _intersection_sizes(
    element_ids: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    row: int,
    other_rows: np.ndarray,
    mask: np.ndarray,
) -> np.ndarray:
    """Count the elements selected by `mask` that set `row` shares with each of `other_rows`. Sets must be non-empty."""
    in_row = np.zeros(len(mask), bool)
    in_row[element_ids[starts[row] : starts[row] + sizes[row]]] = True
    is_shared = (in_row & mask)[
        element_ids[concat_ranges(starts[other_rows], sizes[other_rows])]
    ]
    return np.add.reduceat(
        is_shared, np.cumsum(sizes[other_rows]) - sizes[other_rows], dtype=np.int64
    )
