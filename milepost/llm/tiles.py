"""Tiled pairwise comparison within arbitrarily large groups, and connected components over the resulting links.

Each group is hash-partitioned into parts, and each pair of parts forms a bounded-size tile that any task can process.
Tiles never emit individual pairs, only one row per linked member with its link count and one connected member.

A node is a distinct value, such as a vector or a set, that represents all rows with that value. `copies` counts them.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.graphs import connected_components
from milepost.operators.joins import null_safe_join
from milepost.workspace import Snapshot, materialise

# Takes two arrays of tile row indices and a mask of the pairs to compare. Returns the row indices of the linked pairs.
Comparator = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]

_STRIP_ROWS = 256


def assign_tiles(
    members: DataFrame,
    group_cols: Sequence[str],
    weight: Column,
    passive: Column | None = None,
) -> DataFrame:
    """Replicate each member to every tile it belongs to within its group. Requires a `node` column.

    `weight` is the fraction of a part's capacity that a member uses. `passive` members go into separate parts and are
    compared with active members but not with each other. Single-member groups get no tile. `members` is scanned twice.
    """
    members = members.withColumn(
        "passive", F.lit(False) if passive is None else passive
    )

    def count_parts(condition: Column) -> Column:
        return F.least(F.count_if(condition), F.ceil(F.sum(F.when(condition, weight))))

    group_sizes = members.groupBy(*group_cols).agg(
        F.count("*").alias("members"),
        count_parts(~F.col("passive")).alias("active_parts"),
        count_parts(F.col("passive")).alias("passive_parts"),
    )
    part_expr = "IF(passive, active_parts + pmod(xxhash64(node), passive_parts), pmod(xxhash64(node), active_parts))"
    other_parts_expr = "sequence(0L, active_parts + IF(passive, 0, passive_parts) - 1)"
    joined = null_safe_join(
        members, group_sizes.where("members > 1 AND active_parts > 0"), group_cols
    )
    paired = joined.select(
        *members.columns,
        F.expr(part_expr).alias("part"),
        F.explode(F.expr(other_parts_expr)).alias("other"),
    )
    tile_cols = {
        "low_part": F.least("part", "other"),
        "high_part": F.greatest("part", "other"),
    }
    return paired.withColumns(tile_cols).drop("passive", "other")


def link_tiles(
    tiles: DataFrame,
    group_cols: Sequence[str],
    make_comparator: Callable[[pa.Table], Comparator],
) -> DataFrame:
    """Compare each pair in a group once and return one row per tile and linked `node`.

    `links` counts the rows the node links to. `neighbour` is the representative shared by all nodes connected within
    the tile, and belongs to the lower of the tile's two parts.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("part")
        node, copies, part = (
            tile[name].to_numpy() for name in ("node", "copies", "part")
        )
        low = tile["low_part"][0].as_py()
        high = tile["high_part"][0].as_py()
        left = np.flatnonzero(part == low)
        right = np.flatnonzero(part == high)
        compare = make_comparator(tile)
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for offset in range(0, len(left), _STRIP_ROWS):
            left_rows = left[offset : offset + _STRIP_ROWS]
            right_rows = right[offset:] if low == high else right
            src, dst = compare(
                left_rows, right_rows, (left_rows[:, None] < right_rows) | (low != high)
            )
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            roots = _union_components(roots, src, dst)
        is_linked = link_counts > 0
        return pa.table(
            {
                "node": node[is_linked],
                "links": link_counts[is_linked],
                "neighbour": node[roots[is_linked]],
            }
        )

    return tiles.groupBy(*group_cols, "low_part", "high_part").applyInArrow(
        link_tile, "node long, links long, neighbour long"
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Apply union-find to the given edges and return the smallest row index in each row's component."""
    while (needs_merge := roots[src] != roots[dst]).any():
        src = roots[src[needs_merge]]
        dst = roots[dst[needs_merge]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots


def assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add `component_id` and the per-row link count `n_links` to each node. Requires `copies` and `least_id`."""
    with Snapshot(links) as snapshot:
        components = connected_components(snapshot.rows.select("node", "neighbour"))
        linked_nodes = (
            snapshot.rows.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(components, "node", "left")
        )
        with_counts = nodes.join(linked_nodes, "node", "left").withColumns(
            {
                "n_links": F.expr("coalesce(links, 0) + copies - 1"),
                "component": F.coalesce("component", "node"),
            }
        )
        labelled = materialise(with_counts.drop("links"))
    component_ids = labelled.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return null_safe_join(labelled, component_ids, ["component"]).drop(
        "component", "copies", "least_id"
    )
