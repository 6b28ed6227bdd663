"""Graph algorithms whose iteration count grows logarithmically with path length."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import null_safe_join
from milepost.workspace import Snapshot

# Each extra hop costs one join, which is cheaper than the fraction of an iteration it saves.
_HOPS_PER_PASS = 3


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node of an undirected graph, given as a two-column edge list, with its minimum reachable node.

    The result has the columns `node` and `component`. Nodes that are their own label are omitted.

    Alternating large-star and small-star steps (Kiveris et al., Connected Components in MapReduce and Beyond, 2014)
    reduce every component to a star. They never increase the edge count or collect a node's neighbours in one task.
    """
    node_cols = edges_df.columns
    oriented_df = edges_df.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    ).where("high <> low")
    stars_df = _iterate_until_converged(
        oriented_df.distinct(), lambda df: _small_star(_large_star(df))
    )
    return stars_df.select(F.col("high").alias("node"), F.col("low").alias("component"))


def find_tree_roots(edges_df: DataFrame) -> DataFrame:
    """Return each node's `root` and `depth`, given edges from `node` to `parent` that form a forest.

    Pointer jumping doubles the distance covered in each iteration. Roots have no parent edge and are omitted.
    """
    return _iterate_until_converged(
        edges_df.select("node", F.col("parent").alias("root"), F.lit(1).alias("depth")),
        _pointer_jump,
    )


def _iterate_until_converged(
    initial_df: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `step` until no row is marked as `moving`. Only the latest iteration is kept on disk."""
    active_count = F.count_if("moving")
    current = Snapshot(
        initial_df.withColumn("moving", F.lit(True)), moving=active_count
    )
    while current.measures["moving"]:
        with current as previous:
            current = Snapshot(step(previous.rows), moving=active_count)
    return current.keep().drop("moving")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, for up to `_HOPS_PER_PASS` hops."""
    min_neighbour_df = (
        edges_df.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    edges_df = edges_df.withColumn("moving", F.lit(False))
    for _ in range(_HOPS_PER_PASS):
        edges_df = null_safe_join(
            edges_df, min_neighbour_df, ["low"], "left"
        ).selectExpr(
            "high",
            "coalesce(least, low) AS low",
            "moving OR least IS NOT NULL AS moving",
        )
    return edges_df


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("least"))
    needs_relink = F.col("low") != F.col("least")
    relinked_df = null_safe_join(edges_df, min_neighbour_df, ["high"]).select(
        F.when(needs_relink, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        (needs_relink | F.col("moving")).alias("moving"),
    )
    return relinked_df.groupBy("high", "low").agg(F.bool_or("moving").alias("moving"))


def _pointer_jump(paths_df: DataFrame) -> DataFrame:
    """Extend each unconverged path with the path that starts at its end node."""
    next_paths_df = paths_df.select(
        F.col("node").alias("root"), F.struct("root", "depth", "moving").alias("onward")
    )
    extended_df = paths_df.where("moving").join(next_paths_df, "root", "left")
    return extended_df.select(
        "node",
        F.coalesce("onward.root", "root").alias("root"),
        (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
        F.coalesce("onward.moving", F.lit(False)).alias("moving"),
    ).unionByName(paths_df.where("NOT moving"))
