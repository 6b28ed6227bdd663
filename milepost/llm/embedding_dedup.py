"""Exact near-duplicate detection for embeddings, using int8 quantisation with an error bound.

A unit vector x is stored as s * q + r, where q is int8 and the residual r has a known norm e. By Cauchy-Schwarz, the
cosine similarity of x and y is at most s_x * s_y * (q_x . q_y) + e_x + e_y + e_x * e_y. Only pairs whose upper bound
reaches the threshold are recomputed in double precision, so there are no false negatives or false positives.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.blocks import flatten_list_array
from milepost.llm.tiles import Comparator, assign_components, assign_tiles, link_tiles
from milepost.operators.joins import null_safe_join
from milepost.workspace import Snapshot

# Up to this many dimensions, dot products of codes are integers below 2 ** 24, which float32 represents exactly.
_MAX_EXACT_FLOAT32_DIMENSIONS = 2**24 // 127**2
# Well above the float64 rounding error in computing a bound or a cosine similarity.
_ROUNDING_TOLERANCE = 1e-9
_RECOMPUTE_BATCH_VALUES = 1 << 20


class Quantised(NamedTuple):
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> "Quantised":
        scales = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    def cosine_bounds(
        self, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the cosine similarity of every pair of left and right rows."""
        exact_dtype = (
            np.float32
            if self.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMENSIONS
            else np.float64
        )
        dot_products = (
            self.codes[left_rows].astype(exact_dtype)
            @ self.codes[right_rows].astype(exact_dtype).T
        )
        error_bounds = np.outer(
            1 + self.errors[left_rows], 1 + self.errors[right_rows]
        ) - (1 - _ROUNDING_TOLERANCE)
        return (
            dot_products * np.outer(self.scales[left_rows], self.scales[right_rows])
            + error_bounds
        )


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.98, tile_side: int = 2048
) -> DataFrame:
    """Link rows that have the same label and a cosine similarity of at least `min_cosine`.

    `vectors` must have `vec_id`, `embedding` and `label` columns. Returns one row per input row with `vec_id`,
    `n_links` (links to other rows), `component_id` (the smallest id in its connected component) and `kept` (whether
    the row has that id). Each label's distinct vectors are compared in tiles of about `tile_side` by `tile_side`.

    A row is never linked if its label is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors with different dimensions are not linked. Duplicate rows count as copies and get the
    same results. A row with a null id is linked normally, but never supplies a `component_id` and is not kept. Other
    columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        "label",
        "embedding",
        F.when(is_valid, digest).alias("digest"),
    )
    valid_rows = rows.where(is_valid)

    distinct_vectors = valid_rows.groupBy("digest", "label").agg(
        F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("least_id"),
    )
    indexed_vectors = distinct_vectors.withColumns(
        {"node": F.monotonically_increasing_id(), "dimensions": F.size("embedding")}
    )
    with Snapshot(indexed_vectors) as nodes:
        group_cols = ["label", "dimensions"]
        tiles = assign_tiles(
            nodes.rows.drop("digest", "least_id"), group_cols, F.lit(1 / tile_side)
        )
        links = link_tiles(
            tiles, group_cols, partial(_make_cosine_comparator, min_cosine=min_cosine)
        )
        components = assign_components(
            nodes.rows.select("digest", "node", "copies", "least_id"), links
        )

    valid_results = null_safe_join(valid_rows, components, ["digest"]).select(
        "vec_id", "n_links", "component_id"
    )
    invalid_results = rows.where(~is_valid.eqNullSafe(True)).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_results.unionByName(invalid_results).withColumn(
        "kept", F.expr("coalesce(vec_id = component_id, false)")
    )


def _make_cosine_comparator(tile: pa.Table, min_cosine: float) -> Comparator:
    vectors = (
        flatten_list_array(tile["embedding"])[0]
        .astype(np.float64)
        .reshape(len(tile), -1)
    )
    # Scale by a power of two to avoid overflow or underflow when squaring. Cosine similarity is unaffected.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    quantised = Quantised.of(vectors / np.sqrt(squared_norms)[:, None])

    def compute_cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", vectors[a], vectors[b]) / np.sqrt(
            squared_norms[a] * squared_norms[b]
        )

    def compare(
        left_rows: np.ndarray, right_rows: np.ndarray, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        i, j = np.nonzero(
            pair_mask & (quantised.cosine_bounds(left_rows, right_rows) >= min_cosine)
        )
        a, b = left_rows[i], right_rows[j]
        n_batches = 1 + len(a) * vectors.shape[1] // _RECOMPUTE_BATCH_VALUES
        is_match = (
            np.concatenate(
                [
                    *map(
                        compute_cosines,
                        np.array_split(a, n_batches),
                        np.array_split(b, n_batches),
                    )
                ]
            )
            >= min_cosine
        )
        return a[is_match], b[is_match]

    return compare
