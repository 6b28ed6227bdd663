"""Feature correlation and drift statistics."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.severity import sum_counts
from milepost.ml.dataset import FEATURES, complete_rows
from milepost.operators.literals import literal_rows
from milepost.operators.running import (
    group_total,
    cumulative_sum,
    with_running_aggregates,
)
from milepost.workspace import Snapshot


def compute_correlations(
    gold_df: DataFrame, variables: Sequence[str] = (*FEATURES, "severity")
) -> DataFrame:
    """Compute pairwise Pearson correlations over the complete rows; null if either variable is constant.

    Variables are centred and scaled first to avoid precision loss from large means or extreme outliers.
    """
    summary_stats = {
        name: F.struct(F.min(name), F.max(name), F.avg(name)) for name in variables
    }
    snapshot = Snapshot(complete_rows(gold_df).select(*variables), **summary_stats)

    def normalize(name: str) -> Column:
        min_value, max_value, mean = snapshot.measures[name]
        return (
            (F.col(name) - mean) / (max_value - min_value)
            if min_value != max_value
            else F.lit(0.0)
        )

    # Aggregate each row of the Gram matrix as a separate group to keep the generated code small.
    products_df = (
        snapshot.rows.withColumns({name: normalize(name) for name in variables})
        .select("*", F.posexplode(F.array(*variables)).alias("position", "factor"))
        .groupBy("position")
        .agg(
            F.array(*(F.expr(f"sum(factor * `{name}`)") for name in variables)).alias(
                "sums"
            )
        )
    )
    with snapshot:
        matrix = dict(products_df.collect())

    def pearson(a: int, b: int) -> float | None:
        denominator = math.sqrt(matrix[a][a] * matrix[b][b]) if matrix else 0
        return (
            max(-1.0, min(1.0, matrix[a][b] / denominator)) if denominator > 0 else None
        )

    pairs = combinations(range(len(variables)), 2)
    return literal_rows(
        gold_df.sparkSession,
        [
            (variables[a], variables[b], snapshot.measures["rows"], pearson(a, b))
            for a, b in pairs
        ],
        "variable_a string, variable_b string, row_count bigint, correlation double",
    )


def compute_feature_drift(
    history_df: DataFrame, recent_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute per-feature means and the exact Kolmogorov-Smirnov distance between two sets of complete Gold rows."""

    def unpivot_features(gold_df: DataFrame, is_recent: bool) -> DataFrame:
        tagged_df = complete_rows(gold_df).withColumn("is_recent", F.lit(is_recent))
        return tagged_df.unpivot("is_recent", list(features), "feature", "value")

    counts_df = (
        unpivot_features(history_df, False)
        .unionByName(unpivot_features(recent_df, True))
        .groupBy("feature", "value")
        .agg(
            F.count_if(~F.col("is_recent")).alias("history_rows"),
            F.count_if("is_recent").alias("recent_rows"),
        )
    )
    sides = ("history", "recent")
    cumulative_counts = {
        f"{side}_so_far": cumulative_sum(f"{side}_rows") for side in sides
    }
    totals = {f"{side}_total": group_total(f"{side}_rows") for side in sides}
    cumulative_df = with_running_aggregates(
        counts_df, ["feature"], "value", **cumulative_counts, **totals
    )
    history_cdf, recent_cdf = (
        F.try_divide(f"{side}_so_far", f"{side}_total") for side in sides
    )
    all_features_df = literal_rows(
        history_df.sparkSession, zip(features), "feature string"
    )
    return (
        cumulative_df.unionByName(all_features_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            *sum_counts("history_rows", "recent_rows"),
            *(
                F.expr(
                    f"try_divide(sum(value * {side}_rows), sum({side}_rows)) AS {side}_mean"
                )
                for side in sides
            ),
            F.max(F.abs(history_cdf - recent_cdf)).alias("max_gap"),
        )
    )
