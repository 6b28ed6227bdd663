"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order` (arbitrary if omitted). Null keys form one group."""
    return top_n_per_group(df, keys, order or keys, 1, "_position").drop("_position")


def preserve_signed_zeros(df: DataFrame) -> tuple[Column, dict[str, Column]]:
    """Return a struct of the double columns, to aggregate as `original`, and the expressions that restore them.
    This is needed because grouping by a double normalizes -0.0 to 0.0.
    """
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return F.struct(*double_cols), {
        name: F.col("original")[name] for name in double_cols
    }


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys that occur more than once, with their row count in `copies`."""
    return (
        df.where(F.isnotnull(key))
        .groupBy(key)
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
    )


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single row with the row counts before and after `keep_first` and the number it would remove."""
    counts_df = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    totals_df = counts_df.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows_before"),
        F.count("*").alias("rows_after"),
    )
    return totals_df.withColumn(
        "duplicates_removed", F.col("rows_before") - F.col("rows_after")
    )
