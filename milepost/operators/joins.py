"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.quality import all_of

MAX_BROADCAST_BYTES = 10 * 1024 * 1024
_NUM_SALT_BUCKETS = 16


def measure_json_bytes(df: DataFrame) -> int:
    """Return the size of the rows as JSON, in bytes. Unlike file size, this is not reduced by compression."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join a batch or streaming DataFrame to a lookup table, appending the lookup's non-key columns.

    The lookup is measured first and, if small enough, broadcast to avoid shuffling `df`. Otherwise the join keys are
    salted to spread a hot or null key over several tasks, even in streaming, where Spark does not handle skew itself.
    """
    columns = [
        *df.columns,
        *(column for column in lookup_df.columns if column not in keys),
    ]
    if measure_json_bytes(lookup_df) <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup_df), list(keys), "left").select(*columns)
    salted_df = df.withColumn("_salt", F.spark_partition_id() % _NUM_SALT_BUCKETS)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], "left").select(
        *columns
    )


def null_safe_join(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a table with one row per group. As in `groupBy`, null keys match each other.

    Null-safe keys also force a separate shuffle on both sides of the join. Adaptive query execution needs this to
    split skewed partitions; it skips joins that share their partitioning with an aggregation.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = all_of(
        F.equal_null(key, alias) for key, alias in key_aliases.items()
    )
    return df.join(groups_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
