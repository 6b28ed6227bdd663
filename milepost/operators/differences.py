"""Change detection between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.quality import concat_matching_names


def diff_by_key(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ in any of the columns. Both inputs must have one row per key.

    `change_kind` is "insert", "update" or "delete", and `changed_columns` lists the updated columns. The structs
    `old` and `new` hold the two row versions. Null equals null, NaN equals NaN, and 0 equals -0.
    """
    before_df = old_df.select(key, F.struct(*columns).alias("old"))
    after_df = new_df.select(key, F.struct(*columns).alias("new"))
    kind = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    changed_cols = concat_matching_names(
        {name: F.expr(f"NOT (old.`{name}` <=> new.`{name}`)") for name in columns}
    )
    changed_df = after_df.join(before_df, key, "full").where("NOT (old <=> new)")
    return changed_df.withColumns(
        {"change_kind": kind, "changed_columns": F.when(kind == "update", changed_cols)}
    )
