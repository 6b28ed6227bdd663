"""Audits of rows dropped between Bronze and Silver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.quality import is_valid, concat_matching_names, rejection_reason
from milepost.functions.severity import sum_counts
from milepost.operators.dedup import keep_first, find_duplicate_keys
from milepost.operators.features import add_month
from milepost.operators.joins import null_safe_join
from milepost.plans.silver import clean_records, dedup_order
from milepost.schema import MONTH_COLUMNS, RECORD_COLUMNS
from milepost.workspace import materialise


def find_rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the raw rows that Silver drops, each with its rejection `reason`.

    `bronze` must be read directly from Parquet. The file path and row index distinguish the retained row from its
    exact duplicates without ranking all rows of an id in one task. Full records are scanned once, and only the few
    that are invalid or have a duplicate id are processed again.
    """
    row_keys = ["row_index", "file_path"]
    records = bronze.select(
        *RECORD_COLUMNS,
        *(f"_metadata.{key}" for key in row_keys),
        rejection_reason().alias("reason"),
    )
    with_counts = null_safe_join(
        records, find_duplicate_keys(bronze.where(is_valid()), "id"), ["id"], "left"
    )
    candidates = materialise(
        with_counts.where(F.isnotnull("reason") | F.isnotnull("copies"))
    )
    retained = keep_first(
        clean_records(candidates), ["id"], [*dedup_order(candidates), *row_keys]
    )
    rejected = candidates.join(retained.select(*row_keys), row_keys, "left_anti")
    return rejected.select(
        *RECORD_COLUMNS, F.coalesce("reason", F.lit("duplicate")).alias("reason")
    )


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Return monthly row counts for each layer, with the number of invalid and duplicate Bronze rows dropped."""

    def count_by_month(
        layer: DataFrame, count_name: str, *extra_aggs: Column
    ) -> DataFrame:
        return (
            add_month(layer)
            .groupBy(*MONTH_COLUMNS)
            .agg(F.count("*").alias(count_name), *extra_aggs)
        )

    monthly_counts = (
        count_by_month(
            bronze, "bronze_rows", F.count_if(~is_valid()).alias("invalid_rows")
        )
        .unionByName(count_by_month(silver, "silver_rows"), allowMissingColumns=True)
        .unionByName(count_by_month(gold, "gold_rows"), allowMissingColumns=True)
        .groupBy(*MONTH_COLUMNS)
        .agg(*sum_counts("bronze_rows", "invalid_rows", "silver_rows", "gold_rows"))
    )
    duplicate_count = F.expr("bronze_rows - invalid_rows - silver_rows").alias(
        "duplicate_rows"
    )
    return monthly_counts.select(
        *MONTH_COLUMNS,
        "bronze_rows",
        "invalid_rows",
        duplicate_count,
        "silver_rows",
        "gold_rows",
    )


def describe_duplicates(records: DataFrame) -> DataFrame:
    """Return the row counts, number of distinct versions and conflicting columns for each duplicate id."""
    duplicates = null_safe_join(
        records.where(F.isnotnull("id")),
        find_duplicate_keys(records, "id"),
        ["id"],
        "left_semi",
    )
    versions = duplicates.groupBy(*RECORD_COLUMNS).agg(F.count("*").alias("copies"))
    return versions.groupBy("id").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.sum(F.when(is_valid(), F.col("copies")).otherwise(0)).alias("valid_copies"),
        concat_matching_names(
            {
                name: _has_multiple_values(name)
                for name in RECORD_COLUMNS
                if name != "id"
            }
        ).alias("differing_columns"),
    )


def _has_multiple_values(column: str) -> Column:
    return F.expr(
        f"min(`{column}`) <> max(`{column}`) OR count(`{column}`) NOT IN (0, count(*))"
    )
