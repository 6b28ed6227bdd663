"""Queries that run the layer jobs on a data directory's input tables, writing to new shared workspace directories."""

from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.severity import sum_counts
from milepost.operators.cleaning import flag_valid_range
from milepost.operators.features import add_month, add_processing_time
from milepost.plans import bronze, datasets, gold, silver
from milepost.plans.daily import run_daily
from milepost.plans.folders import LAYERS, Folders
from milepost.plans.history import build_severity_history
from milepost.plans.retention import archive_layers
from milepost.quality.profile import describe_columns
from milepost.schema import BRONZE_SCHEMA, MONTH_COLUMNS
from milepost.sources import inputs
from milepost.sources.layers import read_layer
from milepost.sources.tables import Table, overwrite_and_read
from milepost.workspace import materialise, new_folder


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV files into Bronze without dropping any records, and return the stored rows."""
    bronze_dir = new_folder(spark, "bronze")
    bronze.build_bronze(spark, datasets.create_raw_folder(spark, data_dir), bronze_dir)
    return bronze.bronze_table(spark, bronze_dir).read()


def bronze_ingest_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files with schema drift (added, dropped or reordered columns) into Bronze, and return the stored rows."""
    bronze_dir = new_folder(spark, "bronze")
    bronze.build_bronze(
        spark, datasets.create_raw_folder(spark, data_dir), bronze_dir, by_header=True
    )
    return Table(spark, bronze_dir).read().select(*BRONZE_SCHEMA.names, "source_file")


def bronze_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Bronze with new feed records, and return each month's row counts and whether its files changed."""
    table = bronze.bronze_table(spark, new_folder(spark, "bronze"))

    def count_rows_per_file(count_column: str) -> DataFrame:
        file_key = F.struct(
            "_metadata.file_name", "_metadata.file_modification_time"
        ).alias("file")
        return (
            table.read()
            .select(*MONTH_COLUMNS, file_key)
            .groupBy(*MONTH_COLUMNS, "file")
            .agg(F.count("*").alias(count_column))
        )

    bronze.write_bronze(inputs.reports(spark, data_dir), table.path)
    initial_counts = materialise(count_rows_per_file("rows_before"))
    bronze.backfill_bronze(inputs.feed(spark, data_dir), table.path)
    counts = initial_counts.unionByName(
        count_rows_per_file("rows_after"), allowMissingColumns=True
    )
    totals = sum_counts("rows_before", "rows_after")
    rows_added = F.expr("rows_after - rows_before")
    counts_by_file = counts.groupBy(*MONTH_COLUMNS, "file").agg(*totals)
    counts_by_month = counts_by_file.groupBy(*MONTH_COLUMNS).agg(
        *totals, F.bool_or(rows_added != 0).alias("touched")
    )
    return counts_by_month.select(
        *MONTH_COLUMNS,
        "rows_before",
        rows_added.alias("rows_added"),
        "rows_after",
        "touched"
    )


def layer_month_scan(
    spark: SparkSession,
    data_dir: str,
    start_month: tuple[int, int] = (2022, 11),
    end_month: tuple[int, int] = (2023, 2),
) -> DataFrame:
    """Write the reports to Bronze and read back a range of month partitions (by default Nov 2022 to Feb 2023)."""
    bronze_dir = new_folder(spark, "bronze")
    bronze.write_bronze(inputs.reports(spark, data_dir), bronze_dir)
    return bronze.bronze_table(spark, bronze_dir).read_months(start_month, end_month)


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and deduplicate the reports into Silver, and return the stored rows."""
    return (
        _stored_silver(spark, data_dir)
        .read()
        .select(*silver.SILVER_COLUMNS, silver.PROCESSED_AT)
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into Silver without a full rebuild, and return the stored rows."""
    table = _stored_silver(spark, data_dir)
    silver.merge_feed(inputs.feed(spark, data_dir), table)
    return silver.read_merged(table)


def silver_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates that merging the feed would apply to Silver."""
    return silver.build_change_log(
        datasets.silver(spark, data_dir),
        silver.get_latest_versions(inputs.feed(spark, data_dir)),
    )


def severity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD2 severity history for the reports in the feed, and return the stored rows."""
    return overwrite_and_read(
        build_severity_history(inputs.feed(spark, data_dir)),
        new_folder(spark, "severity-history"),
    )


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the reports and Gold from the Silver table, and return the stored feature rows."""
    gold_dir = new_folder(spark, "gold")
    gold.build_gold(spark, _stored_silver(spark, data_dir).path, gold_dir)
    return Table.open(spark, gold_dir).read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh Gold from the feed, and return it with the recomputed rows flagged."""
    table = Table(spark, new_folder(spark, "gold"), partition_by=())
    initial_df = datasets.gold(spark, data_dir)
    table.replace(add_processing_time(initial_df, gold.PROCESSED_AT))
    refresh_time = datetime.now(UTC)
    gold.refresh_gold(
        silver.get_latest_versions(inputs.feed(spark, data_dir)),
        table.path,
        refresh_time,
    )
    return table.read().select(
        *initial_df.columns,
        (F.col(gold.PROCESSED_AT) == refresh_time).alias("refreshed")
    )


def stale_gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into Silver without refreshing Gold, and return the rows that are now stale in Gold."""
    silver_table = _stored_silver(spark, data_dir)
    gold_dir = new_folder(spark, "gold")
    gold.build_gold(spark, silver_table.path, gold_dir)
    silver.merge_feed(inputs.feed(spark, data_dir), silver_table)
    return gold.find_stale_rows(silver_table.read(), Table.open(spark, gold_dir).read())


def uncleaned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features from raw reports. Missing readings are not imputed, so they do not set any flags."""
    reports = inputs.reports(spark, data_dir)
    features_df = flag_valid_range(gold.add_features(reports))
    return features_df.select(
        "id", "start_time", *features_df.columns[len(reports.columns) :]
    )


def header_named_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers with CSV header column names, merge the feed, and profile the stored columns."""
    folders = Folders.under(new_folder(spark, "layers"))
    feed = inputs.feed(spark, data_dir)
    bronze.build_bronze(
        spark,
        datasets.create_raw_folder(spark, data_dir),
        folders.bronze,
        header_names=True,
    )
    silver.build_silver(spark, folders.bronze, folders.silver, header_names=True)
    gold.build_gold(spark, folders.silver, folders.gold, header_names=True)
    silver.merge_feed(feed, Table(spark, folders.silver))
    gold.refresh_gold(silver.get_latest_versions(feed), folders.gold)

    def profile_layer(layer: str) -> DataFrame:
        layer_df = Table.open(spark, getattr(folders, layer)).read()
        profile_df = describe_columns(
            layer_df.drop(silver.PROCESSED_AT, gold.PROCESSED_AT, "received_at")
        )
        return profile_df.select(F.lit(layer).alias("layer"), "*")

    return reduce(DataFrame.unionByName, map(profile_layer, LAYERS))


def layer_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2022, 9, 11)
) -> DataFrame:
    """Build the layers, archive reports older than `cutoff`, and return row counts by layer and month."""
    folders = Folders.under(new_folder(spark, "layers"))
    bronze.write_bronze(inputs.reports(spark, data_dir), folders.bronze)
    silver.build_silver(spark, folders.bronze, folders.silver)
    gold.build_gold(spark, folders.silver, folders.gold)

    def count_rows_per_month(layer_folders: Folders, count_column: str) -> DataFrame:
        layer_dfs = (
            read_layer(spark, getattr(layer_folders, name)).withColumn(
                "layer", F.lit(name)
            )
            for name in LAYERS
        )
        start_times = reduce(
            DataFrame.union, (df.select("layer", "start_time") for df in layer_dfs)
        )
        return (
            add_month(start_times)
            .groupBy("layer", *MONTH_COLUMNS)
            .agg(F.count("*").alias(count_column))
        )

    initial_counts = materialise(count_rows_per_month(folders, "rows_before"))
    archive_layers(spark, folders, cutoff)
    archived_counts = count_rows_per_month(
        Folders.under(folders.archive), "rows_archived"
    )
    retained_counts = count_rows_per_month(folders, "rows_kept")
    counts = initial_counts.unionByName(
        archived_counts, allowMissingColumns=True
    ).unionByName(retained_counts, allowMissingColumns=True)
    return counts.groupBy("layer", *MONTH_COLUMNS).agg(
        *sum_counts("rows_before", "rows_archived", "rows_kept")
    )


def _stored_silver(spark: SparkSession, data_dir: str) -> Table:
    silver_dir = new_folder(spark, "silver")
    silver.write_silver(inputs.reports(spark, data_dir), silver_dir)
    return Table(spark, silver_dir)
