"""CLI command handlers. The first line of each docstring is the command's help text."""

from datetime import timedelta

from milepost.cli import catalogue
from milepost.cli.context import Context
from milepost.ml import clearance, experiments, promotion, severity
from milepost.plans.bronze import backfill_bronze, build_bronze
from milepost.plans.daily import describe_run, run_daily
from milepost.plans.gold import build_gold, reconcile_gold, gold_rows, refresh_gold
from milepost.plans.releases import rebuild_and_publish
from milepost.plans.retention import archive_layers
from milepost.plans.silver import build_silver, merge_feed, silver_rows
from milepost.sources import compaction
from milepost.sources.layers import read_layer
from milepost.sources.tables import Table
from milepost.streaming.feed import read_feed
from milepost.streaming.layers import start_bronze
from milepost.workspace import materialise


def bronze(job: Context) -> None:
    """Overwrite Bronze with the records from the CSV files in the raw directory."""
    job.require_deliveries()
    options = job.options
    build_bronze(
        job.spark,
        job.folders.raw,
        job.folders.bronze,
        by_header=options.by_header,
        check_headers=options.check_headers,
        target_file_mb=options.file_mb,
        time_format=options.time_format,
        header_names=options.header_names,
    )


def silver(job: Context) -> None:
    """Overwrite Silver with one cleaned, valid row per accident in Bronze."""
    folders, options = job.folders, job.options
    streamed_bronze_path = folders.streamed_bronze if options.with_stream else None
    settings = {"fill_value": options.fill_value, "header_names": options.header_names}
    build_silver(
        job.spark, folders.bronze, folders.silver, streamed_bronze_path, **settings
    )


def gold(job: Context) -> None:
    """Overwrite Gold with features computed from Silver."""
    folders, options = job.folders, job.options
    build_gold(
        job.spark,
        folders.silver,
        folders.gold,
        by_month=options.by_month,
        header_names=options.header_names,
    )


def publish(job: Context) -> None:
    """Rebuild Silver and Gold from Bronze as a new release, and publish it unless too many ids are missing."""
    result = rebuild_and_publish(
        job.bronze, job.folders.releases, job.options.max_loss, job.options.header_names
    )
    if result.refusal:
        raise SystemExit(f"milepost: not published: {result.refusal}")


def archive(job: Context) -> None:
    """Move records with a start time before the cut-off from Bronze, Silver and Gold to their archives."""
    archive_layers(job.spark, job.folders, job.options.cut_off)


def catch_up(job: Context) -> None:
    """Reconcile stale Gold rows with Silver, e.g. after a stream has updated Silver."""
    reconcile_gold(job.spark, job.folders.silver, job.folders.gold)


def daily(job: Context) -> None:
    """Rebuild Bronze, Silver and Gold, and retrain the severity model on Mondays. Failed stages are retried."""
    job.require_deliveries()
    retry_delay = timedelta(seconds=job.options.pause_seconds)
    results = run_daily(
        job.spark,
        job.options.date,
        job.folders,
        job.options.retries,
        retry_delay,
        job.options.header_names,
    )
    job.deliver(describe_run(job.spark, results, job.folders, job.options.count_ids))


def backfill(job: Context) -> None:
    """Backfill Bronze with the feed records it is missing."""
    backfill_bronze(job.feed, job.folders.bronze)


def merge(job: Context) -> None:
    """Upsert a feed's new and corrected records into Silver and Gold."""
    merge_feed(
        job.feed,
        Table(job.spark, job.folders.silver),
        fill_value=job.options.fill_value,
    )
    refresh_gold(
        job.silver.join(job.feed.select("id").distinct(), "id", "left_semi"),
        job.folders.gold,
    )


def compact(job: Context) -> None:
    """Compact a table's small files, in place or into a new directory."""
    if job.options.target:
        compaction.compact(
            job.spark, job.options.source, job.options.target, job.options.file_mb
        )
    else:
        compaction.compact_small_files(
            job.spark, job.options.source, job.options.file_mb
        )


def train(job: Context) -> None:
    """Train the severity model on Gold, report its accuracy and save it."""
    severity.train_severity_model(job.spark, job.folders.gold, job.folders.models)


def promote(job: Context) -> None:
    """Retrain the severity model on Gold, and promote it only if it performs at least as well as the saved model."""
    promotion.promote_if_better(job.spark, job.folders.gold, job.folders.models)


def restore_model(job: Context) -> None:
    """Roll back to the previous severity model."""
    promotion.rollback_model(job.spark, job.folders.models)


def tune(job: Context) -> None:
    """Tune the severity model's size with cross-validation and save the best model."""
    job.deliver(experiments.tune_forest(job.gold, job.folders.models))


def train_clearance(job: Context) -> None:
    """Train the clearance-time model on Silver, save it and output its predictions."""
    job.deliver(clearance.train_clearance_model(job.silver, job.folders.models))


def predict(job: Context) -> None:
    """Score Gold, or a table of new accident reports, with the saved severity model."""
    features_df = None
    if job.options.reports:
        features_df = materialise(
            gold_rows(silver_rows(read_layer(job.spark, job.options.reports)))
        )
    job.deliver(
        severity.predict_severity(
            job.spark, job.folders.models, job.folders.gold, features_df
        )
    )


def report(job: Context) -> None:
    """Compute a report from the persisted layers."""
    job.deliver(catalogue.REPORTS[job.options.name](job))


def query(job: Context) -> None:
    """Run a query from scratch on the input tables in a data directory."""
    job.deliver(catalogue.queries()[job.options.name](job.spark, job.options.data_dir))


def stream_bronze(job: Context) -> None:
    """Watch the raw directory and append each new file to the streamed Bronze table."""
    folders = job.folders
    files_per_batch = job.options.files_per_batch
    dedup_keys = job.options.unique_by
    start_bronze(
        job.spark,
        folders.raw,
        folders.streamed_bronze,
        job.runner("bronze"),
        files_per_batch,
        dedup_keys,
    ).awaitTermination()


def stream(job: Context) -> None:
    """Stream feed messages from a directory and incrementally update a table."""
    name = job.options.name
    feed_df = read_feed(job.spark, job.options.feed, job.options.files_per_batch)
    catalogue.FEED_STREAMS[name](job)(
        feed_df, job.options.table, job.runner(name)
    ).awaitTermination()
