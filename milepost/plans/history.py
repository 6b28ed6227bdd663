"""Severity history for each report, as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.quality import has_id_and_valid_severity
from milepost.operators.running import (
    OrderedGroups,
    max_preceding,
    min_following,
    cumulative_sum,
)


def build_severity_history(feed: DataFrame) -> DataFrame:
    """Return one row per report and period of constant severity. Reverting to an earlier value starts a new version.

    If a report has several messages with the same `received_at`, the highest severity is used. Placeholder ids can be
    heavily skewed, so messages are processed in range-partitioned blocks instead of one window per id.
    """
    severities = (
        feed.where(has_id_and_valid_severity())
        .groupBy("id", "received_at")
        .agg(F.max("severity").alias("severity"))
    )
    versions = (
        OrderedGroups.of(severities, ["id"], "received_at")
        .with_columns(previous=max_preceding(F.struct("received_at", "severity")))
        .where(~F.equal_null("previous.severity", "severity"))
        .with_columns(
            version_no=cumulative_sum(F.lit(1)), valid_to=min_following("received_at")
        )
        .rows()
    )
    return versions.select(
        "id",
        F.col("version_no").cast("int"),
        "severity",
        F.col("received_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )
