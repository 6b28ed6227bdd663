"""Metrics for late-arriving feed messages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.times import SECOND, to_micros, micros_between, whole
from milepost.operators.joins import null_safe_join
from milepost.operators.running import max_preceding, with_running_aggregates


def count_late_arrivals(
    feed: DataFrame, allowed_lateness: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count the messages that a watermark could drop, per received date.

    A message is late if its `start_time` is more than `allowed_lateness` behind the maximum previously received.
    """
    arrivals = feed.groupBy("received_at").agg(
        F.max("start_time").alias("latest_start")
    )
    max_event_times = with_running_aggregates(
        arrivals, [], "received_at", front=max_preceding("latest_start")
    ).drop("latest_start")
    lag = micros_between("start_time", "front")
    late_by = F.when(lag > to_micros(allowed_lateness), lag)
    return (
        null_safe_join(feed, max_event_times, ["received_at"])
        .groupBy(F.to_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.isnull("start_time")).alias("undated"),
            F.count(late_by).alias("late_messages"),
            whole(SECOND, F.max(late_by)).alias("max_lag_seconds"),
        )
    )
