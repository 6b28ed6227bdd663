"""Link related accidents by spatiotemporal proximity."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.geo import great_circle_miles
from milepost.functions.times import SECOND, whole
from milepost.operators.graphs import connected_components, find_tree_roots
from milepost.operators.joins import null_safe_join
from milepost.spatial.proximity import (
    MAX_LINKED_SITES_PER_BOX,
    MAX_SITES_PER_BOX,
    MAX_SITES_PER_TASK,
    SITE_COLUMNS,
    SearchRange,
    find_clique_links,
    find_earlier_neighbours,
    with_clique_label,
)
from milepost.workspace import materialise

SAME_INCIDENT_RANGE = SearchRange(
    miles=0.1, min_age=timedelta(0), max_age=timedelta(minutes=5)
)
# A second report within five minutes is more likely a duplicate than a new accident.
SECONDARY_RANGE = SearchRange(
    miles=0.5,
    min_age=timedelta(minutes=5, microseconds=1),
    max_age=timedelta(minutes=60),
)


def find_secondaries(
    silver: DataFrame,
    search_range: SearchRange = SECONDARY_RANGE,
    max_sites_per_box: int = MAX_SITES_PER_BOX,
    max_sites_per_task: int = MAX_SITES_PER_TASK,
) -> DataFrame:
    """Find accidents that occurred shortly after a nearby one, taking the latest candidate as the primary."""
    events = materialise(_to_events(silver))
    secondaries = null_safe_join(
        events,
        find_earlier_neighbours(
            events, search_range, max_sites_per_box, max_sites_per_task
        ),
        SITE_COLUMNS,
    )
    return secondaries.select(
        "id",
        F.col("latest.id").alias("primary_id"),
        F.col("neighbours").alias("candidates"),
        whole(SECOND, F.col("at") - F.col("latest.at")).alias("gap_seconds"),
        great_circle_miles(
            *map(F.col, ("latest.lat", "latest.lng", "lat", "lng"))
        ).alias("gap_miles"),
    )


def trace_cascades(secondaries: DataFrame) -> DataFrame:
    """Follow `primary_id` links to find each accident's root, depth and cascade size."""
    descendants = find_tree_roots(
        secondaries.selectExpr("id AS node", "primary_id AS parent")
    ).toDF("id", "root_id", "depth")
    cascades = descendants.groupBy("root_id").agg(
        (F.count("*") + 1).alias("cascade_size")
    )
    roots = cascades.selectExpr(
        "root_id AS id", "root_id", "0 AS depth", "cascade_size"
    )
    return null_safe_join(descendants, cascades, ["root_id"]).unionByName(roots)


def group_incidents(
    silver: DataFrame,
    search_range: SearchRange = SAME_INCIDENT_RANGE,
    max_sites_per_box: int = MAX_LINKED_SITES_PER_BOX,
) -> DataFrame:
    """Group neighbouring reports into connected components, each identified by its earliest report."""
    events = materialise(
        with_clique_label(_to_events(silver, "severity"), search_range)
    )
    components = connected_components(
        find_clique_links(events, search_range, max_sites_per_box)
    ).toDF("label", "component")
    members = null_safe_join(events, components, ["label"], "left").withColumn(
        "label", F.coalesce("component", "label")
    )
    incidents = members.groupBy("label").agg(
        F.min(F.struct("at", "id"))["id"].alias("incident_id"),
        F.count("*").alias("group_size"),
        F.max("severity").alias("max_severity"),
    )
    # Most groups are singletons and need no aggregates, so filtering them out keeps this join small.
    return null_safe_join(
        members, incidents.where("group_size > 1"), ["label"], "left"
    ).selectExpr(
        "id",
        "coalesce(incident_id, id) AS incident_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(max_severity, severity) AS max_severity",
    )


def _to_events(silver: DataFrame, *extra_cols: str) -> DataFrame:
    return silver.selectExpr(
        "id",
        "start_lat AS lat",
        "start_lng AS lng",
        "unix_micros(start_time) AS at",
        *extra_cols
    )
