"""Accident reports by state, county, city and street."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.quality import has_text
from milepost.functions.severity import sum_counts, count_accidents, count_severe
from milepost.operators.cleaning import clean_strings
from milepost.operators.dedup import top_n_per_group
from milepost.operators.joins import lookup_join
from milepost.operators.subtotals import with_subtotals
from milepost.schema import STREET_COLUMNS
from milepost.workspace import materialise

_AREA_LEVELS = {
    "city": ("state", "county", "city"),
    "county": ("state", "county"),
    "state": ("state",),
}


def severity_by_area(silver: DataFrame) -> DataFrame:
    """Aggregate accident counts and severity by city, with county, state and national rollups."""
    severity_sum = F.sum("severity").alias("grades")
    city_counts = silver.groupBy(*_AREA_LEVELS["city"]).agg(
        count_accidents(), count_severe(), severity_sum
    )
    mean_severity = F.try_divide(F.sum("grades"), F.sum("accidents")).alias(
        "mean_severity"
    )
    return with_subtotals(
        city_counts,
        _AREA_LEVELS,
        [*sum_counts("accidents", "severe_accidents"), mean_severity],
    )


def top_streets_by_state(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each state's top streets by accident count, with their share of its accidents on named streets."""
    street_counts = materialise(
        silver.where(has_text(*STREET_COLUMNS))
        .groupBy(*STREET_COLUMNS)
        .agg(count_accidents(), count_severe())
    )
    state_totals = street_counts.groupBy("state").agg(
        F.sum("accidents").alias("state_accidents")
    )
    order = [F.desc("accidents"), F.desc("severe_accidents"), "city", "street"]
    ranked = top_n_per_group(
        street_counts, ["state"], order, top_n, "street_rank"
    ).join(state_totals, "state")
    share = F.expr("accidents / state_accidents AS state_share")
    return ranked.select(
        "state", "street_rank", "city", "street", "accidents", "severe_accidents", share
    )


def heavy_hitter_streets(records: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return streets that account for at least `1 / share_denominator` of the raw reports with a street name.

    Exact counts are affordable: each task shuffles one count per street, and street cardinality does not grow with volume.
    """
    counts = (
        clean_strings(records)
        .where(has_text(*STREET_COLUMNS))
        .groupBy(*STREET_COLUMNS)
        .agg(F.count("*").alias("reports"))
    )
    total = counts.agg(F.sum("reports")).scalar()
    return counts.withColumn("total_reports", total).where(
        F.col("reports") * share_denominator >= F.col("total_reports")
    )


def rates_by_state(silver: DataFrame, state_profiles: DataFrame) -> DataFrame:
    """Rank states within each region by yearly accidents per 100,000 residents. Those without a profile get a null rank."""
    yearly_counts = lookup_join(
        silver.groupBy("state", "year").agg(count_accidents()),
        state_profiles,
        ["state"],
    )
    rates = yearly_counts.withColumn(
        "per_100k",
        F.when(F.col("population") > 0, F.expr("accidents * 100000 / population")),
    )
    rank = F.rank().over(
        Window.partitionBy("region_name", "year").orderBy(F.desc_nulls_last("per_100k"))
    )
    region_rank = F.when(
        F.isnotnull("per_100k") & F.isnotnull("region_name"), rank
    ).alias("region_rank")
    return rates.select(
        "state",
        "year",
        "state_name",
        "region_name",
        "accidents",
        "per_100k",
        region_rank,
    )
