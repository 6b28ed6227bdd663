"""Approximate aggregations using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.quality import normalize_code, finite_or_null
from milepost.functions.severity import sum_counts
from milepost.operators.features import add_month
from milepost.operators.subtotals import with_subtotals
from milepost.plans.silver import clean_records
from milepost.schema import MONTH_COLUMNS, LOCATION_COLUMNS, WEATHER_READINGS

# 2^14 registers take 16 kB and have a standard error of 0.8%.
_LOG2_REGISTERS = 14
# The relative rank error of an approximate percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
_PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def monthly_location_sketches(records: DataFrame) -> DataFrame:
    """Count valid reports and build a HyperLogLog sketch of their start locations per state and month."""
    sketch = F.hll_sketch_agg(F.xxhash64(*LOCATION_COLUMNS), _LOG2_REGISTERS).alias(
        "sketch"
    )
    return (
        add_month(clean_records(records))
        .groupBy("state", *MONTH_COLUMNS)
        .agg(F.count("*").alias("reports"), sketch)
    )


def estimate_distinct_locations(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct start locations per state and year, per state and in total."""
    location_count = F.coalesce(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)
    ).alias("spots")
    return with_subtotals(
        sketches,
        {"state_year": ("state", "year"), "state": ("state",)},
        [*sum_counts("reports"), location_count],
    )


def weather_distribution(
    records: DataFrame, readings: Sequence[str] = WEATHER_READINGS
) -> DataFrame:
    """Compute approximate percentiles of each reading's finite values per state."""
    summaries = [
        F.struct(
            F.lit(reading).alias("reading"),
            F.count(finite_or_null(reading)).alias("value_count"),
            F.percentile_approx(
                finite_or_null(reading), list(_PERCENTILES.values()), _RANK_ACCURACY
            ).alias("percentiles"),
        )
        for reading in readings
    ]
    by_state = records.groupBy(normalize_code("state").alias("state")).agg(
        F.array(*summaries).alias("summaries")
    )
    percentiles = [
        F.get("percentiles", index).alias(name)
        for index, name in enumerate(_PERCENTILES)
    ]
    by_reading = by_state.select("state", F.inline("summaries")).where(
        "value_count > 0"
    )
    return by_reading.select("state", "reading", "value_count", *percentiles)
