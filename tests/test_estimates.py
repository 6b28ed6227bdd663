"""Check that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

from milepost.reports import queries
from milepost.reports.sketches import (
    estimate_distinct_locations,
    monthly_location_sketches,
)
from milepost.sqltext import load_sql
from tests.comparing import collect_rows, run_sql


def test_approx_distinct_locations_are_within_five_percent(spark, data_dir):
    exact = {
        row[:4]: row[4]
        for row in run_sql(
            load_sql("reports/exact_distinct_spots"), data_dir
        ).fetchall()
    }
    estimated = {
        row[:4]: row[4]
        for row in collect_rows(queries.approx_distinct_locations(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[group] - count) <= max(2, 0.05 * count)
        for group, count in exact.items()
    )


def test_sketches_stay_small_and_deduplicate_locations_across_months(spark):
    reports = spark.range(600_000).selectExpr(
        "'A' AS id",
        "2 AS severity",
        "'ZN' AS state",
        "make_timestamp(2023, 1 + id DIV 100000, 1, 0, 0, 0) AS start_time",
        "id % 250000 / 10000 AS start_lat",
        "1D AS start_lng",
    )
    sketches = monthly_location_sketches(reports)
    assert all(len(sketch) < 20_000 for (sketch,) in collect_rows(sketches, "sketch"))
    assert all(
        abs(estimate - 250_000) < 12_500
        for (estimate,) in collect_rows(estimate_distinct_locations(sketches), "spots")
    )


def test_approx_weather_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    exact = {
        row[:2]: row[2]
        for row in run_sql(load_sql("reports/sorted_readings"), data_dir).fetchall()
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_weather_quantiles(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for group, (count, *percentiles) in estimated.items():
        values = exact[group]
        assert count == len(values) and percentiles == sorted(percentiles)
        for fraction, value in zip((0.01, 0.25, 0.5, 0.75, 0.99), percentiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * count <= max_rank + tolerance
            )
