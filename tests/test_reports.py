"""Test reports on small datasets with hand-computed expected results."""

from datetime import date, datetime
from fractions import Fraction

from milepost.plans.silver import silver_rows
from milepost.quality.imputation import fill_from_stations, fill_with_medians
from milepost.quality.lateness import count_late_arrivals
from milepost.quality.plausibility import count_implausible_values
from milepost.quality.spellings import find_spelling_variants
from milepost.reports import conditions, durations, places, terms, trends
from milepost.spatial import hotspots
from tests.building import (
    INFINITY,
    NAN,
    at,
    make_df,
    make_message,
    messages,
    make_record,
    make_records_df,
)
from tests.comparing import collect_rows

CELL_SCHEMA = "cell_y int, cell_x int, accidents bigint, severe_accidents bigint"


def test_dst_gap_and_overlap_use_pre_transition_offset(spark):
    hours_behind_utc = {
        datetime(2023, 3, 12, 2, 30): 6,
        datetime(2023, 3, 12, 3): 5,
        datetime(2023, 11, 5, 1, 30): 5,
        datetime(2023, 11, 5, 2): 6,
    }
    df = make_records_df(
        spark,
        *(
            make_record(start_time=time, timezone="America/Chicago")
            for time in hours_behind_utc
        ),
    )
    offsets = dict(
        collect_rows(trends.convert_start_to_utc(df), "start_time", "offset_seconds")
    )
    assert offsets == {time: -3600 * hours for time, hours in hours_behind_utc.items()}


def test_invalid_timezone_returns_null_offset(spark):
    invalid_zones = [
        "Factory",
        "localtime",
        "america/chicago",
        "America/Chicago\t",
        "Mars/Olympus",
        "it's",
        "",
        None,
    ]
    df = make_records_df(
        spark,
        *(make_record(timezone=zone) for zone in [*invalid_zones, "Asia/Kolkata"]),
    )
    offsets = dict(
        collect_rows(trends.convert_start_to_utc(df), "timezone", "offset_seconds")
    )
    assert offsets == dict.fromkeys(invalid_zones) | {"Asia/Kolkata": 19800}


def test_spike_must_exceed_three_times_baseline(spark):
    accident_counts = {
        ("AT", -28): 56,
        ("AT", 0): 6,
        ("UP", -28): 55,
        ("UP", -29): 50,
        ("UP", 0): 6,
        ("LO", 0): 4,
    }
    rows = [
        make_record(state=state, start_time=at(days=day))
        for (state, day), n in accident_counts.items()
        for _ in range(n)
    ]
    today_df = trends.daily_trend(make_records_df(spark, *rows)).where(
        "accident_date = '2023-05-10'"
    )
    assert collect_rows(today_df, "state", "is_spike") == [
        ("AT", False),
        ("LO", False),
        ("UP", True),
    ]


def test_adjacent_accident_intervals_do_not_overlap(spark):
    intervals = [(0, 10), (10, 20), (15, 30), (50, 60), (55, 56), (70, 70), (80, 75)]
    df = make_records_df(
        spark,
        *(
            make_record(start_time=at(start), end_time=at(end))
            for start, end in intervals
        ),
    )
    assert collect_rows(durations.responder_load(df)) == [
        ("ZN", "Ashby", 5, 2, at(15), 40.0)
    ]


def test_states_with_equal_rates_share_a_rank(spark):
    populations = [("AA", 100), ("BB", 100), ("CC", 200), ("DD", 0)]
    profiles = make_df(
        spark, populations, "state string, population bigint"
    ).selectExpr("*", "state AS state_name", "'North' AS region_name")
    silver = silver_rows(
        make_records_df(
            spark,
            *(
                make_record(state, state=state)
                for state in ("AA", "BB", "CC", "DD", "XX")
            ),
        )
    )
    assert collect_rows(
        places.rates_by_state(silver, profiles), "state", "per_100k", "region_rank"
    ) == [
        ("AA", 1000.0, 1),
        ("BB", 1000.0, 1),
        ("CC", 500.0, 3),
        ("DD", None, None),
        ("XX", None, None),
    ]


def test_condition_set_at_exact_min_support_is_frequent(spark):
    df = make_records_df(
        spark,
        *[make_record(bump=True, stop=True, severity=4)] * 2,
        make_record(bump=True, railway=True),
        make_record(),
    )
    expected = [("bump", 1, 3, 2 / 3), ("bump,stop", 2, 2, 1.0), ("stop", 1, 2, 1.0)]
    assert collect_rows(conditions.frequent_conditions(df, Fraction(1, 2))) == expected


def test_counts_term_at_end_of_long_description(spark):
    df = make_records_df(
        spark, make_record(description="lane 5, " * 10_000 + "ÉBOULIS")
    )
    assert collect_rows(
        terms.top_terms_by_severity(df, min_accidents=1), "term", "accidents"
    ) == [("lane", 1), ("éboulis", 1)]


def test_peak_cell_is_strict_local_maximum(spark):
    cells = make_df(
        spark,
        [(0, 0, 3, 0), (1, 1, 3, 0), (5, 5, 3, 0), (5, 4, 2, 0), (9, 9, 2, 0)],
        CELL_SCHEMA,
    )
    assert collect_rows(hotspots.mark_peaks(cells).where("is_peak")) == [
        (5, 5, 3, 0, 5, True)
    ]


def test_zones_connect_diagonally_but_not_through_sparse_cells(spark):
    cells = make_df(
        spark,
        [(0, 1, 3, 0), (1, 0, 4, 0), (1, 2, 5, 0), (1, 3, 2, 0), (1, 4, 3, 0)],
        CELL_SCHEMA,
    )
    zones = collect_rows(
        hotspots.merge_cells_into_zones(cells),
        "zone_y",
        "zone_x",
        "zone_cells",
        "zone_accidents",
    )
    assert zones == [(0, 1, 3, 12)] * 3 + [(1, 4, 1, 3)]


def test_median_imputation_falls_back_from_seasonal_to_global_to_zero(spark):
    readings = [("ZN", 10.0), ("zn ", 20.0), ("QQ", 90.0)]
    rows = [
        make_record("known", state=state, temperature_f=temperature)
        for state, temperature in readings
    ]
    rows += [make_record("next year", start_time=at(days=366), temperature_f=INFINITY)]
    rows += [make_record("next month", start_time=at(days=30), temperature_f=NAN)]
    rows += [make_record("nowhere", state=None, temperature_f=None)]
    imputed_df = fill_with_medians(make_records_df(spark, *rows)).where("id <> 'known'")
    expected = [
        ("next month", 20.0, 0.0, 2),
        ("next year", 15.0, 0.0, 2),
        ("nowhere", 20.0, 0.0, 2),
    ]
    assert (
        collect_rows(
            imputed_df, "id", "temperature_f", "precipitation_in", "filled_count"
        )
        == expected
    )


def test_imputed_reading_is_not_propagated(spark):
    times = {
        "observed": at(),
        "six hours on": at(hours=6),
        "seven hours on": at(hours=7),
    }
    rows = [
        make_record(
            name,
            start_time=time,
            weather_timestamp=time,
            temperature_f=41.0 if name == "observed" else NAN,
        )
        for name, time in times.items()
    ]
    imputed_rows = collect_rows(
        fill_from_stations(make_records_df(spark, *rows)),
        "id",
        "temperature_f",
        "filled_count",
    )
    assert imputed_rows == [
        ("observed", 41.0, 0),
        ("seven hours on", None, 0),
        ("six hours on", 41.0, 1),
    ]


def test_lateness_depends_only_on_previously_received_messages(spark):
    arrivals = [(0, 0), (0, -500), (1, -60), (1, -60.5)]
    feed = messages(
        spark,
        *(
            make_message("a", received, start_time=at(start))
            for received, start in arrivals
        ),
    )
    assert collect_rows(count_late_arrivals(feed)) == [
        (date(2023, 5, 10), 4, 0, 1, 3630)
    ]


def test_most_frequent_spelling_per_state_is_canonical(spark):
    cities = {
        "ZN": ["Ashby", "Ashby", "ASHBY", "\tAshby", "Ashbury", "\t", ""],
        None: ["ashby", "Ashby", None],
    }
    df = make_records_df(
        spark,
        *(
            make_record(state=state, city=city)
            for state, names in cities.items()
            for city in names
        ),
    )
    assert collect_rows(find_spelling_variants(df, "city", ["state"])) == [
        ("ZN", "\tAshby", 1, "Ashby", 2),
        ("ZN", "ASHBY", 1, "Ashby", 2),
        (None, "ashby", 1, "Ashby", 1),
    ]


def test_boundary_values_and_nulls_are_plausible(spark):
    df = make_records_df(
        spark,
        make_record("a", wind_speed_mph=200.0, distance_mi=None, end_time=at(days=7)),
        make_record("b", wind_speed_mph=999.0, end_time=at(days=7, microseconds=1)),
    )
    violations = collect_rows(count_implausible_values(df).where("accidents > 0"))
    assert violations == [
        ("lasts_too_long", 1, 0.5, "b"),
        ("wind_speed_mph_out_of_range", 1, 0.5, "b"),
    ]
