from datetime import UTC, datetime

import pytest

from milepost.operators import cleaning, features
from milepost.operators.dedup import count_duplicates, keep_first
from milepost.operators.queries import dedup_by_key
from milepost.schema import INT, RECORD_SCHEMA, ROAD_FLAGS, STANDARD_HEADER, TEXT, TIME
from milepost.sources import inputs
from tests.building import NAN, make_df, make_record, make_records_df
from tests.comparing import collect_rows


def test_record_schema_has_45_typed_columns():
    assert len(RECORD_SCHEMA) == len(set(STANDARD_HEADER)) == 45
    assert [
        RECORD_SCHEMA[name].dataType for name in ("id", "severity", "start_time")
    ] == [TEXT, INT, TIME]


def test_cleaning_trims_spaces_but_not_tabs_and_skips_missing_columns(spark):
    df = make_df(
        spark,
        [("  Port Ash  ", " zn"), ("\tAsh\t", "é"), (None, "")],
        "city string, state string",
    )
    assert collect_rows(cleaning.clean_strings(df)) == [
        ("\tAsh\t", "É"),
        ("Port Ash", "ZN"),
        (None, ""),
    ]


def test_drops_rows_missing_critical_values(spark):
    missing_values = [
        {"severity": None},
        {"start_time": None},
        {"start_lat": NAN},
        {"start_lng": None},
    ]
    df = make_records_df(
        spark,
        make_record("kept", severity=9),
        make_record(None),
        *(make_record("dropped", **overrides) for overrides in missing_values)
    )
    assert collect_rows(cleaning.drop_null_critical(df), "id") == [("kept",)]


def test_missing_critical_column_raises(spark):
    with pytest.raises(ValueError, match="lacks required columns: severity, start_lng"):
        cleaning.drop_null_critical(
            make_records_df(spark).drop("severity", "start_lng")
        )


def test_fills_only_weather_readings(spark):
    df = make_records_df(
        spark,
        make_record(
            temperature_f=None, visibility_mi=NAN, wind_chill_f=None, distance_mi=NAN
        ),
    )
    columns = "temperature_f", "visibility_mi", "wind_chill_f", "distance_mi"
    assert collect_rows(cleaning.fill_null_weather(df), *columns) == [
        (0.0, 0.0, None, "NaN")
    ]
    assert collect_rows(cleaning.fill_null_weather(df.select("wind_chill_f"))) == [
        (None,)
    ]


def test_range_bounds_are_inclusive(spark):
    boundary_rows = [(1, -90.0, -180.0), (4, 90.0, 180.0)]
    invalid_rows = [
        (0, 0.0, 0.0),
        (5, 0.0, 0.0),
        (2, 90.001, 0.0),
        (2, 0.0, -180.001),
        (2, NAN, 0.0),
        (None, 0.0, 0.0),
    ]
    df = make_df(
        spark,
        boundary_rows + invalid_rows,
        "severity int, start_lat double, start_lng double",
    )
    assert collect_rows(cleaning.filter_valid_ranges(df)) == boundary_rows


def test_implausible_temperatures_are_flagged_and_kept(spark):
    expected = {-50.0: True, 150.0: True, -50.1: False, 150.1: False, None: False}
    flagged_df = cleaning.flag_valid_range(
        make_df(spark, zip([*expected, NAN]), "temperature_f double")
    )
    assert dict(collect_rows(flagged_df)) == expected | {"NaN": False}


def test_weeks_start_on_sunday(spark):
    df = make_df(
        spark,
        zip(datetime(2023, 5, day, 8, 15) for day in (7, 8, 13)),
        "start_time timestamp",
    )
    features_df = features.add_temporal_features(df).drop("start_time")
    assert collect_rows(features_df) == [(8, 1, 1, 1), (8, 2, 0, 1), (8, 7, 1, 1)]


def test_rush_hour_ranges_include_entire_final_hour(spark):
    times = [
        datetime(2023, 5, 8, hour, minute) for hour in range(24) for minute in (0, 59)
    ]
    features_df = features.add_temporal_features(
        make_df(spark, zip([*times, None]), "start_time timestamp")
    )
    expected = {time: int(time.hour in (7, 8, 9, 16, 17, 18, 19)) for time in times}
    assert dict(collect_rows(features_df, "start_time", "is_rush_hour")) == expected | {
        None: 0
    }


@pytest.mark.parametrize(
    ("readings", "flags"),
    [
        ((31.9, 1.9, 30.1), (1, 1, 1)),
        ((100.1, 10.0, 0.0), (1, 0, 0)),
        ((32.0, 2.0, 30.0), (0, 0, 0)),
        ((100.0, 2.0, 30.0), (0, 0, 0)),
        ((None, None, None), (0, 0, 0)),
        ((NAN, NAN, NAN), (1, 0, 1)),
    ],
)
def test_weather_flags(spark, readings, flags):
    df = make_df(
        spark,
        [readings],
        "temperature_f double, visibility_mi double, wind_speed_mph double",
    )
    assert collect_rows(
        features.add_weather_flags(df), "extreme_temp", "poor_visibility", "heavy_wind"
    ) == [flags]


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ((0.0, 0.0, 3.0, 4.0), ("0.0,0.0", 5.0)),
        ((40.0, -0.0001, None, 4.0), ("40.0,-1.0E-4", 0.0)),
        ((None, 1e7, 3.0, 4.0), ("1.0E7", None)),
        ((None, None, None, None), ("", 0.0)),
        ((NAN, 1.5, 3.0, 4.0), ("NaN,1.5", "NaN")),
    ],
)
def test_location_features(spark, points, expected):
    df = make_df(
        spark,
        [points],
        "start_lat double, start_lng double, end_lat double, end_lng double",
    )
    assert collect_rows(
        features.add_location_features(df), "lat_lng", "distance_moved"
    ) == [expected]


def test_infrastructure_count_includes_ten_road_flags(spark):
    df = make_records_df(
        spark,
        make_record(**dict.fromkeys(ROAD_FLAGS, True)),
        make_record(**dict.fromkeys(ROAD_FLAGS)),
    )
    assert collect_rows(
        features.add_infrastructure_count(df), "infrastructure_count"
    ) == [(0,), (10,)]
    assert collect_rows(
        features.add_infrastructure_count(df.select("id")), "infrastructure_count"
    ) == [(0,), (0,)]


def test_processing_time_accepts_explicit_run_time(spark):
    timestamped_df = features.add_processing_time(
        make_records_df(spark, make_record()), "at", datetime(2024, 3, 1, 6, tzinfo=UTC)
    )
    assert collect_rows(timestamped_df, "at") == [(datetime(2024, 3, 1, 6),)]


def test_keys_compare_exactly_and_null_keys_form_one_group(spark):
    df = make_df(
        spark,
        [("a", 2), ("a", 1), ("a", 1), ("A", 3), ("a ", 4), (None, 6), (None, 5)],
        "key string, n int",
    )
    assert collect_rows(keep_first(df, ["key"], ["n"])) == [
        ("A", 3),
        ("a", 1),
        ("a ", 4),
        (None, 5),
    ]
    assert collect_rows(count_duplicates(df, ["key"])) == [(7, 4, 3)]


def test_deduplication_keeps_one_whole_input_row_per_key(spark, data_dir):
    reports = collect_rows(inputs.reports(spark, data_dir))
    deduplicated = collect_rows(dedup_by_key(spark, data_dir))
    assert set(deduplicated) <= set(reports)
    assert (
        len(deduplicated)
        == len({row[0] for row in deduplicated})
        == len({row[0] for row in reports})
    )
