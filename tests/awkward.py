"""Synthetic input tables in which nearly every row is an edge case and many lines are deliberately malformed.

Values are sampled from short lists, so ties, duplicates and exact boundary values are common.
"""

import random
from datetime import datetime, timedelta

from milepost.schema import RECORD_COLUMNS, ROAD_FLAGS, STANDARD_HEADER
from tests.building import HEADER, INFINITY, NAN, csv_line, make_record

# Around DST transitions, a year boundary, a leap day and the Unix epoch.
DAYS = [
    datetime(2023, 3, 12, 1, 30),
    datetime(2023, 11, 5, 0, 30),
    datetime(2022, 11, 1),
    datetime(2022, 12, 31, 23),
    datetime(2023, 2, 28, 23),
    datetime(2024, 2, 29, 6),
    datetime(1969, 12, 31, 23),
]
MINUTES = [0, 0, 2, 5, 10, 15, 30, 45, 60, 61, 65, 90, 120, 240, 360]
# A hotspot, both sides of the antimeridian, a pole, and the origin with positive and negative zero.
LOCATIONS = [(40.0, -80.0)] * 6 + [
    (10.0, 180.0),
    (10.0, -179.9995),
    (90.0, 0.0),
    (90.0, 77.0),
    (0.0, 0.0),
    (-0.0, -0.0),
]
LOCATIONS += [
    (-0.0001, -0.0001),
    (-33.33, 151.01),
    (95.0, 0.0),
    (0.0, -1e7),
    (NAN, 1.0),
    (None, 1.0),
    (None, None),
]
CHOICES = {
    "severity": [1, 2, 2, 2, 3, 3, 4, 4, 0, 5, None],
    "end_lat": [None, 40.0, 43.0, NAN],
    "end_lng": [None, -76.0, -80.0],
    "distance_mi": [0.0, 0.0, 0.5, 1.5, 2.5, -1.0, None, NAN, INFINITY],
    "description": [
        None,
        "",
        "Lane SHUT, lane shut",
        'Sign "slow" at 5th',
        "Élan près de l'école 🚧",
        "été " * 5000,
    ],
    "street": [
        "Main St",
        "Main St",
        " Main St ",
        "main st",
        "\tMain St",
        "Émile Rd",
        "",
        " ",
        None,
    ],
    "city": ["Ashby", "Ashby", "Ashby  ", "ASHBY", "ｚ", "😀", "", None],
    "county": ["Vale", " Vale", None],
    "state": ["ZN", "ZN", " zn", "ZN\t", "éa", "QQ", "XX", "", None],
    "country": ["AA", "aa ", None],
    "timezone": [
        "America/Chicago",
        " America/New_York",
        "Asia/Kolkata",
        "america/chicago",
        "Local",
        "",
        None,
    ],
    "airport_code": ["QAAA", "QAAA", "QBBB", "qaaa", "QAAA ", None],
    "temperature_f": [
        32.0,
        100.0,
        31.9,
        100.1,
        -50.0,
        150.0,
        150.5,
        60.0,
        -0.0,
        0.0,
        None,
        NAN,
        -INFINITY,
    ],
    "humidity_pct": [50.0, 51.0, 1e9, None],
    "pressure_in": [29.9, 30.1, NAN],
    "visibility_mi": [2.0, 1.99, 10.0, None, NAN],
    "wind_speed_mph": [30.0, 30.5, 0.0, None, NAN],
    "weather_condition": ["Rain", " RAIN", "Grêle", "", "  ", "\t", "unknown", None],
    "sunrise_sunset": ["Day", "night ", None],
    "astronomical_twilight": ["Day", "Night", None],
} | dict.fromkeys(ROAD_FLAGS, [True, False, False, False, None])


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    reports = _with_duplicates(rng, [_random_report(rng) for _ in range(500)])
    reports += [
        make_record("swapped", start_lat=-179.5, start_lng=lat)
        for lat in (11.0, 11.0, 20.0, 95.0)
    ]
    feed_records = _with_duplicates(
        rng, [*rng.sample(reports, 60), *(_random_report(rng) for _ in range(200))]
    )
    feed_records += [rng.choice(feed_records[:10]) for _ in range(80)]
    feed = [row | {"received_at": _random_time(rng, DAYS[3:6])} for row in feed_records]
    return {
        "accident_reports": reports,
        "accident_feed": feed,
        "landing_lines": _landing_lines(rng, reports),
        "weather_stations": _stations(rng),
        "state_profiles": [
            {
                "state": "ZN",
                "state_name": "Zenith",
                "region_name": "North",
                "population": 1000,
            },
            {
                "state": "ÉA",
                "state_name": "Eala",
                "region_name": "North",
                "population": 250,
            },
            {
                "state": "QQ",
                "state_name": "Quill",
                "region_name": None,
                "population": 10,
            },
            {"state": "", "state_name": None, "region_name": "South", "population": 0},
        ],
    }


def _random_time(rng: random.Random, days: list[datetime] = DAYS) -> datetime:
    return rng.choice(days) + timedelta(
        minutes=rng.choice(MINUTES), microseconds=rng.choice([0, 0, 0, 1, 999_999])
    )


def _random_report(rng: random.Random) -> dict:
    report_id = rng.choice(
        [
            None,
            "",
            "a-1",
            "A-1 ",
            "PENDING",
            "PENDING",
            *[f"A-{rng.randrange(900)}"] * 14,
        ]
    )
    start = _random_time(rng)
    lat, lng = rng.choice(LOCATIONS)
    if lat == 40 and rng.random() < 0.7:
        lat = lat + rng.uniform(-0.02, 0.02)
        lng = lng + rng.uniform(-0.002, 0.002)
    return make_record(
        report_id,
        start_time=start if rng.random() < 0.95 else None,
        end_time=rng.choice(
            [
                None,
                _random_time(rng),
                *[start + timedelta(minutes=rng.choice(MINUTES))] * 4,
            ]
        ),
        weather_timestamp=rng.choice(
            [None, *[start - timedelta(minutes=rng.choice(MINUTES))] * 4]
        ),
        start_lat=lat,
        start_lng=lng,
        **{column: rng.choice(values) for column, values in CHOICES.items()},
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Add exact duplicates, and near-duplicates that differ in a single column."""
    mutations = [
        (row, rng.choice(list(CHOICES))) for row in rng.choices(rows, k=len(rows) // 2)
    ]
    rows = (
        rows
        + rng.choices(rows, k=30)
        + [row | {column: rng.choice(CHOICES[column])} for row, column in mutations]
    )
    return rng.sample(rows, len(rows))


def _landing_lines(rng: random.Random, reports: list[dict]) -> list[dict]:
    serialisable_reports = [
        row
        for row in reports
        if not any(value in (INFINITY, -INFINITY) for value in row.values())
    ]
    parsing_edge_cases = {
        "severity": ["2.0", " 2", "+3", "high", "99999999999"],
        "start_time": [
            "2023-02-30 10:00:00",
            "2023-1-5 1:02:03",
            "2023-01-05",
            "2023-01-05 10:00:00.123456789",
        ],
        "end_time": [
            "2023-01-05 24:00:00",
            "2023-01-05 10:00:00.",
            "2023-01-05T10:00:00",
            "2023-01-05 10:00:60",
        ],
        "start_lat": ["n/a", "1,5", "-", "7"],
        "amenity": ["Y", "1", "TRUE", "fAlSe", " true"],
    }

    def generate_lines(sample_size: int, columns=RECORD_COLUMNS) -> list[str]:
        rows = rng.sample(serialisable_reports, sample_size)
        rows += [
            rng.choice(rows) | {column: text}
            for column, texts in parsing_edge_cases.items()
            for text in texts
        ]
        return [csv_line(row, columns) for row in rows]

    valid_line = csv_line(make_record("B-1", description="one, two"))
    blank_lines = ["", "   ", "\t", " \t\x01"]
    edge_case_lines = [
        "\N{NBSP}",
        HEADER,
        "-- remark --",
        "#B-2,3",
        ",",
        valid_line + ",surplus",
        valid_line[:-40],
        valid_line,
        valid_line,
    ]
    column_order = [4, 0, 5, 1, 2, 13, 9, 28, 3]
    files = {
        "plain.csv": [
            *blank_lines,
            HEADER,
            *generate_lines(60),
            *blank_lines,
            *edge_case_lines,
            valid_line.replace("Main St", '""'),
        ],
        "spaced +50% é.csv": [
            ",".join(f'"{name.upper()}"' for name in STANDARD_HEADER),
            *generate_lines(10),
            valid_line,
        ],
        "reordered.csv": [
            ",".join(STANDARD_HEADER[index].lower() for index in column_order),
            *generate_lines(10, [RECORD_COLUMNS[index] for index in column_order]),
        ],
        "wider.csv": [
            f"Source,,ID, Severity,{HEADER}",
            *(f"x,,first,1,{line}" for line in generate_lines(10)),
        ],
        "longer.csv": [f"{HEADER},Note", valid_line],
        "headless.csv": generate_lines(3),
        "header_only.csv": [HEADER],
        "blank.csv": ["", " "],
        "other.txt": [HEADER, *generate_lines(10), valid_line],
        "upper.CSV": [HEADER, *generate_lines(3)],
        "_notes.txt": ["a remark", valid_line],
        "a.csv.gz": [HEADER, valid_line],
        ".hidden 12:30.csv": [HEADER, valid_line],
    }
    rows = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return rng.sample(rows, len(rows))


def _stations(rng: random.Random) -> list[dict]:
    stations = [("QAAA", 40.5, -80.0)] * 2 + [
        ("QBBB", 40.5, -80.0),
        ("QAAA", 11.0, -179.0),
        ("QCCC", -90.0, 0.0),
    ]
    stations += [("QDDD", None, -80.0), ("QEEE", NAN, -80.0), ("QFFF", 40.0, 280.0)]
    stations += [
        (f"Q{index:03}", rng.uniform(-80, 80), rng.uniform(-170, 170))
        for index in range(40)
    ]
    return [
        {"airport_code": code, "station_lat": lat, "station_lng": lng}
        for code, lat, lng in stations
    ]
