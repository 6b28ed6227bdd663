"""Test spatial searches against brute-force pairwise comparison."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from milepost.plans import datasets
from milepost.spatial import queries
from milepost.spatial.clusters import cluster_locations
from milepost.spatial.incidents import find_secondaries, group_incidents
from milepost.spatial.stations import find_nearest_stations
from milepost.sqltext import load_sql
from tests.building import at, make_df, make_record, make_records_df, write_inputs
from tests.comparing import assert_matches_sql, collect_rows

DEGREES_PER_MILE = math.degrees(1 / 3958.8)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write dense report clusters: within a square mile, at one point, at one instant, on the date line and at the pole."""
    rng = random.Random(5)
    events = [
        (
            40 + rng.random() * DEGREES_PER_MILE,
            -80 + rng.random() * DEGREES_PER_MILE,
            rng.uniform(0, 90),
        )
        for _ in range(500)
    ]
    events += [(40.0, -80.0, rng.randrange(200)) for _ in range(80)] + [
        (40.001, -80.0, 30)
    ] * 40
    events += [
        (
            0.0,
            rng.choice([-1, 1]) * (180 - rng.random() * DEGREES_PER_MILE / 2),
            rng.uniform(0, 40),
        )
        for _ in range(60)
    ]
    events += [
        (
            90 - rng.random() * DEGREES_PER_MILE / 2,
            rng.uniform(-180, 180),
            rng.uniform(0, 40),
        )
        for _ in range(60)
    ]
    reports = [
        make_record(
            f"A-{n}",
            start_lat=lat,
            start_lng=lng,
            start_time=at(minutes),
            severity=rng.randint(1, 4),
        )
        for n, (lat, lng, minutes) in enumerate(rng.sample(events, len(events)))
    ]
    return write_inputs(tmp_path_factory.mktemp("crowded"), accident_reports=reports)


@pytest.mark.parametrize("per_task", [40, 1000])
def test_secondary_accidents_match_brute_force_when_boxes_are_split(
    spark, crowded_dir, per_task
):
    secondaries = find_secondaries(
        datasets.silver(spark, crowded_dir),
        max_sites_per_box=8,
        max_sites_per_task=per_task,
    )
    assert_matches_sql(
        secondaries, load_sql("spatial/secondary_accidents"), crowded_dir
    )


def test_incident_groups_match_brute_force_when_boxes_are_split(spark, crowded_dir):
    groups = group_incidents(datasets.silver(spark, crowded_dir), max_sites_per_box=2)
    assert_matches_sql(groups, load_sql("spatial/same_incident_groups"), crowded_dir)


@pytest.mark.parametrize("per_box", [0, 512], ids=["as a crowd", "site by site"])
def test_secondary_accident_time_and_distance_boundaries(spark, per_box):
    candidates = {
        "at five minutes": (at(5), 0.0),
        "just after five minutes": (at(5, microseconds=1), 0.0),
        "at an hour": (at(60), 0.0),
        "just after an hour": (at(60, microseconds=1), 0.0),
        "just within half a mile": (at(30), 0.49999999),
        "just beyond half a mile": (at(30), 0.50000001),
    }
    rows = []
    for lng, (name, (time, miles)) in enumerate(candidates.items()):
        rows.append(make_record(f"before {name}", start_lng=float(lng)))
        rows.append(
            make_record(
                name,
                start_lng=float(lng),
                start_lat=40 + miles * DEGREES_PER_MILE,
                start_time=time,
            )
        )
    secondaries = collect_rows(
        find_secondaries(make_records_df(spark, *rows), max_sites_per_box=per_box),
        "id",
        "gap_seconds",
    )
    assert secondaries == [
        ("at an hour", 3600),
        ("just after five minutes", 300),
        ("just within half a mile", 1800),
    ]


def test_nearest_stations_match_brute_force_worldwide(spark, tmp_path):
    rng = random.Random(6)
    accident_coords = [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)
    ] + [(-90.0, 180.0), (90.0, -180.0)]
    accident_coords += [(rng.gauss(40, 0.5), rng.gauss(-80, 0.5)) for _ in range(100)]
    station_coords = [
        (rng.gauss(40, 0.3), rng.gauss(-80, 0.3)) for _ in range(1200)
    ] + [(-70.0, 179.0), (85.0, 10.0)]
    data_dir = write_inputs(
        tmp_path,
        accident_reports=[
            make_record(f"A-{n}", start_lat=lat, start_lng=lng)
            for n, (lat, lng) in enumerate(accident_coords)
        ],
        weather_stations=[
            {"airport_code": f"Q{n}", "station_lat": lat, "station_lng": lng}
            for n, (lat, lng) in enumerate(station_coords)
        ],
    )
    assert_matches_sql(
        queries.nearest_station(spark, data_dir),
        load_sql("spatial/nearest_station"),
        data_dir,
    )


def test_nearly_equidistant_stations_are_all_compared(spark):
    station_rows = [
        (f"Q{n:02}", 80.0 + (n == 17) * 1e-5, n * 10.0 - 180) for n in range(36)
    ]
    stations = make_df(
        spark,
        station_rows,
        "airport_code string, station_lat double, station_lng double",
    )
    pole_accident_df = make_records_df(
        spark, make_record(start_lat=90.0, airport_code="Q17")
    )
    assert collect_rows(
        find_nearest_stations(pole_accident_df, stations, max_shortlist=4),
        "code_matches",
    ) == [(True,)]


def test_accidents_map_to_nearest_centroid_and_centroids_are_cluster_means(
    spark, data_dir
):
    clusters = defaultdict(list)
    for _, lat, lng, cluster_no, *centroid in collect_rows(
        queries.location_clusters(spark, data_dir)
    ):
        clusters[cluster_no, tuple(centroid)].append((lat, lng))
    point_counts = Counter(point for cluster in clusters.values() for point in cluster)
    assert point_counts == Counter(
        collect_rows(datasets.silver(spark, data_dir, "start_lat", "start_lng"))
    )
    assert sorted(cluster_no for cluster_no, _ in clusters) == list(
        range(min(20, len(point_counts)))
    )

    for (_, centroid), cluster in clusters.items():
        assert math.dist(centroid, tuple(map(fmean, zip(*cluster)))) <= 0.1
        for point in set(cluster):
            assert (
                math.dist(point, centroid)
                <= min(math.dist(point, other) for _, other in clusters) + 1e-9
            )
    global_centroid = tuple(map(fmean, zip(*point_counts.elements())))
    within_cluster_sse = sum(
        math.dist(point, centroid) ** 2
        for (_, centroid), cluster in clusters.items()
        for point in cluster
    )
    assert within_cluster_sse <= 0.2 * sum(
        math.dist(point, global_centroid) ** 2 for point in point_counts.elements()
    )


@pytest.mark.parametrize(
    "lats", [[7.0], [0.0, -0.0, 0.1, 0.1, 0.1, 5.0], [1.001, 1.002, 1.003]]
)
def test_small_input_gets_one_cluster_per_distinct_point(spark, lats):
    df = make_records_df(
        spark, *(make_record(f"A-{n}", start_lat=lat) for n, lat in enumerate(lats))
    )
    assert set(collect_rows(cluster_locations(df), "cluster_no", "start_lat")) == set(
        enumerate(sorted(set(lats)))
    )
