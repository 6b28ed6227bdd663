"""Check that the operators replacing windows and self-joins match naive implementations and avoid data skew."""

import random
import statistics
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from milepost.operators.asof import asof_lookup
from milepost.operators.graphs import connected_components, find_tree_roots
from milepost.operators.joins import null_safe_join, lookup_join
from milepost.operators.quantiles import exact_quantiles, value_counts
from milepost.operators.running import (
    OrderedGroups,
    group_total,
    max_preceding,
    min_following,
    cumulative_sum,
    with_running_aggregates,
)
from milepost.plans import datasets
from milepost.plans.history import build_severity_history
from milepost.session import overriding
from milepost.sources import inputs
from milepost.sqltext import load_sql
from tests.building import at, make_df, make_record, write_inputs
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    final_plan,
    collect_rows,
)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span multiple blocks, as they do at scale."""
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_running_aggregates_carry_across_blocks(spark, many_partitions):
    rng = random.Random(1)
    groups = {
        key: [rng.randint(-9, 9) for _ in range(size)]
        for key, size in {"a": 1, "hot": 90, None: 30}.items()
    }
    expected = [
        (
            key,
            i,
            value,
            running_sum,
            sum(values),
            max(values[:i], default=None),
            min(values[i + 1 :], default=None),
        )
        for key, values in groups.items()
        for i, (value, running_sum) in enumerate(zip(values, accumulate(values)))
    ]
    df = make_df(spark, [row[:3] for row in expected], "key string, at int, n int")
    aggregates = {
        "a": cumulative_sum("n"),
        "b": group_total("n"),
        "c": max_preceding("n"),
        "d": min_following("n"),
    }
    assert_same_rows(
        collect_rows(with_running_aggregates(df, ["key"], "at", **aggregates)), expected
    )


def test_single_group_is_split_into_balanced_blocks(spark, many_partitions):
    blocks = OrderedGroups.of(
        spark.range(8000).withColumn("key", F.lit("hot")), ["key"], "id"
    ).blocks
    sizes = [
        size for (size,) in collect_rows(blocks.groupBy("_block").count(), "count")
    ]
    assert len(sizes) == 8 and max(sizes) < 1500


def test_versions_are_numbered_across_blocks(spark, awkward_dir, many_partitions):
    versions = build_severity_history(inputs.feed(spark, awkward_dir))
    assert_matches_sql(versions, load_sql("plans/severity_history"), awkward_dir)


def test_quantiles_are_exact(spark, many_partitions):
    rng = random.Random(2)
    groups = {
        "hot": [rng.choice([1.0, rng.random(), 1e9]) for _ in range(300)],
        "pair": [1.0, 4.0],
        None: [7.0] * 3,
    }
    df = make_df(
        spark,
        [(key, x) for key, values in groups.items() for x in [*values, None]],
        "key string, x double",
    )
    summary = exact_quantiles(
        value_counts(df, ["key"], F.col("x")),
        ["key"],
        {"p10": 0.1, "p50": 0.5, "p90": 0.9},
    )
    expected = [
        (
            key,
            len(values),
            statistics.fmean(values),
            *statistics.quantiles(values, n=10, method="inclusive")[::4],
        )
        for key, values in groups.items()
    ]
    assert_same_rows(collect_rows(summary), expected)


def test_asof_lookup_matches_brute_force(spark, many_partitions):
    rng = random.Random(3)
    max_age = timedelta(minutes=30)
    observations = [
        (rng.choice("ab"), at(10 * rng.randrange(60)), rng.choice([None, 1, 2, 3]))
        for _ in range(70)
    ]
    probes = [(key, at(5 * step)) for key in "abc" for step in range(130)]

    def get_latest_value(key, time):
        candidates = [
            (time - obs_time, n)
            for obs_key, obs_time, n in observations
            if obs_key == key and n is not None
        ]
        in_window = [
            (age, n) for age, n in candidates if timedelta(0) <= age <= max_age
        ]
        return min(in_window)[1] if in_window else None

    probes_df = make_df(
        spark,
        [*probes, *probes, (None, at()), ("a", None)],
        "key string, time timestamp",
    )
    observations_df = make_df(
        spark,
        [*observations, (None, at(), 1), ("a", None, 1)],
        "key string, time timestamp, n int",
    )
    result = asof_lookup(probes_df, observations_df, "key", "time", ["n"], max_age)
    assert_same_rows(
        collect_rows(result),
        [(key, time, get_latest_value(key, time)) for key, time in probes],
    )


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    nodes = random.Random(4).sample(range(10_000), 700)
    chain = nodes[:300]
    star = nodes[300:500]
    cycle = nodes[500:505]
    ascending = sorted(nodes[505:])
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [*zip(ascending, ascending[1:]), *edges[:20], (-1, -1)]
    expected = [
        (node, min(group))
        for group in (chain, star, cycle, ascending)
        for node in group
        if node != min(group)
    ]
    assert_same_rows(
        collect_rows(connected_components(make_df(spark, edges, "a int, b int"))),
        expected,
    )


def test_finds_roots_of_deep_and_wide_trees(spark):
    edges = [(node, node - 1) for node in range(1, 200)] + [
        (node, 1000) for node in range(1001, 1100)
    ]
    expected = [(node, 0, node) for node in range(1, 200)] + [
        (node, 1000, 1) for node in range(1001, 1100)
    ]
    assert_same_rows(
        collect_rows(find_tree_roots(make_df(spark, edges, "node int, parent int"))),
        expected,
    )


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, limit, strategy):
    df = make_df(
        spark,
        [(1, "a"), (1, "a"), (2, "b"), (3, "A"), (4, None)],
        "id int, code string",
    )
    lookup = make_df(
        spark,
        [("a", "one"), ("b", "old"), ("b", "new"), (None, "none")],
        "code string, name string",
    )
    joined = lookup_join(df, lookup, ["code"], max_broadcast_bytes=limit)
    assert strategy in final_plan(joined)
    expected = [
        (1, "a", "one"),
        (1, "a", "one"),
        (2, "b", "new"),
        (2, "b", "old"),
        (3, "A", None),
        (4, None, None),
    ]
    assert collect_rows(joined) == expected


def test_null_safe_join_with_aggregate_uses_aqe_skew_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, NULL, id) AS key"
    )
    with overriding(spark, skew_join_conf):
        joined = (
            null_safe_join(df, df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .agg(F.max("count"), F.max("id"))
        )
        assert "skew=true" in final_plan(joined)


def test_silver_applies_window_group_limit_before_shuffle(spark, sample_dir):
    after_shuffle, before_shuffle = final_plan(
        datasets.silver(spark, sample_dir)
    ).split("Exchange hashpartitioning")
    assert "WindowGroupLimit" in before_shuffle and "WindowGroupLimit" in after_shuffle


def test_gold_shuffles_description_only_for_conflicting_ids(spark, tmp_path):
    tied = [
        make_record("tied", description="b", state="AA"),
        make_record("tied", description="a", state="BB"),
    ]
    others = [make_record(f"A-{i % 50}", description=str(i)) for i in range(60)]
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "description#" not in final_plan(
            datasets.gold(spark, write_inputs(tmp_path, accident_reports=others))
        )
        gold = datasets.gold(
            spark, write_inputs(tmp_path, accident_reports=others + tied)
        )
        _, no_conflict_plan, conflict_plan = final_plan(gold).split(
            "Exchange hashpartitioning"
        )
    assert (
        "description#" not in no_conflict_plan.split("BroadcastQueryStage")[0]
        and "LeftSemi" in conflict_plan
    )
    assert collect_rows(gold, "id", "state")[49:] == [("A-9", "ZN"), ("tied", "BB")]


def test_silver_projection_uses_column_pruning_and_predicate_pushdown(
    spark, sample_dir
):
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = final_plan(datasets.silver(spark, sample_dir, "severity"))
    assert "description" not in plan and "LessThanOrEqual(severity,4)" in plan
