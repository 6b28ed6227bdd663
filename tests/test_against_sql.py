"""Check queries against their reference SQL, where available, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from milepost.cli.catalogue import queries
from milepost.sqltext import load_sql
from tests.comparing import assert_matches_sql, collect_rows

QUERIES = queries()
STATEMENTS = {
    name: f"{package}/{name}"
    for name, query in QUERIES.items()
    for package in [query.__module__.split(".")[1]]
    if (files("milepost") / package / "sql" / f"{name}.sql").is_file()
}
# Queries with a processing timestamp column, which the reference SQL cannot reproduce.
TIMESTAMPED_QUERIES = {
    "silver_clean": ("silver_processed_at", "plans/silver_rows"),
    "gold_features": ("gold_processed_at", "plans/gold_rows"),
    "processing_stamp": ("processed_at", "operators/stamped_rows"),
    "stream_bronze_ingest": ("ingestion_timestamp", "streaming/streamed_bronze_rows"),
    "stream_lineage_columns": ("ingestion_timestamp", "streaming/lineage_rows"),
}


@pytest.fixture
def on_all_tables(sample_dir, awkward_dir, empty_dir):
    """Run a check on the three data directories concurrently, since such small jobs leave most cores idle."""

    def run(check):
        with ThreadPoolExecutor() as pool:
            list(pool.map(check, [sample_dir, awkward_dir, empty_dir]))

    return run


@pytest.mark.parametrize("name", TIMESTAMPED_QUERIES)
def test_timestamped_query_matches_sql_and_has_single_timestamp(
    spark, on_all_tables, name
):
    timestamp_col, sql_name = TIMESTAMPED_QUERIES[name]

    def check(data_dir):
        result = QUERIES[name](spark, data_dir)
        assert_matches_sql(result.drop(timestamp_col), load_sql(sql_name), data_dir)
        timestamps = set(collect_rows(result, timestamp_col))
        assert len(timestamps) <= 1 and (None,) not in timestamps

    on_all_tables(check)
