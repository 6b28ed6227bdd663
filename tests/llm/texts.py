"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vé",
    "on",
    "dri",
    "pel",
    "zu",
    "ñor",
)
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "doc",
    "content_id",
    "row",
    "node",
    "score",
    "verdict",
    "guess",
    "found",
    "digest",
    "ids",
    "shard",
    "part",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\t",
    "one",
    "two words",
    "!?",
    "🚧 ünï ÇÖDE 中文 \u0301x",
    "a" * 5000,
    "ha " * 3000,
)


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of the words with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with the operators' internal names."""
    return with_clashing_columns(make_df(spark, rows, "doc_id long, text string"))


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_corpus_sql(sql: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages"):
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection.sql(sql).fetchall()


def brute_force_classes(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return (id, degree, minimum id in the connected component) per row by checking all pairs of row indices."""
    degrees = [0] * len(ids)
    components = [{row} for row in range(len(ids))]
    for a, b in combinations(range(len(ids)), 2):
        if has_edge(a, b):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    min_ids = [
        min((ids[row] for row in rows if ids[row] is not None), default=None)
        for rows in components
    ]
    return list(zip(ids, degrees, min_ids))
