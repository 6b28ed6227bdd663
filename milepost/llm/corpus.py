"""Utilities for reading corpus tables and joining per-document results back to the source rows.

A document has a `doc_id` and a `text`. Ids may be null or duplicated, so the join key is the text's digest, combined
with the id when identical texts can have different results. Null text is treated as an empty string.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.session import sized_shuffle_partitions
from milepost.workspace import Snapshot

# At a few ids or one digest per entry, this caps the broadcast hash table at about 100 MB.
MAX_BROADCAST_ENTRIES = 500_000
# Texts and their shingle keys use more memory than ordinary records. Target about 10 MB of Parquet per partition.
_SHUFFLE_COST_FACTOR = 3


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


@contextmanager
def working_on(
    spark: SparkSession, data_dir: str, table_name: str
) -> Iterator[DataFrame]:
    """Read a table and scale shuffle partitions to its size within the context, unless the session sets the count."""
    with sized_shuffle_partitions(
        spark, f"{data_dir}/{table_name}.parquet", weight=_SHUFFLE_COST_FACTOR
    ):
        yield read_table(spark, data_dir, table_name)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias("text")


def content_id() -> Column:
    """Return the SHA-256 digest of a row's text."""
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("content_id")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, a non-null `text` and `extra_cols`, dropping other columns to avoid name collisions."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty(), *extra_cols)


def broadcast_if_small(
    df: DataFrame, entries_per_row: Column | None = None
) -> DataFrame:
    """Materialise the narrow side of a join and broadcast it if it has at most `MAX_BROADCAST_ENTRIES` entries.

    Otherwise both sides are shuffled. Each row counts as one fixed-width entry unless `entries_per_row` is given.
    """
    snapshot = Snapshot(
        df, entries=F.sum(F.lit(1) if entries_per_row is None else entries_per_row)
    )
    is_small = (snapshot.measures["entries"] or 0) <= MAX_BROADCAST_ENTRIES
    return F.broadcast(snapshot.keep()) if is_small else snapshot.keep()


def join_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to results on `content_id`, and also on `doc_id` if `results` has that column.

    The document columns are nested in a `doc` struct to avoid name collisions with the result columns.
    """
    nested_docs = docs.select(
        F.struct("*").alias("doc"), content_id().alias("doc_content")
    )
    join_condition = F.col("doc_content") == F.col("content_id")
    if "doc_id" in results.columns:
        join_condition &= F.equal_null("doc.doc_id", "doc_id")
    return nested_docs.join(results, join_condition, how).drop(
        "doc_content", "content_id", "doc_id"
    )


def replace_doc_text(docs: DataFrame, text: Column) -> Column:
    """Replace the text in the `doc` struct from `join_results`, updating `n_chars` if `docs` has that column."""
    doc = F.col("doc").withField("text", text)
    if "n_chars" not in docs.columns:
        return doc
    return doc.withField(
        "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
    )
