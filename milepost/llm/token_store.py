"""Store a tokenized corpus in ORC files, sorted by document id.

ORC stores the ids with integer run-length encoding, in stripes that separate tasks can read. Every stripe has a row
index with min/max `doc_id` statistics and a Bloom filter for each row group, so a document lookup skips the files,
stripes and row groups that cannot match.

Each task writes one shard, with token offsets starting at 0. A small lookup table holds each shard's global offset.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.llm.blocks import Columns, to_list_array, map_batches, iter_text_blocks
from milepost.llm.corpus import select_texts
from milepost.llm.tokens import ENCODING_BLOCK_BYTES, TextEncoder
from milepost.operators.joins import lookup_join

_ENCODED_SCHEMA = "doc_id long, start_in_shard long, n_tokens long, ids array<int>"


@dataclass(frozen=True)
class StripeLayout:
    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, str]:
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            # Each row is a whole document, so it takes few rows to fill a stripe.
            "orc.rows.between.memory.checks": "100",
            "orc.row.index.stride": str(self.rows_per_index_entry),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    layout: StripeLayout = StripeLayout(),
) -> None:
    """Tokenize every row and write the result under `path`, which must not already contain a store.

    A null or empty text encodes to just the end token id. Null ids sort first. Rows with duplicate ids are all kept,
    ordered by text hash. Other columns are ignored. The shard table is written last, so a readable store is always
    complete.
    """
    sort_cols = ["doc_id", "tie_break"]
    partitioned = (
        select_texts(docs)
        .withColumn("tie_break", F.xxhash64("text"))
        .repartitionByRange(*sort_cols)
    )
    encoded = map_batches(
        partitioned.sortWithinPartitions(*sort_cols),
        partial(_encode_shard, encoder=encoder),
        _ENCODED_SCHEMA,
    )
    encoded.withColumn("shard", F.spark_partition_id()).write.options(
        **layout.options()
    ).orc(f"{path}/tokens")

    shard_sizes = (
        _read_token_rows(docs.sparkSession, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{path}/shards"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to the ORC indexes.
    """
    shards = spark.read.schema("shard int, shard_start long").orc(f"{path}/shards")
    with_offsets = lookup_join(_read_token_rows(spark, path), shards, ["shard"])
    return with_offsets.selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
    )


def _read_token_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_ENCODED_SCHEMA}, shard int").orc(f"{path}/tokens")


def _encode_shard(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[Columns]:
    tokens_written = 0
    for block in iter_text_blocks(batches, ENCODING_BLOCK_BYTES):
        ids, offsets = encoder.encode(block["text"])
        yield {
            "doc_id": block["doc_id"],
            "start_in_shard": tokens_written + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_list_array(ids, offsets),
        }
        tokens_written += len(ids)
