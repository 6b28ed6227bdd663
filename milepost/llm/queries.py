"""Queries that run each corpus operator on a full table in a data directory, using production settings.

An operator's eager steps use a shuffle partition count based on the table's size. The final step is lazy and runs
with the session settings in effect when the caller evaluates the result.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.blocks import Columns, flatten_list_array, map_batches
from milepost.llm.chunk_dedup import remove_repeated_passages
from milepost.llm.corpus import read_table, working_on
from milepost.llm.decontamination import contamination
from milepost.llm.embedding_dedup import near_duplicate_vectors
from milepost.llm.jaccard_join import SimilarityConfig, similar_documents
from milepost.llm.language import fit_language_model, identify_languages
from milepost.llm.packing import pack_sequences
from milepost.llm.secret_scan import BASE_RULES, REPORT_RULES, SecretLedger
from milepost.llm.token_store import read_token_store, write_token_store
from milepost.llm.tokens import TextEncoder, get_tokenizer_path
from milepost.llm.toxicity import fit_toxicity, score_toxicity
from milepost.llm.warc import build_page_index, read_archives, write_archives
from milepost.workspace import new_folder


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label at a cosine similarity threshold of 0.98 and pick one to keep per cluster."""
    with working_on(spark, data_dir, "embeddings") as vectors:
        return near_duplicate_vectors(vectors, min_cosine=0.98)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order, and locate the overlap."""
    with working_on(spark, data_dir, "documents") as docs:
        return contamination(docs, read_table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages from each document that also appear in an earlier document."""
    with working_on(spark, data_dir, "documents") as docs:
        return remove_repeated_passages(docs)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=5)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "offending"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents using three-word shingles and a Jaccard similarity threshold of 0.9."""
    with working_on(spark, data_dir, "documents") as docs:
        return similar_documents(docs, SimilarityConfig(words=3, percent=90)).drop(
            "content_id"
        )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets with a new ledger. Return each document's findings, plus counts and a digest for base rules."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    ledger = SecretLedger(spark, new_folder(spark, "secret-ledger"), REPORT_RULES)
    with working_on(spark, data_dir, "documents") as docs:
        findings = ledger.findings(docs.select("doc_id", "text"))
    base_kinds = [rule.kind for rule in BASE_RULES]
    return findings.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to ORC as token ids, then read back each document's offset, length and checksum."""
    path = new_folder(spark, "token-store")
    encoder = TextEncoder(spark, get_tokenizer_path("word_bpe_49k.json"), end_id=1)
    with working_on(spark, data_dir, "documents") as docs:
        write_token_store(docs, path, encoder)
    return _compute_checksums(read_token_store(spark, path))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 1024-token sequences and return one row per piece with its position and checksum."""
    encoder = TextEncoder(spark, get_tokenizer_path("byte_bpe_50k.json"), end_id=2)
    sequences = pack_sequences(
        read_table(spark, data_dir, "documents"), encoder, length=1024
    )

    def explode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            token_ids, offsets = flatten_list_array(batch["ids"])
            pieces, row_indices = (
                batch["pieces"].flatten(),
                batch["pieces"].value_parent_indices().to_numpy(),
            )
            starts = offsets[row_indices] + pieces.field("offset").to_numpy()
            checksums = [
                _crc32(token_ids[start:end])
                for start, end in zip(
                    starts, starts + pieces.field("length").to_numpy()
                )
            ]
            columns = {field.name: pieces.field(field.name) for field in pieces.type}
            yield columns | {
                "ids_crc32": checksums,
                "sequence_id": batch["sequence_id"].take(row_indices),
            }

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return map_batches(sequences, explode_pieces, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives with revisit records, then index what the fault-tolerant reader recovers."""
    path = new_folder(spark, "archives")
    with working_on(spark, data_dir, "pages") as pages:
        write_archives(pages, path, min_revisit_bytes=1000)
    return build_page_index(read_archives(spark, path))


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _crc32(token_ids: np.ndarray) -> int:
    return zlib.crc32(token_ids.astype("<u4"))


def _compute_checksums(tokens_df: DataFrame) -> DataFrame:
    def checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            token_ids, offsets = flatten_list_array(batch["ids"])
            checksums = [
                _crc32(token_ids[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
            yield {name: batch[name] for name in ("doc_id", "start", "n_tokens")} | {
                "ids_crc32": checksums
            }

    return map_batches(
        tokens_df,
        checksum_batches,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )
