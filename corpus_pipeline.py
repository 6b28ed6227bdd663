"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory containing the `labels` and
`benchmark` tables. All stages except the last preserve the input columns. See each operator's docstring for how it
handles null ids and texts, duplicate rows and extra columns. Empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from milepost.llm.corpus import read_table, working_on
from milepost.llm.decontamination import drop_contaminated
from milepost.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from milepost.llm.packing import pack_sequences
from milepost.llm.secret_scan import SecretLedger
from milepost.llm.tokens import TextEncoder, get_tokenizer_path
from milepost.llm.toxicity import drop_toxic, fit_toxicity
from milepost.workspace import Snapshot, new_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop any document scoring >= 0.5. No-op without labels."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars` to match. No documents are dropped."""
    return SecretLedger(spark, new_folder(spark, "secret-ledger")).redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed sequence of at most 1024 token ids, with its source document segments."""
    return pack_sequences(
        docs,
        TextEncoder(spark, get_tokenizer_path("byte_bpe_50k.json"), end_id=2),
        length=1024,
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, keeping only the latest stage's Parquet snapshot in shared storage.

    The shuffle partition count scales with the input size unless it is set explicitly on the session.
    """
    previous_snapshot = None
    with working_on(spark, sf_dir, "documents") as docs:
        for _, stage in STAGES:
            snapshot = Snapshot(stage(spark, docs, sf_dir))
            if previous_snapshot:
                previous_snapshot.discard()
            docs, previous_snapshot = snapshot.rows, snapshot
    return docs
