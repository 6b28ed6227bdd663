"""The toxic term and the credential in this file are synthetic test data."""

import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from milepost.llm.tokens import get_tokenizer_path
from milepost.session import SHUFFLE_PARTITIONS, overriding
from milepost.workspace import materialise
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, text, with_clashing_columns

TOXIC = set(range(0, 100, 5))
COPIES = {201, 202}
QUOTING = 203
LEAKING = 204
MASKED = "use password: [REDACTED] here"


def write_corpus(spark, corpus_dir: Path, texts=(), labels=(), items=()) -> str:
    rows = [
        (doc_id, content, "en", None, len(content or "")) for doc_id, content in texts
    ]
    docs = make_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    with_clashing_columns(docs).coalesce(2).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    make_df(spark, items, "item_id long, text string").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(1)
    question = text(rng, 30)
    texts = {
        n: f"{text(rng, 60)}. {text(rng, 5)}{' grobble' * (n in TOXIC)}. {text(rng, 60)}"
        for n in range(100)
    }
    texts |= {
        201: texts[1],
        202: texts[1] + " again",
        QUOTING: f"{text(rng, 99)} {question}",
    }
    texts |= {
        LEAKING: "use password: hunter22 here",
        None: "no id",
        **dict(enumerate(EDGE_CASE_TEXTS, 300)),
    }
    labels = [(n, int(n in TOXIC)) for n in range(80)]
    rows = [*texts.items(), (2, texts[2])]
    return (
        write_corpus(
            spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, question)]
        ),
        texts,
    )


def test_each_stage_processes_previous_output_with_broadcasts_disabled(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr("milepost.llm.corpus.MAX_BROADCAST_ENTRIES", -1)
    monkeypatch.setattr("milepost.llm.secret_scan.MAX_BROADCAST_ENTRIES", -1)
    corpus_dir, texts = corpus
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    remaining_ids = set(texts)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for (_, stage), dropped_ids in zip(
            corpus_pipeline.STAGES, [TOXIC, COPIES, {QUOTING}, set()]
        ):
            docs, remaining_ids = (
                materialise(stage(spark, docs, corpus_dir)),
                remaining_ids - dropped_ids,
            )
            assert (
                docs.dtypes == input_dtypes
                and {doc_id for (doc_id,) in collect_rows(docs, "doc_id")}
                == remaining_ids
            )
    assert collect_rows(docs.where(f"doc_id = {LEAKING}"), "text", "n_chars") == [
        (MASKED, len(MASKED))
    ]


def test_packed_sequences_decode_to_retained_texts(spark, corpus):
    corpus_dir, texts = corpus
    sequences = corpus_pipeline.run(spark, corpus_dir).collect()
    pieces = [
        (p.piece, p.doc_id, row.ids[p.offset : p.offset + p.length])
        for row in sequences
        for p in row.pieces
    ]
    tokens_by_doc = {}
    for _, doc_id, piece_tokens in sorted(pieces, key=lambda piece: piece[0]):
        tokens_by_doc.setdefault(doc_id, []).extend(piece_tokens)
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    retained = {
        doc_id: content or ""
        for doc_id, content in texts.items()
        if doc_id not in {*TOXIC, *COPIES, QUOTING}
    }
    decoded = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    # A long run of "a" matches the hex secret rule, so it is redacted too.
    assert decoded == retained | {
        LEAKING: MASKED,
        300 + EDGE_CASE_TEXTS.index("a" * 5000): "[REDACTED]",
    }


def test_shuffle_partitions_scale_with_corpus_size_unless_configured(
    spark, corpus, monkeypatch
):
    partition_counts = []
    configured_partitions = spark.conf.get(SHUFFLE_PARTITIONS)

    def record_partition_count(spark, docs, corpus_dir):
        partition_counts.append(int(spark.conf.get(SHUFFLE_PARTITIONS)))
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("note", record_partition_count)])
    monkeypatch.setattr("milepost.files.FileSystem.size", lambda self, path: 32 << 30)
    corpus_pipeline.run(spark, corpus[0])
    spark.conf.unset(SHUFFLE_PARTITIONS)
    try:
        corpus_pipeline.run(spark, corpus[0])
        assert (
            partition_counts == [int(configured_partitions), 3072]
            and spark.conf.get(SHUFFLE_PARTITIONS, None) is None
        )
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, configured_partitions)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).count() == 0
