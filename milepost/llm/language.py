"""Language identification using prediction by partial matching (PPM).

Each language has a tree of variable-length byte contexts. A byte is encoded in the longest context in which it was
observed, after an escape from each longer context. Escapes follow method C, with exclusion of the bytes that a
longer context has ruled out (Moffat, Implementing the PPM Data Compression Scheme, 1990). The model is static, so
a text's code length is an exact sum over its bytes. The predicted language is the one with the shortest code.

An n-gram (`gram`) is a byte plus its context, packed into an integer with the most recent byte in the lowest bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.blocks import (
    Columns,
    lengths_to_offsets,
    find_sorted,
    map_batches,
    iter_text_blocks,
    make_text_udf,
    to_utf8_bytes,
)
from milepost.llm.corpus import text_or_empty
from milepost.operators.joins import lookup_join
from milepost.workspace import Snapshot

UNDETERMINED = "und"
MAX_ORDER = 6
# Pads the context at the start of a text. This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF

# One entry per context length, from 0: (sorted n-grams, their code lengths, sorted contexts, escape code lengths).
ContextTree = list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]


def fit_language_model(
    docs: DataFrame, order: int = 4, max_grams: int = 8_000_000
) -> LanguageModel:
    """Fit a PPM model with contexts of up to `order` bytes on the full `text` of every row that has a `lang`.

    The trees hold at most `max_grams` entries in total, regardless of corpus size: each language and context length
    gets an equal quota n and keeps the n-grams that account for at least 1 / n of that language's bytes. Rarer n-grams
    are encoded by escaping to a shorter context. Null and empty texts are ignored; duplicate rows count each time.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    labelled = docs.select(F.col("lang").cast("string"), text_or_empty()).where(
        "lang IS NOT NULL"
    )
    partial_counts = map_batches(
        labelled,
        partial(_count_ngrams, order=order),
        "lang string, gram long, count long",
    )
    with Snapshot(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ) as max_order_counts:
        totals = max_order_counts.rows.groupBy("lang").agg(
            F.sum("count").alias("total")
        )
        with Snapshot(totals) as lang_totals:
            quota = max_grams // (max(1, lang_totals.measures["rows"]) * (order + 1))
            exploded = max_order_counts.rows.withColumn(
                "length", F.explode(F.sequence(F.lit(0), F.lit(order)))
            )
            suffix = F.expr("gram & (shiftleft(256L, 8 * length) - 1)").alias("gram")
            counts = exploded.groupBy("lang", "length", suffix).agg(
                F.sum("count").alias("count")
            )
            frequent = lookup_join(counts, lang_totals.rows, ["lang"]).where(
                f"double(count) * {quota} >= total"
            )
            ngrams = frequent.drop("total").toArrow().sort_by("gram")
    languages = sorted(pc.unique(ngrams["lang"]).to_pylist())
    return LanguageModel(
        order,
        {
            lang: _build_context_tree(ngrams.filter(pc.field("lang") == lang), order)
            for lang in languages
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, its `score` and the text's `code_bits` in that language, one row per input row.

    The score is the text's likelihood in that language, normalised over all languages. Ties are broken by language
    name. A text that is null or has no letters gets "und", with score 0 and a null code length, as does every text if
    the model has no languages. Ids do not affect the result, and other columns are ignored.
    """
    trees = docs.sparkSession.sparkContext.broadcast(model.trees)
    schema = "lang_pred string, score double, code_bits double"
    predict_udf = make_text_udf(
        partial(_predict_languages, trees=trees, order=model.order), schema
    )
    return docs.select("doc_id", predict_udf(text_or_empty()).alias("guess")).select(
        "doc_id", "guess.*"
    )


def code_lengths(tree: ContextTree, ngrams: np.ndarray) -> np.ndarray:
    """Return the number of bits needed to encode the last byte of each n-gram."""
    bits = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    for length in reversed(range(len(tree))):
        known_ngrams, ngram_bits, contexts, escape_bits = tree[length]
        suffixes = ngrams[pending] & ((256 << 8 * length) - 1)
        matched, positions = find_sorted(known_ngrams, suffixes)
        bits[pending[matched]] += ngram_bits[positions]
        pending = np.delete(pending, matched)
        suffixes = np.delete(suffixes, matched)
        matched, positions = find_sorted(contexts, suffixes >> 8)
        bits[pending[matched]] += escape_bits[positions]
    bits[pending] += 8
    return bits


def _build_context_tree(ngram_counts: pa.Table, order: int) -> ContextTree:
    """Build one language's tree. Exclusion scales the shorter context uniformly, so it is folded into the escape."""
    tree = []
    for length in range(order + 1):
        level = ngram_counts.filter(pc.field("length") == length)
        ngrams = level["gram"].to_numpy()
        counts = level["count"].to_numpy()
        contexts, context_ids, distinct_counts = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_ids, counts) + distinct_counts
        excluded_mass = np.bincount(context_ids, np.exp2(-code_lengths(tree, ngrams)))
        escape_probs = distinct_counts / totals / (1 - excluded_mass)
        tree.append(
            (
                ngrams,
                -np.log2(counts / totals[context_ids]),
                contexts,
                -np.log2(escape_probs),
            )
        )
    return tree


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte, including the padding after each text, and each text's start offset."""
    padding = bytes([_PADDING_BYTE]) * 7
    encoded = to_utf8_bytes(texts)
    data = padding.join([b"", *encoded, b""])
    windows = np.ndarray((len(data) - 7,), ">i8", data, strides=(1,))
    return (
        windows & ((256 << 8 * order) - 1),
        lengths_to_offsets([len(text) + 7 for text in encoded])[:-1],
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[Columns]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            block_counts = []
            for block in iter_text_blocks(
                [batch.filter(pc.equal(batch["lang"], lang))]
            ):
                ngrams, counts = np.unique(
                    _extract_ngrams(block["text"], order)[0], return_counts=True
                )
                block_counts.append(
                    pa.table({"gram": ngrams, "count": counts}).filter(
                        ngrams & 255 != _PADDING_BYTE
                    )
                )
            totals = (
                pa.concat_tables(block_counts)
                .group_by("gram", use_threads=False)
                .aggregate([("count", "sum")])
            )
            ngrams = totals["gram"].to_numpy()
            counts = totals["count_sum"].to_numpy()
            yield {
                "lang": pa.repeat(lang, len(ngrams)),
                "gram": ngrams,
                "count": counts,
            }


def _predict_languages(texts: pa.Array, trees: Broadcast, order: int) -> Columns:
    if not trees.value:
        return {
            "lang_pred": [UNDETERMINED] * len(texts),
            "score": [0] * len(texts),
            "code_bits": [None] * len(texts),
        }
    ngrams, starts = _extract_ngrams(texts, order)
    encoded = pc.dictionary_encode(pa.array(ngrams))
    unique_ngrams = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    in_text = unique_ngrams & 255 != _PADDING_BYTE
    ngram_bits = (
        code_lengths(tree, unique_ngrams) * in_text for tree in trees.value.values()
    )
    bits = np.array(
        [np.add.reduceat(lengths[indices], starts) for lengths in ngram_bits]
    )
    min_bits = bits.min(axis=0)
    has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    return {
        "lang_pred": np.where(
            has_letters,
            np.array(list(trees.value), object)[bits.argmin(axis=0)],
            UNDETERMINED,
        ),
        "score": has_letters / np.exp2(min_bits - bits).sum(axis=0),
        "code_bits": pa.array(min_bits, mask=~has_letters),
    }
