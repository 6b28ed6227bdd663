"""Toxicity scoring with multiple-instance learning: sentence scores are learned from document-level labels.

A sentence's score is a logistic function of its word weights, shifted to be 0 when it has no cue words. A document is
clean only if all its sentences are, so its score is their noisy-OR, 1 - (1 - leak) * product of (1 - sentence score).
The leak term accounts for toxic documents that no word explains. Length alone therefore never makes a document toxic.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.blocks import (
    Columns,
    to_list_array,
    find_sorted,
    flatten_list_array,
    map_blocks,
    make_text_udf,
)
from milepost.llm.corpus import select_texts, text_or_empty
from milepost.llm.words import to_characters, letters_and_digits, split_words
from milepost.workspace import Snapshot

_SENTENCE_ENDS = [ord(char) for char in "\n.!?。！？"]
_PREDICTION_SCHEMA = "score double, n_sentences int, offending array<struct<start: int, end: int, score: double>>"
_BAGS_SCHEMA = "digest long, toxic boolean, sentences array<int>, cues array<int>, before array<long>"
# The weight at which a sentence has even odds of being toxic. The prior for a clearly toxic word is just below it, so
# it takes two such words to flag a document unless the labels show that one is enough.
_EVEN_WEIGHT, _CLEAR_WEIGHT = 8.0, 7.7
# The prior log-odds that a word is toxic: about one in 20,000.
_CUE_PRIOR_LOG_ODDS = -10.0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a toxicity model.

    At most `max_documents` labelled documents are sampled by id hash. Spark counts their words and selects as cues
    the `max_cues` most strongly associated with toxic documents. Only occurrences of those cues are collected to the
    driver. `penalty` is the L1 regularisation strength: the log-likelihood cost per unit a weight is from its prior.
    """

    max_documents: int = 30_000
    max_cues: int = 4096
    penalty: float = 0.3
    steps: int = 300


class Sentences(NamedTuple):
    """A block's sentences that contain words: each one's text index and span, and each word's hash and sentence."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    word_sentences: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        characters = to_characters(texts)
        words = split_words(characters, letters_and_digits)
        words_before_ends = np.searchsorted(
            words.starts, np.flatnonzero(np.isin(characters.points, _SENTENCE_ENDS))
        )
        lengths = np.diff(words_before_ends, prepend=0)
        last_words = words_before_ends[lengths > 0] - 1
        lengths = lengths[lengths > 0]
        text_indices = words.text_numbers()[last_words]
        text_starts = characters.bounds[text_indices]
        starts = words.starts[last_words - lengths + 1] - text_starts
        ends = words.ends[last_words] - text_starts
        return cls(
            text_indices,
            starts,
            ends,
            words.hashes.view(np.int64),
            np.repeat(np.arange(len(lengths)), lengths),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted parameters: the sorted cue word hashes, their weights, and the log-odds of the leak term."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def judge(self, texts: pa.Array, threshold: float) -> Columns:
        sentences = Sentences.of(texts)
        matches, cue_indices = find_sorted(self.cues, sentences.words)
        weights = np.bincount(
            sentences.word_sentences[matches],
            self.weights[cue_indices],
            len(sentences.texts),
        )
        hazards = _sentence_hazard(weights)
        doc_scores = -np.expm1(
            -_hazard(self.leak) - np.bincount(sentences.texts, hazards, len(texts))
        )

        sentence_scores = -np.expm1(-hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, sentences.texts, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_scores, threshold), np.inf
        )
        flagged = np.flatnonzero(sentence_scores >= cutoffs[sentences.texts])
        fields = (
            sentences.starts[flagged],
            sentences.ends[flagged],
            sentence_scores[flagged],
        )
        offsets = np.searchsorted(
            sentences.texts[flagged], np.arange(len(texts) + 1)
        ).astype(np.int32)
        offending = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        )
        sentence_counts = np.bincount(sentences.texts, minlength=len(texts))
        return {
            "score": doc_scores,
            "n_sentences": sentence_counts,
            "offending": offending,
        }


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `score`, `n_sentences` and the `offending` sentences for every row, regardless of its id.

    If a document reaches the threshold, `offending` lists the start, end and score of each sentence that also reaches
    it, falling back to the highest-scoring one. A null text or one without words gets the leak probability as its
    score. Other columns are ignored.
    """
    return docs.select(
        "doc_id", _predict_toxicity(model, threshold).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns. Requires no shuffle."""
    return docs.where(_predict_toxicity(model, threshold)["score"] < threshold)


def _predict_toxicity(model: ToxicityModel, threshold: float) -> Column:
    return make_text_udf(partial(model.judge, threshold=threshold), _PREDICTION_SCHEMA)(
        text_or_empty()
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents listed in `labels`, which has the columns `doc_id` and `toxic` (0 or 1).

    Labels with a null in either column are ignored. Texts are deduplicated and count as toxic if any duplicate is
    labelled toxic. If there are no toxic documents, the model classifies everything as clean.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.bool_or("toxic").alias("toxic"))
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        config.max_documents
    )
    examples = (
        select_texts(docs)
        .join(F.broadcast(sample), "doc_id")
        .groupBy("text")
        .agg(F.bool_or("toxic").alias("toxic"))
    )
    with Snapshot(examples, toxic=F.count_if("toxic")) as snapshot:
        n_toxic = snapshot.measures["toxic"]
        if not n_toxic:
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), leak=-np.inf)
        cues = _select_cue_words(
            snapshot.rows, n_toxic, snapshot.measures["rows"] - n_toxic, config.max_cues
        )
        bags = map_blocks(
            snapshot.rows.withColumn("digest", F.xxhash64("text")),
            partial(_build_bags, cues=cues),
            _BAGS_SCHEMA,
        )
        return _maximise_likelihood(bags.toArrow().sort_by("digest"), cues, config)


def _select_cue_words(
    examples: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> np.ndarray:
    """Return the sorted hashes of the top `limit` words by z-score.

    A word must occur in at least two toxic documents and be at least twice as frequent in toxic as in clean ones.
    """

    def count_doc_frequencies(block: pa.RecordBatch) -> Columns:
        words = split_words(to_characters(block["text"]), letters_and_digits)
        vocab, vocab_indices = np.unique(
            words.hashes.view(np.int64), return_inverse=True
        )
        pairs = np.sort(vocab_indices * len(block) + words.text_numbers())
        word_indices, text_indices = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], len(block)
        )
        is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        toxic_counts, clean_counts = (
            np.bincount(word_indices[mask], minlength=len(vocab))
            for mask in (is_toxic, ~is_toxic)
        )
        return {"word": vocab, "toxic": toxic_counts, "clean": clean_counts}

    partial_counts = map_blocks(
        examples, count_doc_frequencies, "word long, toxic long, clean long"
    )
    counts = partial_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic_rate = F.col("toxic") / n_toxic
    clean_rate = F.col("clean") / max(n_clean, 1)
    z_score = (toxic_rate - clean_rate) / F.sqrt(F.col("toxic") + F.col("clean"))
    ranked = counts.where(
        (F.col("toxic") >= 2) & (toxic_rate >= 2 * clean_rate)
    ).orderBy(z_score.desc(), "word")
    return np.sort(ranked.limit(limit).toArrow()["word"].to_numpy())


def _build_bags(block: pa.RecordBatch, cues: np.ndarray) -> Columns:
    """Build one bag per document with the sentence index, cue index and preceding word of each cue occurrence."""
    sentences = Sentences.of(block["text"])
    matches, cue_indices = find_sorted(cues, sentences.words)
    first_sentences = np.searchsorted(sentences.texts, np.arange(len(block) + 1))
    cue_sentences = sentences.word_sentences[matches]
    offsets = np.searchsorted(cue_sentences, first_sentences)
    prev_words = np.roll(sentences.words, 1)
    return {
        "digest": block["digest"],
        "toxic": block["toxic"],
        "sentences": to_list_array(
            cue_sentences - first_sentences[sentences.texts[cue_sentences]], offsets
        ),
        "cues": to_list_array(cue_indices, offsets),
        "before": to_list_array(
            np.where(np.diff(sentences.word_sentences, prepend=-1), 0, prev_words)[
                matches
            ],
            offsets,
        ),
    }


def _hazard(log_odds: np.ndarray | float) -> np.ndarray:
    """Return the negative log-probability of being clean (softplus). Hazards are additive across noisy-OR inputs."""
    return np.logaddexp(0, log_odds)


def _sentence_hazard(weights: np.ndarray) -> np.ndarray:
    return _hazard(weights - _EVEN_WEIGHT) - _hazard(-_EVEN_WEIGHT)


def _logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-_hazard(-log_odds))


def _estimate_cue_probabilities(bags: pa.Table, n_cues: int) -> np.ndarray:
    """Estimate the probability that each cue is toxic from the likelihood ratio of its toxic and clean document counts.

    Near-duplicates of a toxic document repeat its harmless words in the same context, so a cue's toxic document count
    is capped at its number of distinct preceding words.
    """
    labels, (cue_indices, offsets) = bags["toxic"].to_numpy(), flatten_list_array(
        bags["cues"]
    )
    cue_docs = np.repeat(np.arange(len(bags)), np.diff(offsets))

    def count_distinct(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.unique(np.stack([cue_indices[mask], values[mask]]), axis=1)[0],
            minlength=n_cues,
        )

    is_toxic = labels[cue_docs]
    toxic_counts = np.minimum(
        count_distinct(cue_docs, is_toxic),
        count_distinct(flatten_list_array(bags["before"])[0], is_toxic),
    )
    clean_counts = count_distinct(cue_docs, ~is_toxic)
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    cue_rates = (toxic_counts + 0.5) / (toxic_counts + clean_counts + 1)
    log_ratios = toxic_counts * np.log(cue_rates / base_rate) + clean_counts * np.log(
        (1 - cue_rates) / (1 - base_rate)
    )
    return np.where(cue_rates > 0.5, _logistic(_CUE_PRIOR_LOG_ODDS + log_ratios), 0)


def _maximise_likelihood(
    bags: pa.Table, cues: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Fit the model with Adam, keeping weights non-negative so that no word makes a sentence less toxic.

    The L1 penalty pulls uncertain cues towards 0 and clearly toxic cues towards a high weight. Otherwise an insult
    that always co-occurs with other insults would be redundant and lose its weight.
    """
    prior = _CLEAR_WEIGHT * _estimate_cue_probabilities(bags, len(cues))
    labels = bags["toxic"].to_numpy()
    cue_indices, offsets = flatten_list_array(bags["cues"])
    cue_docs = np.repeat(np.arange(len(bags)), np.diff(offsets))
    sentence_keys, cue_sentences = np.unique(
        (cue_docs << 32) + flatten_list_array(bags["sentences"])[0], return_inverse=True
    )
    sentence_docs = sentence_keys >> 32

    def compute_gradient(leak: float, weights: np.ndarray) -> np.ndarray:
        sentence_weights = np.bincount(cue_sentences, weights[cue_indices])
        doc_hazards = _hazard(leak) + np.bincount(
            sentence_docs, _sentence_hazard(sentence_weights), len(bags)
        )
        doc_grad = np.where(labels, np.exp(-doc_hazards) / np.expm1(-doc_hazards), 1.0)
        sentence_grad = doc_grad[sentence_docs] * _logistic(
            sentence_weights - _EVEN_WEIGHT
        )
        weight_grad = np.bincount(cue_indices, sentence_grad[cue_sentences], len(cues))
        return np.append(
            doc_grad.sum() * _logistic(leak),
            weight_grad + config.penalty * np.sign(weights - prior),
        )

    params = np.append(-_EVEN_WEIGHT, np.maximum(prior, _EVEN_WEIGHT / 2))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, config.steps + 1):
        grad = compute_gradient(params[0], params[1:])
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        learning_rate = 0.3 * (1 - step / (config.steps + 1))
        params -= (
            learning_rate
            * (first_moment / (1 - 0.8**step))
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-3)
        )
        params[1:] = np.maximum(params[1:], 0)
    is_nonzero = params[1:] > 0
    return ToxicityModel(cues[is_nonzero], params[1:][is_nonzero], float(params[0]))
