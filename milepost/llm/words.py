"""Tokenize batches of text and compute 64-bit hashes of words and word n-grams."""

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from milepost.llm.blocks import lengths_to_offsets, concat_ranges, to_utf8_bytes

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Characters(NamedTuple):
    """Code points of concatenated, newline-terminated texts, with the start offset of each text."""

    points: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Tokenized `Characters`: word hashes, character offsets, and the index of each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram hash at each word, truncated at the end of its text, and a mask of full-width n-grams."""
        count = len(self.hashes)
        remaining = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(count)
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        ngram_hashes = self.hashes
        for offset in range(1, width):
            ngram_hashes = ngram_hashes * GOLDEN_RATIO_64 + padded[
                offset : offset + count
            ] * (remaining > offset)
        return mix64(ngram_hashes), remaining >= width


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that every output bit depends on every input bit."""
    values = values.astype(np.uint64) + GOLDEN_RATIO_64
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a multilinear hash of each consecutive run of positive values. Runs must be non-empty."""
    weights = mix64(np.arange(lengths.max(initial=0)))
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    return mix64(
        np.add.reduceat(weights[positions] * values, lengths_to_offsets(lengths)[:-1])
    )


def to_characters(texts: pa.Array) -> Characters:
    lines = [text.decode(errors="replace") + "\n" for text in to_utf8_bytes(texts)]
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
    return Characters(code_points, lengths_to_offsets([len(line) for line in lines]))


def between_spaces(character: str) -> str:
    """Normalizer for `split_words` that splits on ASCII whitespace and lowercases only A to Z."""
    if character in " \t\n\v\f\r":
        return ""
    return character.lower() if character.isascii() else character


def letters_and_digits(character: str) -> str:
    """Normalizer for `split_words` that case-folds Unicode letters, marks and digits and splits on anything else."""
    return (
        character.casefold()[0] if unicodedata.category(character)[0] in "LMN" else ""
    )


def split_words(characters: Characters, normalize: Callable[[str], str]) -> Words:
    """Split texts into hashed words. `normalize` returns the normalized character, or "" for a delimiter."""
    char_counts = np.bincount(characters.points)
    lookup = np.zeros(len(char_counts), np.uint32)
    for code_point in np.flatnonzero(char_counts):
        if normalized := normalize(chr(code_point)):
            lookup[code_point] = ord(normalized) + 1
    values = lookup[characters.points]
    in_word = values > 0
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    return Words(
        hash_runs(values[in_word], ends - starts),
        starts,
        ends,
        np.searchsorted(starts, characters.bounds),
    )
