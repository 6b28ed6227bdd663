"""Encode blocks of text as token ids, using a tokenizer file from the `tokenizers` library.

A corpus consists mostly of repeated words. Texts are therefore split at boundaries that no token can span, each
distinct fragment is encoded once, and repeats are served from a bounded cache. A fragment that is a single plain
word goes straight to the tokenizer's model. The resulting ids match those from encoding each text whole.
"""

import os
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from milepost.llm.blocks import (
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    concat_ranges,
    to_utf8_bytes,
)
from milepost.llm.words import hash_runs

# Each block requires a full scan of the cached hashes, so encoding uses larger blocks than other operations.
ENCODING_BLOCK_BYTES = 4 << 20
_MEMO_BYTES = 64 << 20
_CACHE_SCHEMA = pa.schema(
    {"hash": pa.uint64(), "fragment": pa.binary(), "ids": pa.list_(pa.int32())}
)
# The Latin, Greek and Cyrillic letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x250), *range(0x388, 0x460)])))
# All triples of these are concatenated into a probe text, used to check that splitting preserves a tokenizer's ids.
_PROBE_PARTS = (
    "the",
    "A",
    "é",
    "7",
    ".",
    ",",
    "'s",
    " ",
    "  ",
    "\n",
    "\N{NBSP}",
    "\N{COMBINING ACUTE ACCENT}",
    "中",
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts on executors, appending `end_id` to each. The tokenizer file is read once and broadcast.

    The tokenizer adds no special tokens, and treats special-token strings in the input as ordinary text. A probe
    detects tokenizers whose ids would change with splitting, such as those that add a prefix space. These encode
    whole texts instead.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        self._cuts = _FragmentTokenizer(definition).tolerates_cuts()
        # Workers reuse a broadcast value across tasks, so the tokenizer and cache stored in it are reused too.
        self._state = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        fragments, text_offsets = _split_fragments(texts, self._cuts)
        encoded = pc.dictionary_encode(fragments)
        ids, starts, lengths = self._ids_of(encoded.dictionary)
        indices = encoded.indices.to_numpy().astype(np.intp)
        starts = starts[indices]
        lengths = lengths[indices]
        offsets = lengths_to_offsets(lengths)[text_offsets]
        return np.insert(
            ids[concat_ranges(starts, lengths)], offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _ids_of(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with the start and length of each distinct fragment's slice."""
        state = self._state.value
        if "memo" not in state:
            state.update(
                tokenizer=_FragmentTokenizer(state["definition"]),
                memo=_CACHE_SCHEMA.empty_table(),
            )
        cache = state["memo"]
        hashes = _hash_fragments(fragments)
        hits, cached_entries = _lookup_cache(cache, fragments, hashes)
        misses = np.delete(np.arange(len(fragments)), hits)
        uncached = fragments.take(misses)
        new_entries = pa.table(
            [
                hashes.take(misses),
                uncached,
                state["tokenizer"].ids_of(uncached, self._cuts),
            ],
            _CACHE_SCHEMA.names,
        )

        ids, offsets = flatten_list_array(
            pa.concat_tables([cached_entries, new_entries])["ids"]
        )
        state["memo"] = _trim_cache(pa.concat_tables([cache, new_entries]))
        entry_indices = np.empty(len(fragments), np.intp)
        entry_indices[np.concatenate([hits, misses])] = np.arange(
            len(hits) + len(misses)
        )
        return ids, offsets[entry_indices], np.diff(offsets)[entry_indices]


def _hash_fragments(fragments: pa.Array) -> pa.Array:
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(fragments)], fragments), b""
    )[0].as_py()
    return pa.array(
        hash_runs(
            np.frombuffer(joined, np.uint8), pc.binary_length(fragments).to_numpy()
        )
    )


def _lookup_cache(
    cache: pa.Table, fragments: pa.Array, hashes: pa.Array
) -> tuple[np.ndarray, pa.Table]:
    """Return the indices of cached fragments and their entries. Bytes are compared to rule out hash collisions."""
    indices = pc.index_in(cache["hash"], value_set=hashes)
    entries = cache.filter(indices.is_valid())
    indices = indices.drop_null()
    is_match = pc.equal(entries["fragment"], fragments.take(indices))
    return indices.filter(is_match).to_numpy(), entries.filter(is_match)


def _trim_cache(cache: pa.Table) -> pa.Table:
    """Evict the newer half of the cache until it fits the size limit, as frequent fragments tend to appear early."""
    while cache.nbytes > _MEMO_BYTES:
        batches = cache.to_batches()
        cache = pa.Table.from_batches(batches[: len(batches) // 2], cache.schema)
    return cache


class _FragmentTokenizer:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        # Exclude letters that split a word: the dotted capital I lowercases to a letter plus a combining mark.
        plain_letters = "".join(
            letter for letter in _LETTERS if len(self._split(f"a{letter}a")) == 1
        )
        self._plain_word = f"^ ?[{plain_letters}]+$"
        self._spellings = {
            ord(char): "".join(self._split(char)) for char in f" {plain_letters}"
        }

    def text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def ids_of(self, fragments: pa.Array, shortcut: bool) -> pa.ListArray:
        """Return the token ids of each fragment.

        With `shortcut`, plain words are character-mapped in bulk and passed straight to the model. This skips
        normalisation and pre-tokenization, which dominate the library's runtime and would give the same result.
        """
        texts = _decode_utf8(fragments)
        is_plain = pc.and_(pc.match_substring_regex(texts, self._plain_word), shortcut)
        words = texts.filter(is_plain).to_numpy(zero_copy_only=False)
        ids, offsets = [], [0]
        for word in (
            "\0".join(words).translate(self._spellings).split("\0")[: len(words)]
        ):
            ids += [token.id for token in self._model.tokenize(word)]
            offsets.append(len(ids))
        for text in texts.filter(pc.invert(is_plain)).to_numpy(zero_copy_only=False):
            ids += self.text_ids(text)
            offsets.append(len(ids))
        indices = (
            pc.rank(is_plain, sort_keys="descending", tiebreaker="first").to_numpy() - 1
        )
        return to_list_array(np.array(ids, np.int32), offsets).take(indices)

    def tolerates_cuts(self) -> bool:
        added_token_texts = [
            f"a {token.content} a"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = "".join(
            [
                *added_token_texts,
                _LETTERS,
                *map("".join, product(_PROBE_PARTS, repeat=3)),
            ]
        )
        fragments, _ = _split_fragments(pa.array([probe]), cuts=True)
        return self.ids_of(
            fragments, shortcut=True
        ).flatten().to_pylist() == self.text_ids(probe)

    def _split(self, text: str) -> list[str]:
        """Normalise and pre-tokenize the text into the pieces that the model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer is not None
            else [text]
        )


def _decode_utf8(fragments: pa.Array) -> pa.Array:
    """Decode fragments, substituting replacement characters for the invalid UTF-8 that Spark strings can contain."""
    try:
        return fragments.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [fragment.decode(errors="replace") for fragment in fragments.to_pylist()]
        )


def _split_fragments(texts: pa.Array, cuts: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into fragments and return them with the offsets that delimit each text.

    With `cuts`, texts are split between a visible character and a space or newline, after a single newline, and
    between an ASCII letter and a full stop or comma. Visible characters are printable ASCII and U+00C0 to U+07FF,
    a range that contains no whitespace.
    """
    encoded = to_utf8_bytes(texts)
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_starts = lengths_to_offsets(list(map(len, encoded)))
    is_start = np.zeros(len(data) + 1, bool)
    if cuts:
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        is_visible = (data > 0x20) & (data < 0x7F)
        is_newline = data == ord("\n")
        is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_start[1:-1] = is_visible[:-1] & (is_newline | (data == ord(" ")))[1:]
        is_start[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_letter[2:]
        is_start[1:-1] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, buffers
    ), np.searchsorted(starts, text_starts)
