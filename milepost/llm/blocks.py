"""Utilities for processing a partition's texts as NumPy arrays, in blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Arrays derived from a block use tens of times its size in memory. A text longer than this gets its own block.
BLOCK_BYTES = 1 << 20

Columns = Mapping[str, Sequence]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column name to values."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield pa.RecordBatch.from_pydict(result, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema_ddl: str
) -> DataFrame:
    """Apply `func` to each block of rows in a DataFrame with a `text` column."""
    return map_batches(
        df, lambda batches: map(func, iter_text_blocks(batches)), schema_ddl
    )


def make_text_udf(
    func: Callable[[pa.Array], Columns], schema_ddl: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps text to a struct. `func` must return one row per text in a block."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_texts(texts: pa.Array) -> pa.Array:
        results = (
            pa.RecordBatch.from_pydict(func(texts[row_slice]), arrow_schema)
            for row_slice in _iter_block_slices(texts)
        )
        return (
            pa.Table.from_batches(results, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    return F.arrow_udf(process_texts, schema)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in _iter_block_slices(batch["text"], block_bytes):
            yield batch[row_slice]


def _iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    block_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1] // block_bytes
    )
    boundaries = np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1)).tolist()
    return map(slice, boundaries, boundaries[1:])


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Hashes are viewed as int64, since Spark has no unsigned type."""
    signed_values = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(signed_values)
    )


def flatten_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of a list array, which must not contain nulls."""
    return pc.list_flatten(list_array).to_numpy(), lengths_to_offsets(
        pc.list_value_length(list_array).to_numpy()
    )


def find_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the queries found in `sorted_keys`, and the indices of the matching keys."""
    positions = np.searchsorted(sorted_keys, queries)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    matched = in_bounds[sorted_keys[positions[in_bounds]] == queries[in_bounds]]
    return matched, positions[matched]
