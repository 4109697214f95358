"""Conversions between Arrow columns and NumPy arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_values(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a float64 array, skipping null lists."""
    return pc.list_flatten(lists).to_numpy().astype(np.float64, copy=False)


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty vector column to a matrix with one row per vector."""
    return flatten_values(vectors).reshape(len(vectors), -1)


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def encode(keys: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``keys``; return each row's zero-based index and the dictionary."""
    encoded = keys.combine_chunks().dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def lookup(keys: pa.ChunkedArray, dictionary: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the index of each key in ``dictionary``, or -1 if it is not found."""
    return (
        pc.index_in(keys, value_set=dictionary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Merge consecutive batches into tables of at least ``min_bytes``; the last may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
