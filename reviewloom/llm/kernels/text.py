"""NumPy helpers for vectorised text processing in batches of about a megabyte."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**19

# Per-row overhead added to each text's size, which limits the row count when texts are short.
ROW_BYTES = 256


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices that exceed ``SLICE_BYTES`` by at most one row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        slice_ids = (np.cumsum(row_sizes) - row_sizes) // SLICE_BYTES
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts.tolist(), lengths.tolist())


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the concatenated, newline-terminated texts and their offsets."""
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return points, np.cumsum([0, *(len(text) + 1 for text in texts)])


def classify(
    points: np.ndarray, classifier: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Classify code points through a lookup table, evaluating each character only once."""
    characters = np.arange(points.max() + 1, dtype=np.uint32).view("<U1")
    return classifier(characters).take(points)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def shingle_counts(word_counts: np.ndarray, width: int) -> np.ndarray:
    """Return the shingle count per text. A non-empty text under ``width`` words has one shingle."""
    return np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
