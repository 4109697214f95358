"""A size-partitioned MinHash index of short items, queried with windows of long documents."""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from reviewloom.kernels.arrays import concat_ranges
from reviewloom.llm.kernels.text import (
    classify,
    code_points,
    mix64,
    runs,
    shingle_counts,
    slice_batches,
)

# A word is a sequence of Unicode letters and digits.
WORD = re.compile(r"[^\W_]+")

# Polynomial hash base: an odd 64-bit constant with well-mixed bits.
HASH_BASE = 0x9E3779B97F4A7C15

# The prefilter rules out most lookups. It has about this many cells per entry, capped at
# 2 ** FILTER_BITS cells in total.
FILTER_CELLS = 64
FILTER_BITS = 24


def shingles(text: str, width: int) -> set[tuple[str, ...]]:
    """Return the distinct lowercase ``width``-word shingles. A shorter text forms one shingle."""
    words = WORD.findall(text.lower())
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


class ShingleHasher:
    """Vectorized hasher that tokenizes like ``shingles`` without allocating per-word strings."""

    def __init__(self, width: int):
        self._width = width
        self._powers = self._inverse_powers = np.zeros(0, np.uint64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 32-bit shingle hashes and the shingle count of each text."""
        codepoints, bounds = code_points([text.lower() for text in texts])
        starts, ends = runs(classify(codepoints, np.strings.isalnum))
        word_hashes = self._hash_runs(codepoints, starts, ends)

        word_offsets = np.searchsorted(starts, bounds)
        word_counts = np.diff(word_offsets)
        counts = shingle_counts(word_counts, self._width)
        shingle_starts = concat_ranges(word_offsets[:-1], counts)
        shingle_ends = shingle_starts + np.repeat(
            np.minimum(word_counts, self._width), counts
        )
        return (
            self._hash_runs(word_hashes, shingle_starts, shingle_ends).astype(
                np.uint32
            ),
            counts,
        )

    def _hash_runs(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        if len(values) > len(self._powers):
            self._powers, self._inverse_powers = (
                np.cumprod(np.full(len(values) * 5 // 4, base, np.uint64))
                for base in (HASH_BASE, pow(HASH_BASE, -1, 2**64))
            )
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=prefix_sums[1:])
        return mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * self._inverse_powers[starts]
        )


@dataclass(frozen=True)
class Partition:
    """MinHash signatures of the items whose shingle count is in ``(window / 2, window]``.

    ``minima`` holds the sorted MinHash values and ``owners`` the item index of each. ``occupied``
    is a prefilter indexed by the low bits of those values.
    """

    window: int
    least_shared: int
    permutations: np.ndarray
    minima: np.ndarray
    owners: np.ndarray
    occupied: np.ndarray

    @classmethod
    def build(
        cls,
        window: int,
        items: dict[int, np.ndarray],
        threshold: float,
        miss_rate: float,
    ):
        """Build signatures with enough permutations to meet ``miss_rate`` for the smallest item.

        A permutation finds an item if the item's minimum-hash shingle occurs in the document and
        is also the minimum of its window. The bound holds however the shingles are distributed.
        """
        min_size = min(map(len, items.values()))
        hit_probability = min(threshold * min_size / (min_size + window - 1), 0.9)
        n_perms = math.ceil(math.log(miss_rate) / math.log1p(-hit_probability))
        permutations = (
            mix64(np.arange(1, n_perms + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        minima = np.concatenate(
            [np.outer(permutations, hashes).min(axis=1) for hashes in items.values()]
        )
        occupied = np.zeros(
            1 << min((FILTER_CELLS * len(minima)).bit_length(), FILTER_BITS), bool
        )
        occupied[minima & (len(occupied) - 1)] = True
        order = np.argsort(minima)
        item_indices = np.repeat(np.fromiter(items, np.int32), n_perms)
        min_shared = int(threshold * min_size)
        return cls(
            window,
            min_shared,
            permutations,
            minima[order],
            item_indices[order],
            occupied,
        )

    def candidates(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return (text, item) pairs sharing a MinHash value in any window, packed as integers."""
        # Texts too short to contain any item get no windows.
        n_windows = -(-counts // self.window) * (counts >= self.least_shared)
        docs = np.repeat(np.arange(len(counts)), n_windows)
        ends = np.cumsum(counts)
        starts = (ends - counts)[docs] + concat_ranges(
            np.zeros_like(n_windows), n_windows
        ) * self.window
        # One column per window. Each text's final window is padded with its last shingle.
        windows = hashes[
            np.minimum(starts + np.arange(self.window)[:, None], ends[docs] - 1)
        ]
        minima = np.concatenate(
            [(windows * factor).min(axis=0) for factor in self.permutations]
        )

        prefilter_hits = np.flatnonzero(
            self.occupied.take(minima & (len(self.occupied) - 1))
        )
        hits = np.unique(
            docs[prefilter_hits % max(len(docs), 1)] << 32 | minima[prefilter_hits]
        )
        docs, minima = hits >> 32, hits.astype(np.uint32)
        first = np.searchsorted(self.minima, minima)
        n_matches = np.searchsorted(self.minima, minima, "right") - first
        return np.unique(
            np.repeat(docs, n_matches) << 32
            | self.owners[concat_ranges(first, n_matches)]
        )


class ItemIndex:
    """Index for finding items whose shingle containment in a text is at least ``threshold``."""

    def __init__(self, items: pa.Table, width: int, threshold: float, miss_rate: float):
        self._items = items
        self._width = width
        self._threshold = threshold
        hasher = ShingleHasher(width)
        item_hashes = []
        by_window = {}
        for rows in slice_batches(items.to_batches()):
            hashes, counts = hasher(rows["text"].to_pylist())
            item_hashes += map(np.unique, np.split(hashes, np.cumsum(counts)[:-1]))
        for item, hashes in enumerate(item_hashes):
            if len(hashes):
                by_window.setdefault(1 << (len(hashes) - 1).bit_length(), {})[
                    item
                ] = hashes
        self._partitions = [
            Partition.build(window, group, threshold, miss_rate)
            for window, group in by_window.items()
        ]

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per ``doc_id`` and matched item, with exact shingle counts."""
        hasher = ShingleHasher(self._width)
        for rows in slice_batches(batches):
            docs, items, sizes, n_shared = self._matches(
                rows["text"].to_pylist(), hasher
            )
            if len(docs):
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"].take(docs),
                        "item_id": self._items["item_id"].take(items).combine_chunks(),
                        "item_shingles": sizes,
                        "shared_shingles": n_shared,
                    }
                )

    def flags(self, texts: pa.Array) -> pa.Array:
        """Return a boolean mask of the texts that contain any indexed item."""
        hasher = ShingleHasher(self._width)
        masks = [np.zeros(0, bool)]
        for rows in slice_batches([pa.record_batch({"text": texts})]):
            docs = self._matches(rows["text"].to_pylist(), hasher)[0]
            masks.append(np.bincount(docs, minlength=len(rows)) > 0)
        return pa.array(np.concatenate(masks))

    def _matches(self, texts: list[str], hasher: ShingleHasher) -> np.ndarray:
        """Return one column per match: text index, item index, item and shared shingle counts."""
        hashed = hasher(texts)
        packed = [
            pair
            for part in self._partitions
            for pair in part.candidates(*hashed).tolist()
        ]
        matches = self._verify(texts, [divmod(pair, 2**32) for pair in sorted(packed)])
        return np.array(list(matches), np.int64).reshape(-1, 4).T

    def _verify(
        self, texts: list[str], pairs: list[tuple[int, int]]
    ) -> Iterator[tuple]:
        for doc, doc_pairs in groupby(pairs, itemgetter(0)):
            doc_shingles = shingles(texts[doc], self._width)
            for _, item in doc_pairs:
                item_shingles = shingles(self._items["text"][item].as_py(), self._width)
                if (n_shared := len(item_shingles & doc_shingles)) / len(
                    item_shingles
                ) >= self._threshold:
                    yield doc, item, len(item_shingles), n_shared
