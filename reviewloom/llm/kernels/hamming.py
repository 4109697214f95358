"""SimHash fingerprints and vantage-point trees for Hamming distance search."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash

from reviewloom.kernels.arrays import concat_ranges
from reviewloom.kernels.components import merge_components
from reviewloom.llm.kernels.text import runs, shingle_counts, slice_batches

BITS = 64
HASH_SEED = 42

# Up to this many points, a brute-force comparison is cheaper than splitting the leaf.
LEAF_POINTS = 256
VANTAGE_TRIALS = 4
TILE_CELLS = 2**20

# Route this many batches through the tree at once to keep the per-node arrays large.
BATCHES_PER_DESCENT = 20


def fingerprint_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Compute ``bits``, a signed 64-bit SimHash fingerprint, for each ``text``."""
    for batch in slice_batches(batches):
        hashes, counts = _shingle_hashes(
            batch["text"].cast(pa.binary()).to_pylist(), width
        )
        yield pa.record_batch(
            {"key": batch["key"], "bits": _majority_bits(hashes, counts)}
        )


def _shingle_hashes(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all word shingle hashes, concatenated in text order, and the count per text."""
    raw = np.frombuffer(b" ".join([*texts, b""]).lower(), np.uint8)
    in_word = (raw != 0x20) & ((raw < 0x09) | (raw > 0x0D))
    starts, ends = runs(in_word)
    first_words = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )

    # Keep exactly one space after each word so that every shingle is a slice of one buffer.
    normalised = raw.copy()
    normalised[ends], in_word[ends] = 0x20, True
    buffer = normalised[in_word].tobytes()
    offsets = np.concatenate([[0], np.cumsum(ends - starts + 1)])

    word_counts = np.diff(first_words)
    counts = shingle_counts(word_counts, width)
    shingle_starts = concat_ranges(first_words[:-1], counts)
    shingle_ends = shingle_starts + np.repeat(np.minimum(word_counts, width), counts)
    slices = map(
        slice, offsets[shingle_starts].tolist(), (offsets[shingle_ends] - 1).tolist()
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(buffer.__getitem__, slices), repeat(HASH_SEED)
    )
    return np.fromiter(hashes, "<u8", len(shingle_starts)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each group of ``counts`` consecutive hashes, return the bits set in more than half."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    votes = [
        np.bincount(offsets + column, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for column in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(votes) > counts[:, None], axis=1).view("<i8").ravel()
    )


@dataclass(frozen=True)
class VantageSplit:
    """Splits points into inner and outer branches by their distance to a vantage point.

    By the triangle inequality, if two points are within ``reach`` of each other, their distances to
    the vantage point differ by at most ``reach``. The inner branch extends ``reach`` beyond
    ``radius``, so every close pair shares a branch and all other cross-branch pairs are pruned.
    """

    vantage: np.uint64
    radius: int
    reach: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count(points ^ self.vantage)
        return (
            points[distances <= self.radius + self.reach],
            points[distances > self.radius],
        )


def best_split(points: np.ndarray, reach: int) -> VantageSplit:
    """Try a few vantage points and return the split that leaves the fewest pairs to compare."""
    vantages = points[:: -(-len(points) // VANTAGE_TRIALS)]
    distances = np.bitwise_count(vantages[:, None] ^ points)
    histograms = [np.bincount(row, minlength=BITS + 1 + reach) for row in distances]
    n_within = np.cumsum(histograms, axis=1, dtype=float)
    pair_counts = (
        n_within[:, reach:] ** 2 + (len(points) - n_within[:, : BITS + 1]) ** 2
    )
    trial, radius = divmod(int(pair_counts.argmin()), BITS + 1)
    return VantageSplit(vantages[trial], radius, reach)


def build_vp_tree(
    sample: np.ndarray, reach: int, leaf_size: int
) -> dict[int, tuple[VantageSplit, int]]:
    """Build a VP-tree from a sample, mapping each internal node to its split and first child id."""
    tree = {}
    stack = [(0, np.sort(sample.view(np.uint64)))]
    while stack:
        node, points = stack.pop()
        if len(points) > leaf_size:
            split = best_split(points, reach)
            branches = split.branches(points)
            if max(map(len, branches)) < len(points):
                tree[node] = split, 2 * len(tree) + 1
                stack += enumerate(branches, start=tree[node][1])
    return tree


def route(batches: Iterable[pa.RecordBatch], tree: dict) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to every matching leaf of ``tree``, using the leaf id as ``shard``."""
    for batch_group in batched(batches, BATCHES_PER_DESCENT):
        points = pa.Table.from_batches(batch_group)["bits"].to_numpy().view(np.uint64)
        stack, shards, members = [(0, points)], [], []
        while stack:
            node, points = stack.pop()
            if node in tree and len(points):
                split, first_child = tree[node]
                stack += enumerate(split.branches(points), start=first_child)
            else:
                shards.append(np.full(len(points), node, np.int32))
                members.append(points.view(np.int64))
        yield pa.record_batch(
            {"shard": np.concatenate(shards), "bits": np.concatenate(members)}
        )


def shard_pairs(shard: pa.Table, reach: int) -> pa.Table:
    """Return a shard's fingerprint pairs (``a``, ``b``) within ``reach``; may have duplicates."""
    points = np.sort(shard["bits"].to_numpy().view(np.uint64))
    a, b = (
        np.concatenate(side).view(np.int64)
        for side in zip(*_close_pairs(points, reach))
    )
    return pa.table({"a": a, "b": b})


def shard_forest(shard: pa.Table, reach: int) -> pa.Table:
    """Return a spanning forest of a shard's close pairs, with at most one edge per fingerprint."""
    points = np.sort(shard["bits"].to_numpy().view(np.uint64))
    labels = np.arange(len(points))
    buffer = [np.zeros((2, 0), np.int64)]
    n_buffered = 0
    for pairs in _close_pairs(points, reach):
        if n_buffered > len(points):
            labels = merge_components(labels, *np.hstack(buffer))
            buffer = []
            n_buffered = 0
        buffer.append(np.searchsorted(points, pairs))
        n_buffered += len(pairs[0])
    roots = points[merge_components(labels, *np.hstack(buffer))]
    non_root = roots != points
    return pa.table(
        {"a": roots[non_root].view(np.int64), "b": points[non_root].view(np.int64)}
    )


def _close_pairs(
    points: np.ndarray, reach: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split sorted points while that saves comparisons, then yield each leaf's close pairs."""
    stack = [points]
    while stack:
        points = stack.pop()
        if len(points) > LEAF_POINTS:
            inner, outer = best_split(points, reach).branches(points)
            if len(inner) ** 2 + len(outer) ** 2 < 0.95 * len(points) ** 2:
                stack += [inner, outer]
                continue
        step = max(1, TILE_CELLS // len(points))
        for start in range(0, len(points), step):
            rows = points[start : start + step]
            columns = points[start:]
            matches = np.flatnonzero(np.bitwise_count(rows[:, None] ^ columns) <= reach)
            i, j = np.divmod(matches, len(columns))
            yield rows[i[i < j]], columns[j[i < j]]
