"""Hash unit vectors with E8 lattice LSH and verify the candidate pairs that collide."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewloom.kernels.arrays import (
    encode,
    from_matrix,
    lookup,
    concat_ranges,
    to_matrix,
)
from reviewloom.kernels.components import merge_components

ROWS_PER_SLICE = 2_048
NUMBERS_PER_SLICE = 2**21
RECALL_TRIALS = 4_096


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each 8-dimensional block (Conway and Sloane, 1982).

    E8 is the union of D8 (integer points with an even sum) and D8 shifted by 0.5 on every axis.
    """
    integer = _nearest_even(points)
    half_integer = _nearest_even(points - 0.5) + 0.5
    errors = [
        np.square(points - x).sum(axis=-1, keepdims=True)
        for x in (integer, half_integer)
    ]
    return np.where(errors[0] <= errors[1], integer, half_integer)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(axis=-1, keepdims=True)
    is_odd = rounded.sum(axis=-1, keepdims=True) % 2 != 0
    return rounded + np.copysign(is_max_error & is_odd, error)


def e8_roots() -> np.ndarray:
    """Return the 240 E8 root vectors: offsets from a lattice point to its Voronoi neighbours."""
    axes = np.eye(8)
    signs = list(product((1, -1), repeat=2))
    integer = [
        a * axes[i] + b * axes[j]
        for i, j in combinations(range(8), 2)
        for a, b in signs
    ]
    half_integer = [
        root for root in product((0.5, -0.5), repeat=8) if sum(root) % 2 == 0
    ]
    return np.array([*integer, *half_integer])


@dataclass(frozen=True)
class LatticeHash:
    """A multi-probe LSH family. Each table projects a vector to several 8-dimensional blocks.

    The lattice points of the ``routed_blocks`` identify the vector's region, which routes it to a
    task. Those of the ``probed_blocks`` identify its cell within the region. Lookups also probe
    the ``probes`` neighbouring cells whose faces are nearest. ``width`` scales the lattice. Each
    additional routed block makes regions about 70 times smaller and requires about three times as
    many tables.
    """

    routed_blocks: int = 1
    probed_blocks: int = 2
    probes: int = 24
    width: float = 2.5
    seed: int = 0

    @cached_property
    def _roots(self) -> np.ndarray:
        return e8_roots()

    @cached_property
    def _factors(self) -> np.ndarray:
        """Odd multipliers for the linear hash that combines lattice coordinates into one key."""
        shape = self.routed_blocks + self.probed_blocks, 8
        return (
            np.random.RandomState(self.seed).randint(2**63, size=shape, dtype=np.int64)
            | 1
        )

    def project(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Project unit vectors to blocks. Rounding both factors makes sums exact in any order."""
        weights = np.random.RandomState([self.seed, table]).randn(
            unit_vectors.shape[1], self._factors.size
        )
        products = np.rint(unit_vectors * 2**20) @ np.rint(weights * 2**10)
        return (products / (2**30 * self.width)).reshape(len(unit_vectors), -1, 8)

    def regions(self, blocks: np.ndarray) -> np.ndarray:
        """Return the region key of each vector."""
        return self._key(nearest_e8(blocks[:, : self.routed_blocks]))

    def cells(self, blocks: np.ndarray) -> np.ndarray:
        """Return each vector's own cell key, followed by the keys of the cells it probes."""
        points = nearest_e8(blocks)
        residuals = (blocks - points)[:, self.routed_blocks :]
        face_scores = (residuals.reshape(-1, 8) @ self._roots.T).reshape(
            len(blocks), -1
        )
        nearest = np.argpartition(-face_scores, self.probes, axis=1)[:, : self.probes]
        key_deltas = self._factors[self.routed_blocks :] @ (2 * self._roots.T).astype(
            np.int64
        )
        base_keys = self._key(points)[:, None]
        return np.hstack([base_keys, base_keys + key_deltas.ravel()[nearest]])

    def _key(self, points: np.ndarray) -> np.ndarray:
        return ((2 * points).astype(np.int64) * self._factors[: points.shape[1]]).sum(
            axis=(1, 2)
        )

    def tables_for(self, cosine: float, recall: float) -> int:
        """Estimate the number of tables needed to reach ``recall`` at this cosine similarity.

        In any dimension, the projections of two unit vectors are normally distributed with
        correlation equal to their cosine similarity.
        """
        a, noise = np.random.RandomState(self.seed).randn(
            2, RECALL_TRIALS, *self._factors.shape
        )
        b = cosine * a + math.sqrt(1 - cosine**2) * noise
        collision_rate = (
            (self.cells(a / self.width) == self.cells(b / self.width)[:, :1])
            .any(axis=1)
            .mean()
        )
        if collision_rate < 0.01:
            raise ValueError("The lattice is too fine for this cosine; make it wider.")
        return math.ceil(math.log1p(-recall) / math.log1p(-min(collision_rate, recall)))


def region_batches(
    batches: Iterable[pa.RecordBatch], lattice: LatticeHash, tables: int
) -> Iterator[pa.RecordBatch]:
    """Append a ``regions`` column with one key per hash table. Vectors may differ in length."""
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        for length in np.unique(lengths):
            rows = batch.filter(lengths == length)
            unit_vectors = _normalize_vectors(to_matrix(rows["embedding"]))
            regions = [
                lattice.regions(lattice.project(unit_vectors, table))
                for table in range(tables)
            ]
            yield rows.append_column("regions", from_matrix(np.column_stack(regions)))


def cell_batches(
    batches: Iterable[pa.RecordBatch], lattice: LatticeHash
) -> Iterator[pa.RecordBatch]:
    """Append the ``cells`` each vector probes in its ``table``, starting with its own cell."""
    for batch in batches:
        group_keys = np.column_stack(
            [batch[name].to_numpy() for name in ("table", "length")]
        )
        for table, length in np.unique(group_keys, axis=0):
            rows = batch.filter((group_keys == (table, length)).all(axis=1))
            blocks = lattice.project(
                _normalize_vectors(to_matrix(rows["embedding"])), table
            )
            yield rows.append_column("cells", from_matrix(lattice.cells(blocks)))


def link_tile(tile: pa.Table, lattice: LatticeHash, min_cosine: float) -> pa.Table:
    """Return each ``node``'s count of ``links`` first found in this tile and its component ``root``.

    Each query vector (``asks``) is compared with the indexed vectors (``answers``) of higher
    ``rank`` in the cells it probes. Each link is weighted by the other vector's ``copies``.
    """
    table = tile["table"][0].as_py()
    vectors = _HashedVectors(tile["embedding"], lattice)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    ranks = np.argsort(np.lexsort((nodes, tile["rank"].to_numpy())))
    blocks = encode(tile["block"])[0]
    cells = vectors.cells(np.arange(len(nodes)), table) + blocks[:, None]

    links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for a, b in _candidates(tile, cells, NUMBERS_PER_SLICE // vectors.length + 1):
        comparable = (ranks[a] < ranks[b]) & (blocks[a] == blocks[b])
        a, b = a[comparable], b[comparable]
        is_similar = vectors.cosines(a, b) >= min_cosine
        a, b = vectors.not_met_before(a[is_similar], b[is_similar], table)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        roots = merge_components(roots, a, b)
    linked = links > 0
    return pa.table(
        {"node": nodes[linked], "links": links[linked], "root": nodes[roots[linked]]}
    )


def _candidates(
    tile: pa.Table, cells: np.ndarray, pairs_per_slice: int
) -> Iterator[tuple]:
    """Yield the row indices of colliding (query, indexed) vector pairs in bounded chunks."""
    query_rows, index_rows = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("asks", "answers")
    )
    index_rows = index_rows[np.argsort(cells[index_rows, 0])]
    keys, starts, sizes = np.unique(
        cells[index_rows, 0], return_index=True, return_counts=True
    )
    buckets = lookup(pa.array(cells[query_rows].ravel()), pa.array(keys))
    query_rows = np.repeat(query_rows, cells.shape[1])[buckets >= 0]
    buckets = buckets[buckets >= 0]

    order = np.argsort(buckets)
    slice_ids = np.cumsum(sizes[buckets[order]]) // pairs_per_slice
    for chunk in np.split(order, np.flatnonzero(np.diff(slice_ids)) + 1):
        counts = sizes[buckets[chunk]]
        yield np.repeat(query_rows[chunk], counts), index_rows[
            concat_ranges(starts[buckets[chunk]], counts)
        ]


class _HashedVectors:
    """A tile's vectors, with cell keys computed lazily and cached per hash table."""

    def __init__(self, embeddings: pa.ChunkedArray, lattice: LatticeHash):
        self._units = _normalize_vectors(to_matrix(embeddings))
        self._lattice = lattice
        self._tables = {}
        self._count, self.length = self._units.shape

    def cells(self, rows: np.ndarray, table: int) -> np.ndarray:
        """Return a table's cell keys for all vectors, with at least ``rows`` populated."""
        if table not in self._tables:
            empty = np.zeros((self._count, 1 + self._lattice.probes), np.int64)
            self._tables[table] = empty, np.zeros(self._count, bool)
        cells, is_cached = self._tables[table]
        missing = np.unique(rows[~is_cached[rows]])
        for start in range(0, len(missing), ROWS_PER_SLICE):
            chunk = missing[start : start + ROWS_PER_SLICE]
            cells[chunk] = self._lattice.cells(
                self._lattice.project(self._units[chunk], table)
            )
        is_cached[missing] = True
        return cells

    def cosines(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return each pair's cosine similarity, using one matrix product if the pairs are dense."""
        in_a, in_b = (np.bincount(side, minlength=self._count) > 0 for side in (a, b))
        if in_a.sum() * in_b.sum() > 16 * len(a):
            return np.einsum("ij,ij->i", self._units[a], self._units[b])
        products = self._units[in_a] @ self._units[in_b].T
        return products[np.cumsum(in_a)[a] - 1, np.cumsum(in_b)[b] - 1]

    def not_met_before(self, a: np.ndarray, b: np.ndarray, table: int) -> tuple:
        """Drop pairs that collide in an earlier table, so only one task counts each link."""
        for earlier_table in range(table):
            if not len(a):
                break
            cells = self.cells(np.concatenate([a, b]), earlier_table)
            is_new = (cells[a] != cells[b, :1]).all(axis=1)
            a, b = a[is_new], b[is_new]
        return a, b


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors, first scaling by a power of two to avoid overflow when squaring."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))
