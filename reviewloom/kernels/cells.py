"""Top-k cosine similarity search over the unit vectors of one large tile, with cell pruning.

Unit vectors all have similar norm bounds, so ``screening`` alone would evaluate every pair. This
module clusters items into small Voronoi cells. Each query probes its nearest cell first, then any
cell that could still improve its results.

Input and output schemas are the same as in ``scoring``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewloom.kernels import scoring, screening
from reviewloom.kernels.arrays import to_matrix
from reviewloom.kernels.geometry import DISTANCE_TOLERANCE

ITEMS_PER_CELL = 384
CENTRING_STEPS = 2

# With fewer queries or items, or with a larger k, the cell index costs more than it saves.
MIN_VECTORS = 4_000
MAX_DEPTH = 64

# Number of vectors compared against all pivots per batch.
VECTORS_PER_BATCH = 8_192

# Computing a sine from a cosine near 1 loses half the precision, so bounds need a margin.
BOUND_MARGIN = 1e-6


def best_directions(tile: pa.Table, decimals: int) -> pa.Table:
    """Return the top-k matches per query, like ``screening.best_dense`` but for unit vectors."""
    queries, items, excluded = scoring.split(tile)
    distinct_dims = pc.count_distinct(pc.list_value_length(tile["weights"])).as_py()
    is_large = min(queries.num_rows, items.num_rows) >= MIN_VECTORS
    if (
        not is_large
        or distinct_dims > 1
        or excluded.num_rows
        or queries["depth"][-1].as_py() > MAX_DEPTH
    ):
        del queries, items
        return screening.best_dense(tile, decimals)

    index = _CellIndex(to_matrix(items["weights"]))
    keys = items["item"].combine_chunks()
    matches = []
    for start in range(0, queries.num_rows, VECTORS_PER_BATCH):
        batch = queries.slice(start, VECTORS_PER_BATCH)
        depths = batch["depth"].to_numpy()
        min_scores = batch["floor"].to_numpy()
        top_items, scores = index.best(
            to_matrix(batch["weights"]), depths.clip(1), min_scores, decimals
        )
        in_top_k = np.arange(scores.shape[1]) < depths[:, None]
        is_match = in_top_k & np.isfinite(scores) & (scores >= min_scores[:, None])
        rows, ranks = np.nonzero(is_match)
        columns = batch.select(["query", "depth"]).take(rows).columns
        columns += [ranks + 1, keys.take(top_items[is_match]), scores[is_match]]
        matches.append(pa.table(columns, schema=scoring.MATCH_SCHEMA))
    return pa.concat_tables(matches).combine_chunks()


class _CellIndex:
    """Index of unit vectors grouped by nearest pivot, preserving input order within each cell."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._pivots = vectors[::ITEMS_PER_CELL].copy()
        for _ in range(CENTRING_STEPS):
            for cell, members in enumerate(self._grouped()):
                total = vectors[members].sum(axis=0)
                if (norm := np.linalg.norm(total)) > DISTANCE_TOLERANCE:
                    self._pivots[cell] = total / norm
        self._members = self._grouped()
        cosines = self._pivots @ self._pivots.T
        self._apart = np.sqrt(np.maximum(2 - 2 * cosines, 0)) + DISTANCE_TOLERANCE

    def best(
        self,
        queries: np.ndarray,
        depths: np.ndarray,
        min_scores: np.ndarray,
        decimals: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top items and scores, exact down to its depth and minimum score."""
        items = np.full((len(queries), depths.max()), len(self._vectors))
        scores = np.full(items.shape, -np.inf)
        rounding_step = 10.0**-decimals
        thresholds = min_scores - rounding_step
        queries_f32 = queries.astype(np.float32)
        margin = 2 * (queries.shape[1] + 2) * float(np.finfo(np.float32).eps)
        for query_indices, item_indices in self._visits(queries, thresholds):
            candidates = self._vectors[item_indices]
            candidates_f32 = candidates.astype(np.float32)
            for rows in _iter_chunks(
                query_indices, screening.SCORES_PER_STEP // len(item_indices)
            ):
                rows = rows[
                    (candidates_f32 @ queries_f32[rows].T).max(axis=0)
                    >= thresholds[rows] - margin
                ]
                if not len(rows):
                    continue
                exact_scores = queries[rows] @ candidates.T
                columns, values = scoring.top_columns(
                    exact_scores, items.shape[1], decimals
                )
                merged_items = np.hstack([items[rows], item_indices[columns]])
                values = np.hstack([scores[rows], values])
                order = np.lexsort((merged_items, -values))[:, : items.shape[1]]
                items[rows] = np.take_along_axis(merged_items, order, axis=1)
                scores[rows] = np.take_along_axis(values, order, axis=1)
                thresholds[rows] = np.maximum(
                    thresholds[rows], scores[rows, depths[rows] - 1] - rounding_step
                )
        return items, scores

    def _visits(self, queries: np.ndarray, thresholds: np.ndarray) -> Iterator[tuple]:
        """Yield query indices with a chunk of items that could meet their current ``thresholds``.

        Uses the same bounds as ``geometry.find_candidate_cells``.
        """
        cosines = self._pivots @ queries.T
        nearest_cell = cosines.argmax(axis=0)
        max_cosine = cosines.max(axis=0)
        for probe_nearest in (True, False):
            for cell, members in enumerate(self._members):
                should_probe = (nearest_cell == cell) == probe_nearest
                if not probe_nearest:
                    plane_distance = (max_cosine - cosines[cell]) / self._apart[
                        cell, nearest_cell
                    ]
                    cap_cosine = (self._vectors[members] @ self._pivots[cell]).min(
                        initial=1
                    )
                    cap_bound = cosines[cell] * cap_cosine + _sine(
                        cosines[cell]
                    ) * _sine(cap_cosine)
                    bound = np.minimum(
                        _sine(plane_distance),
                        np.where(cosines[cell] < cap_cosine, cap_bound, 1),
                    )
                    should_probe &= bound + BOUND_MARGIN >= thresholds
                for item_indices in _iter_chunks(members, screening.ITEMS_PER_RUN):
                    yield np.flatnonzero(should_probe), item_indices

    def _grouped(self) -> list[np.ndarray]:
        chunks = _iter_chunks(self._vectors, VECTORS_PER_BATCH)
        cells = np.concatenate(
            [(chunk @ self._pivots.T).argmax(axis=1) for chunk in chunks]
        )
        ends = np.cumsum(np.bincount(cells, minlength=len(self._pivots)))
        return np.split(np.argsort(cells, kind="stable"), ends[:-1])


def _sine(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(1 - cosines * cosines, 0))


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))
