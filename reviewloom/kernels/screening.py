"""Find the top-k dense-vector matches in one tile, pruning most pairs before exact scoring.

Items are scanned in chunks by descending transformed norm (see ``geometry.gram_roots``), and a
query terminates early once no remaining item can enter its top k. Until then each chunk is screened
in single precision, and is scored exactly only for the queries whose results it might change.

The input and output schemas are the same as in ``scoring``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewloom.kernels import scoring
from reviewloom.kernels.arrays import to_matrix
from reviewloom.kernels.geometry import gram_roots

ITEMS_PER_RUN = 1_024

# Number of scores screened at a time, small enough to fit in the CPU cache.
SCORES_PER_STEP = 1 << 18

# Above this dimension the Gram matrix costs more than it saves, so plain norms bound the scores.
MAX_GRAM_SIZE = 128


def best_dense(tile: pa.Table, decimals: int) -> pa.Table:
    """Find the top dense-vector matches. Vectors of different dimensions never match."""
    queries, items, excluded = scoring.split(tile)
    query_dims = pc.list_value_length(queries["weights"]).to_numpy()
    item_dims = pc.list_value_length(items["weights"]).to_numpy()
    matches = [scoring.MATCH_SCHEMA.empty_table()]
    for dim in np.intersect1d(query_dims, item_dims):
        dim_queries = _filter_rows(queries, query_dims == dim)
        dim_items = _filter_rows(items, item_dims == dim)
        matches.extend(_matches(dim_queries, dim_items, excluded, decimals))
    return pa.concat_tables(matches).combine_chunks()


class _ItemRuns:
    """Item vectors chunked by descending transformed norm, in input order within each chunk."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._stretch, transform_items = _transforms(vectors)
        split_points = range(ITEMS_PER_RUN, len(vectors), ITEMS_PER_RUN)
        norms = np.concatenate(
            [
                _lengths(transform_items(part))
                for part in np.split(vectors, split_points)
            ]
        )
        self._run_of = np.empty(len(vectors), np.int64)
        self._runs = []
        for chunk_id, chunk in enumerate(
            map(np.sort, np.split(np.argsort(-norms), split_points))
        ):
            self._run_of[chunk], max_norm = chunk_id, norms[chunk].max()
            scaled_items = (transform_items(vectors[chunk]) / max_norm).astype(
                np.float32
            )
            self._runs.append((chunk, max_norm, scaled_items))

    def best(
        self,
        queries: np.ndarray,
        depths: np.ndarray,
        min_scores: np.ndarray,
        excluded: tuple[np.ndarray, np.ndarray],
        decimals: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top items and scores, exact down to its depth and minimum score."""
        num_items, dim = self._vectors.shape
        items = np.full((len(queries), depths.max()), num_items)
        scores = np.full(items.shape, -np.inf)
        transformed_queries = self._stretch(queries)
        query_norms = _lengths(transformed_queries)
        unit_queries = (transformed_queries / query_norms[:, None]).astype(np.float32)
        error_margin = 2 * (dim + 2) * float(np.finfo(np.float32).eps)
        rounding_tol = 10.0**-decimals / 2
        active = np.arange(len(queries))
        excluded_chunks = self._run_of[excluded[1]]

        for chunk_id, (chunk, max_norm, scaled_items) in enumerate(self._runs):
            kth_idx = (active, depths[active] - 1)
            score_bound = query_norms[active] * max_norm
            tie_threshold = (
                np.maximum(scores[kth_idx], min_scores[active]) - rounding_tol
            )
            threshold = np.where(
                chunk[0] < items[kth_idx],
                tie_threshold,
                np.maximum(tie_threshold, scores[kth_idx] + rounding_tol),
            )
            can_improve = tie_threshold <= score_bound * (1 + error_margin)
            active = active[can_improve]
            threshold = threshold[can_improve]
            score_bound = score_bound[can_improve]
            if not len(active):
                break
            rows = active[
                ((scaled_items @ unit_queries[active].T).max(axis=0) + error_margin)
                * score_bound
                >= threshold
            ]
            if not len(rows):
                continue
            exact_scores = queries[rows] @ self._vectors[chunk].T
            query_idx, item_idx = (
                indices[excluded_chunks == chunk_id] for indices in excluded
            )
            row_idx = np.searchsorted(rows, query_idx).clip(max=len(rows) - 1)
            is_scored = rows[row_idx] == query_idx
            exact_scores[
                row_idx[is_scored], np.searchsorted(chunk, item_idx[is_scored])
            ] = -np.inf
            columns, values = scoring.top_columns(
                exact_scores, items.shape[1], decimals
            )
            candidates = np.hstack([items[rows], chunk[columns]])
            values = np.hstack([scores[rows], values])
            order = np.lexsort((candidates, -values))[:, : items.shape[1]]
            items[rows] = np.take_along_axis(candidates, order, axis=1)
            scores[rows] = np.take_along_axis(values, order, axis=1)
        return items, scores


def _matches(
    queries: pa.Table, items: pa.Table, excluded: pa.Table, decimals: int
) -> Iterator[pa.Table]:
    index = _ItemRuns(to_matrix(items["weights"]))
    item_keys = items["item"].combine_chunks()
    excluded_rows, excluded_items = scoring.excluded_pair_indices(
        queries, items, excluded
    )
    depths = queries["depth"].to_numpy()
    min_scores = queries["floor"].to_numpy()
    clipped_depths = depths.clip(1, items.num_rows)
    stop = queries.num_rows
    while stop:
        start = max(
            0,
            stop
            - max(
                1, SCORES_PER_STEP // max(ITEMS_PER_RUN, int(clipped_depths[stop - 1]))
            ),
        )
        batch_slice = slice(start, stop)
        excluded_slice = slice(*np.searchsorted(excluded_rows, [start, stop]))
        batch_queries = queries[batch_slice]
        batch_excluded = (
            excluded_rows[excluded_slice] - start,
            excluded_items[excluded_slice],
        )
        vectors = to_matrix(batch_queries["weights"])
        top_items, scores = index.best(
            vectors,
            clipped_depths[batch_slice],
            min_scores[batch_slice],
            batch_excluded,
            decimals,
        )
        within_depth = np.arange(scores.shape[1]) < depths[batch_slice, None]
        is_match = (
            within_depth
            & np.isfinite(scores)
            & (scores >= min_scores[batch_slice, None])
        )
        rows, positions = np.nonzero(is_match)
        columns = batch_queries.select(["query", "depth"]).take(rows).columns
        columns += [
            positions + 1,
            item_keys.take(top_items[is_match]),
            scores[is_match],
        ]
        yield pa.table(columns, schema=scoring.MATCH_SCHEMA)
        stop = start


def _transforms(items: np.ndarray) -> tuple[Callable, Callable]:
    """Return the query and item transforms that tighten the norm-based bound on the scores."""
    if items.shape[1] > MAX_GRAM_SIZE:
        return np.asarray, np.asarray
    gram_root, inverse_root = gram_roots(items.T @ items)
    return (lambda vectors: vectors @ gram_root), (
        lambda vectors: vectors @ inverse_root
    )


def _filter_rows(rows: pa.Table, mask: np.ndarray) -> pa.Table:
    return rows if mask.all() else rows.filter(mask)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's L2 norm, clamped to a tiny minimum to avoid division by zero."""
    return np.maximum(np.linalg.norm(vectors, axis=1), 1e-100)
