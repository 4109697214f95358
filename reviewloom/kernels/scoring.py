"""Find the top-k items for each query in one tile.

A tile has three row types: queries (``query``, a result limit ``depth``, a minimum score ``floor``
and a vector), items (``item`` and a vector) and excluded pairs (both keys). A dense vector is
stored in ``weights``; a sparse one also has ``terms``. Scores are rounded dot products, with ties
broken by the lower item key.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewloom.kernels.arrays import (
    encode,
    flatten_values,
    lookup,
    concat_ranges,
    to_matrix,
)

MATCH_SCHEMA = pa.schema(
    {
        "query": pa.string(),
        "depth": pa.int32(),
        "rank": pa.int32(),
        "item": pa.string(),
        "score": pa.float64(),
    }
)

# Number of scores held in memory at a time.
SCORES_PER_BATCH = 1 << 20

# Terms up to this document frequency are scored in one vectorised pass, the rest one at a time.
RARE_TERM_MAX_DOC_FREQ = 256

ScoreRows = Callable[[int, int], np.ndarray]


def best_sparse(
    tile: pa.Table, decimals: int, min_shared: int | None = None
) -> pa.Table:
    """Find the top sparse-vector matches, excluding pairs sharing fewer than ``min_shared`` terms."""
    queries, items, excluded = split(tile)
    if not queries.num_rows or not items.num_rows:
        return MATCH_SCHEMA.empty_table()
    return _top_matches(
        queries, items, excluded, _sparse_scores(queries, items, min_shared), decimals
    )


def best_among_themselves(items: pa.Table, decimals: int) -> pa.Table:
    """Self-join ``items`` as in ``best_sparse``. Each needs a ``depth`` and a ``floor``."""
    items = items.sort_by("item")
    queries = items.append_column("query", items["item"]).sort_by("depth")
    return _top_matches(
        queries, items, queries[:0], _sparse_scores(queries, items, None), decimals
    )


def top_columns(
    scores: np.ndarray, k: int, decimals: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` columns and their rounded scores; ties go to the lower index.

    The top columns lie in the ``k`` column chunks with the highest maxima, so after one pass over
    the scores only a few need rounding and sorting.
    """
    num_rows, num_columns = scores.shape
    chunk_size = max(1, int(np.sqrt(num_columns / k)))
    maxima = np.maximum.reduceat(
        scores, np.arange(0, num_columns, chunk_size), axis=1
    ).round(decimals)
    top_chunks = np.sort(np.argsort(-maxima, axis=1, kind="stable")[:, :k], axis=1)
    columns = (top_chunks[:, :, None] * chunk_size + np.arange(chunk_size)).reshape(
        num_rows, -1
    )
    values = np.take_along_axis(
        scores, np.minimum(columns, num_columns - 1), axis=1
    ).round(decimals)
    # Adding zero normalises any -0.0 produced by rounding to 0.0.
    values = np.where(columns < num_columns, values + 0.0, -np.inf)
    top_idx = np.argsort(-values, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(columns, top_idx, axis=1), np.take_along_axis(
        values, top_idx, axis=1
    )


def split(tile: pa.Table) -> tuple[pa.Table, pa.Table, pa.Table]:
    """Split a tile into queries sorted by depth, items sorted by key, and excluded pairs."""
    queries = tile.filter(tile["item"].is_null()).sort_by("depth")
    items = tile.filter(tile["query"].is_null()).sort_by("item")
    return queries, items, tile.select(["query", "item"]).drop_null()


def excluded_pair_indices(
    queries: pa.Table, items: pa.Table, excluded: pa.Table
) -> np.ndarray:
    """Return the query and item indices of the ``excluded`` pairs, sorted by query index."""
    indices = np.stack(
        [
            lookup(excluded["query"], queries["query"]),
            lookup(excluded["item"], items["item"]),
        ]
    )
    indices = indices[:, (indices >= 0).all(axis=0)]
    return indices[:, np.argsort(indices[0])]


def _sparse_scores(
    queries: pa.Table, items: pa.Table, min_shared: int | None
) -> ScoreRows:
    item_terms, vocabulary = encode(pc.list_flatten(items["terms"]))
    term_order = np.argsort(item_terms, kind="stable")
    posting_items = pc.list_parent_indices(items["terms"]).to_numpy()[term_order]
    posting_weights = flatten_values(items["weights"])[term_order]
    term_starts = np.concatenate([[0], np.cumsum(np.bincount(item_terms))])

    query_terms = lookup(pc.list_flatten(queries["terms"]), vocabulary)
    in_vocab = query_terms >= 0
    query_idx = pc.list_parent_indices(queries["terms"]).to_numpy()[in_vocab]
    query_weights = flatten_values(queries["weights"])[in_vocab]
    offsets = term_starts[query_terms[in_vocab]]
    doc_freqs = np.diff(term_starts)[query_terms[in_vocab]]

    def compute_dot_products(
        start: int, stop: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        scores = np.zeros((stop - start, items.num_rows))
        entries = np.arange(*np.searchsorted(query_idx, [start, stop]))
        is_rare = doc_freqs[entries] <= RARE_TERM_MAX_DOC_FREQ
        for entry in entries[~is_rare]:
            postings = slice(offsets[entry], offsets[entry] + doc_freqs[entry])
            np.add.at(
                scores[query_idx[entry] - start],
                posting_items[postings],
                left[entry] * right[postings],
            )
        rare = entries[is_rare]
        entry = np.repeat(rare, doc_freqs[rare])
        postings = concat_ranges(offsets[rare], doc_freqs[rare])
        flat_idx = (query_idx[entry] - start) * items.num_rows + posting_items[postings]
        np.add.at(scores.ravel(), flat_idx, left[entry] * right[postings])
        return scores

    signs = np.sign(query_weights), np.sign(posting_weights)

    def score_rows(start: int, stop: int) -> np.ndarray:
        scores = compute_dot_products(start, stop, query_weights, posting_weights)
        if min_shared:
            scores[compute_dot_products(start, stop, *signs) < min_shared] = -np.inf
        return scores

    return score_rows


def _top_matches(
    queries: pa.Table,
    items: pa.Table,
    excluded: pa.Table,
    score_rows: ScoreRows,
    decimals: int,
) -> pa.Table:
    depths = queries["depth"].to_numpy()
    min_scores = queries["floor"].to_numpy()
    excluded_rows, excluded_columns = excluded_pair_indices(queries, items, excluded)

    matches = []
    batch_size = max(1, SCORES_PER_BATCH // items.num_rows)
    for start in range(0, queries.num_rows, batch_size):
        stop = min(start + batch_size, queries.num_rows)
        scores = score_rows(start, stop)
        excluded_slice = slice(*np.searchsorted(excluded_rows, [start, stop]))
        scores[
            excluded_rows[excluded_slice] - start, excluded_columns[excluded_slice]
        ] = -np.inf
        columns, values = top_columns(scores, int(depths[stop - 1]), decimals)
        within_depth = np.arange(values.shape[1]) < depths[start:stop, None]
        is_match = (
            within_depth
            & np.isfinite(values)
            & (values >= min_scores[start:stop, None])
        )
        rows, positions = np.nonzero(is_match)
        matches.append(
            (rows + start, positions + 1, columns[is_match], values[is_match])
        )

    rows, ranks, columns, values = map(np.concatenate, zip(*matches, strict=True))
    keys = queries["query"].take(rows), items["item"].take(columns)
    return pa.table(
        [keys[0], depths[rows], ranks, keys[1], values], schema=MATCH_SCHEMA
    )
