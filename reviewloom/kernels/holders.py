"""Top-k search for a stream of sparse queries, using an inverted index of one tile's items.

Every vector's terms are sorted by ascending document frequency. The score of two vectors depends
only on their first shared term and the *suffix* after it (Bayardo, Ma and Srikant, 2007; Anastasiu
and Karypis, 2014). Suffixes of common terms carry little weight, so a query scans each posting list
in descending norm order and stops once no posting can enter its top k. Most candidates share no
other term with the query, which suffix bit signatures detect without scoring the pair.

Input and output schemas are the same as in ``scoring``.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewloom.kernels.arrays import encode, flatten_values, lookup, concat_ranges
from reviewloom.kernels.scoring import MATCH_SCHEMA

# Query buffer size in bytes, and number of postings processed per step.
QUERY_BYTES = 4 << 20
HOLDERS_PER_STEP = 1 << 15

# The scan window over each posting list grows by this factor on every pass.
GROWTH_FACTOR = 4

# Relative pruning tolerance, needed because bounds are computed in single precision.
BOUND_MARGIN = 1e-5


def best_sparse(
    batches: Iterator[pa.RecordBatch], decimals: int, min_shared: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield a tile's top-k matches. Rows must be sorted by ``query`` so that items come first."""
    item_batches = []
    for batch in batches:
        item_count = batch["query"].null_count
        item_batches.append(batch.slice(0, item_count))
        if item_count < batch.num_rows and any(
            item_batch.num_rows for item_batch in item_batches
        ):
            index = _InvertedIndex(
                pa.Table.from_batches(item_batches).sort_by("item"), min_shared or 1
            )
            item_batches.clear()
            for rows in _batch_by_query(chain([batch.slice(item_count)], batches)):
                yield from _TopKSearch(index, rows, decimals).matches().to_batches()


class _SparseVectors:
    """Sparse vectors in a CSR-like layout, each sorted by term id with unknown terms dropped."""

    def __init__(self, rows: pa.Table, terms: np.ndarray):
        row_indices = pc.list_parent_indices(rows["terms"]).to_numpy()
        order = np.argsort(row_indices << 32 | (terms + 1))
        order = order[terms[order] >= 0]
        self.owners = row_indices[order].astype(np.int32)
        self.terms = terms[order].astype(np.int32)
        self.weights = flatten_values(rows["weights"])[order]
        self.sizes = np.bincount(self.owners, minlength=rows.num_rows)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def openers(self, min_shared: int) -> np.ndarray:
        """Return the prefix entries that could be the first of ``min_shared`` shared terms."""
        return concat_ranges(self.starts, np.maximum(self.sizes - min_shared + 1, 0))

    def figures(self, ufunc: np.ufunc) -> np.ndarray:
        """Return each entry's weight, suffix norm, suffix aggregate and inclusive suffix norm."""
        stats = np.zeros((4, len(self.weights)), np.float32)
        stats[0] = self.weights
        stats[3] = np.sqrt(_reverse_accumulate(np.add, self.weights**2, self.owners))
        has_suffix = self.owners[1:] == self.owners[:-1]
        stats[1, :-1] = stats[3, 1:] * has_suffix
        stats[2] = self.of_rest(ufunc, stats[0])
        return stats

    def signatures(self) -> np.ndarray:
        """Return a bitmask of each entry's suffix terms. Term ids equal modulo 64 collide."""
        bits = np.uint64(1) << (self.terms % 64).astype(np.uint64)
        return self.of_rest(np.bitwise_or, bits)

    def of_rest(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate ``values`` over each entry's suffix, returning 0 for an empty suffix."""
        aggregates = np.zeros_like(values)
        has_suffix = self.owners[1:] == self.owners[:-1]
        aggregates[:-1] = (
            _reverse_accumulate(ufunc, values, self.owners)[1:] * has_suffix
        )
        return aggregates


class _InvertedIndex:
    """Inverted index of a tile's items; postings are sorted by descending inclusive suffix norm."""

    def __init__(self, items: pa.Table, min_shared: int):
        terms, vocabulary = encode(pc.list_flatten(items["terms"]))
        frequency_order = np.argsort(np.bincount(terms), kind="stable")
        self.keys = items["item"].combine_chunks()
        self.vocabulary = vocabulary.take(frequency_order)
        self.vectors = _SparseVectors(items, np.argsort(frequency_order)[terms])
        self.min_shared = min_shared

        stats = self.vectors.figures(np.add)
        entries = self.vectors.openers(min_shared)
        norm_sort_key = 1 / (2 + stats[3, entries].astype(np.float64))
        entries = entries[np.argsort(self.vectors.terms[entries] + norm_sort_key)]
        terms = self.vectors.terms[entries]
        self.starts = np.searchsorted(terms, np.arange(len(vocabulary) + 1))
        self.items = self.vectors.owners[entries]
        self.figures = stats.take(entries, axis=1)
        self.entries = entries.astype(np.int32)
        self.lengths = (np.cumsum(self.vectors.sizes)[self.items] - entries).astype(
            np.int32
        )
        self.ceilings = np.stack(
            [_reverse_accumulate(np.maximum, row, terms) for row in self.figures]
        )
        self.signatures = self.vectors.signatures()[entries]
        self.peaks = self.vectors.of_rest(np.maximum, stats[0])[entries]
        self.hidden = (self.lengths - 1 - np.bitwise_count(self.signatures)).astype(
            np.float32
        )


class _TopKSearch:
    """Search state for a batch of queries: their excluded pairs and current top-k results."""

    def __init__(self, index: _InvertedIndex, rows: pa.Table, decimals: int):
        self._holders, self._decimals = index, decimals
        self._queries = queries = rows.filter(rows["item"].is_null()).combine_chunks()
        terms = lookup(pc.list_flatten(queries["terms"]), index.vocabulary)
        self._asked = query_vectors = _SparseVectors(queries, terms)
        self._figures = query_vectors.figures(np.maximum)
        self._signatures = query_vectors.signatures()
        self._columns = np.zeros(len(index.vocabulary), np.int64)

        excluded = rows.select(["query", "item"]).drop_null()
        query = lookup(excluded["query"], queries["query"])
        excluded_pairs = query << 32 | lookup(excluded["item"], index.keys)
        self._barred = np.append(np.sort(excluded_pairs), np.iinfo(np.int64).max)

        posting_counts = np.bincount(
            query_vectors.owners,
            np.diff(index.starts)[query_vectors.terms],
            queries.num_rows,
        )
        self._room = np.minimum(
            queries["depth"].to_numpy(), posting_counts.astype(np.int64)
        ).clip(0)
        self._starts, self._filled = np.cumsum(self._room) - self._room, np.zeros_like(
            self._room
        )
        self._items, self._scores = np.zeros(self._room.sum(), np.int64), np.zeros(
            self._room.sum()
        )
        self._floors = queries["floor"].to_numpy().astype(np.float64)
        self._last_items = np.full(queries.num_rows, len(index.keys))

    def matches(self) -> pa.Table:
        """Run the search and return the top-k items for each query."""
        query_vectors = self._asked
        index = self._holders
        window_size = GROWTH_FACTOR
        entries = query_vectors.openers(index.min_shared)
        start = index.starts[query_vectors.terms[entries]]
        end = index.starts[query_vectors.terms[entries] + 1]
        while len(entries):
            stop = self._end_of_reach(
                entries, start, np.minimum(start + window_size, end)
            )
            active = stop > start
            entries = entries[active]
            start = start[active]
            stop = stop[active]
            end = end[active]
            for chunk in self._steps(entries, stop - start):
                self._meet(entries[chunk], start[chunk], stop[chunk] - start[chunk])
            start = stop
            window_size = window_size * GROWTH_FACTOR

        slots = concat_ranges(self._starts, self._filled)
        query = np.repeat(np.arange(len(self._starts)), self._filled)
        query_rows = self._queries.select(["query", "depth"]).take(query)
        ranks = slots - self._starts[query] + 1
        items = index.keys.take(self._items[slots])
        return pa.table(
            [*query_rows.columns, ranks, items, self._scores[slots]],
            schema=MATCH_SCHEMA,
        )

    def _needed(self, entries: np.ndarray) -> np.ndarray:
        """Return pruning thresholds, allowing for scores that round up to the minimum score."""
        min_scores = self._floors[self._asked.owners[entries]] - 10.0**-self._decimals
        return (min_scores * (1 - BOUND_MARGIN)).astype(np.float32)

    def _end_of_reach(
        self, entries: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search ``low .. high`` for the offset from which all postings can be pruned."""
        low = low.copy()
        high = high.copy()
        thresholds = self._needed(entries)
        active = np.flatnonzero(low < high)
        mid = high[active] - 1
        while len(active):
            products = (
                self._figures[:, entries[active]] * self._holders.ceilings[:, mid]
            )
            can_match = (
                np.minimum(_score_upper_bound(products), products[3])
                >= thresholds[active]
            )
            low[active[can_match]], high[active[~can_match]] = (
                mid[can_match] + 1,
                mid[~can_match],
            )
            active = active[low[active] < high[active]]
            mid = (low[active] + high[active]) // 2
        return low

    def _steps(self, entries: np.ndarray, counts: np.ndarray) -> list[slice]:
        """Split entries into slices with a bounded number of postings, queries and query terms."""
        query_indices = self._asked.owners[entries]
        cost = counts + _is_run_start(query_indices) * (
            128 + 8 * self._asked.sizes[query_indices]
        )
        starts = np.flatnonzero(_is_run_start(np.cumsum(cost) // HOLDERS_PER_STEP))
        return list(map(slice, starts, [*starts[1:], None]))

    def _meet(
        self, entries: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Prune and score a range of postings for each query entry, then update the top k."""
        index = self._holders
        postings = concat_ranges(starts, counts)
        shared_bits = np.bitwise_count(
            index.signatures[postings] & self._signatures[entries].repeat(counts)
        )
        # Suffix overlap is at most the shared bit count plus the terms lost to bit collisions.
        max_overlap = (shared_bits + index.hidden[postings]) * (shared_bits > 0)
        products = index.figures[:3].take(postings, axis=1)
        np.minimum(products[2], max_overlap * index.peaks[postings], out=products[2])
        products *= np.repeat(self._figures[:3, entries], counts, axis=1)
        candidates = np.flatnonzero(
            _score_upper_bound(products) >= np.repeat(self._needed(entries), counts)
        )
        if not len(candidates):
            return
        query = np.repeat(self._asked.owners[entries], counts)[candidates].astype(
            np.int64
        )
        item = index.items[postings[candidates]]
        min_score = self._floors[query]
        score = self._dot_products(query, postings[candidates]).round(self._decimals)
        accepted = (score > min_score) | (score == min_score) & (
            item < self._last_items[query]
        )
        accepted = np.flatnonzero(accepted & np.isfinite(score))
        pairs = query[accepted] << 32 | item[accepted]
        accepted = accepted[self._barred[np.searchsorted(self._barred, pairs)] != pairs]
        self._enter(query[accepted], item[accepted], score[accepted])

    def _dot_products(self, query: np.ndarray, postings: np.ndarray) -> np.ndarray:
        """Compute dot products from each posting's term onward. Pairs must be sorted by query.

        The result is the full score if that term is the pair's first shared term.
        """
        query_vectors = self._asked
        item_vectors = self._holders.vectors
        is_first = _is_run_start(query)
        sizes = query_vectors.sizes[query[is_first]]
        query_entries = concat_ranges(query_vectors.starts[query[is_first]], sizes)
        terms, columns = np.unique(
            query_vectors.terms[query_entries], return_inverse=True
        )
        query_matrix = np.zeros((len(sizes), len(terms) + 1))
        query_matrix[np.repeat(np.arange(len(sizes)), sizes), columns + 1] = (
            query_vectors.weights[query_entries]
        )

        sizes = self._holders.lengths[postings]
        item_entries = concat_ranges(self._holders.entries[postings], sizes)
        offsets = np.cumsum(sizes) - sizes
        self._columns[terms] = np.arange(1, len(terms) + 1)
        item_columns = self._columns.take(item_vectors.terms.take(item_entries))
        self._columns[terms] = 0
        weights = query_matrix.take(
            item_columns
            + np.repeat((np.cumsum(is_first) - 1) * query_matrix.shape[1], sizes)
        )
        weights *= item_vectors.weights.take(item_entries)
        scores = np.add.reduceat(weights, offsets)
        if self._holders.min_shared > 1:
            scores[
                np.add.reduceat(np.sign(weights), offsets) < self._holders.min_shared
            ] = -np.inf
        return scores

    def _enter(self, query: np.ndarray, item: np.ndarray, score: np.ndarray) -> None:
        """Merge each pair's best score into the top-k lists and raise thresholds of full lists."""
        updated_queries = query[_is_run_start(query)]
        existing_slots = concat_ranges(
            self._starts[updated_queries], self._filled[updated_queries]
        )
        query = np.concatenate(
            [np.repeat(updated_queries, self._filled[updated_queries]), query]
        )
        item = np.append(self._items[existing_slots], item)
        score = np.append(self._scores[existing_slots], score)
        pairs = query << 32 | item
        order = np.argsort(pairs)
        pair_starts = np.flatnonzero(_is_run_start(pairs[order]))
        score = np.maximum.reduceat(score[order], pair_starts)
        query = query[order[pair_starts]]
        item = item[order[pair_starts]]
        order = np.lexsort((-score, query))
        query = query[order]
        item = item[order]
        score = score[order]

        ranks = np.arange(len(query))
        ranks -= np.maximum.accumulate(ranks * _is_run_start(query))
        in_top_k = ranks < self._room[query]
        is_kth = ranks == self._room[query] - 1
        slots = self._starts[query[in_top_k]] + ranks[in_top_k]
        self._items[slots], self._scores[slots] = item[in_top_k], score[in_top_k]
        np.maximum.at(self._filled, query[in_top_k], ranks[in_top_k] + 1)
        self._floors[query[is_kth]], self._last_items[query[is_kth]] = (
            score[is_kth],
            item[is_kth],
        )


def _score_upper_bound(products: np.ndarray) -> np.ndarray:
    """Bound a pair's score using the products of the ``figures`` of its first shared term."""
    return products[0] + np.minimum(products[1], products[2])


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=-1) != 0


def _reverse_accumulate(
    ufunc: np.ufunc, values: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Accumulate non-negative ``values`` right to left within each of the sorted ``groups``."""
    values, step = values.copy(), 1
    while (same_group := groups[step:] == groups[:-step]).any():
        ufunc(values[:-step], values[step:] * same_group, out=values[:-step])
        step *= 2
    return values


def _batch_by_query(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield tables of bounded size, keeping each query together with its excluded pairs."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffer and buffered_bytes >= QUERY_BYTES:
            split_index = pc.equal(batch["query"], buffer[-1]["query"][-1]).true_count
            if split_index < batch.num_rows:
                yield pa.Table.from_batches([*buffer, batch.slice(0, split_index)])
                buffer = []
                buffered_bytes = 0
                batch = batch.slice(split_index)
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    yield pa.Table.from_batches(buffer)
