"""Generate, aggregate and prune candidate pairs from users and their related review lists.

Each row holds a ``user_id`` and one review list as parallel arrays. A user's rows are co-located,
so the pairs, which far outnumber the rows, are aggregated and pruned without a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewloom.kernels.arrays import encode, flatten_values, concat_ranges

# Tolerance for floating-point differences caused by summation order.
SUM_TOLERANCE = 1e-10


def co_rating_moments(rows: pa.Table, min_shared: int) -> pa.Table:
    """Compute score sums, minima and maxima over shared products for each user and ``reviewer``.

    Each row holds one user's ``score`` for a product, with all of its ``reviewers``, their
    ``scores`` and their bestseller ``signatures``. A pair is pruned if it cannot reach
    ``min_shared`` products even with the largest bestseller overlap that the two signatures allow.
    """
    user_codes, user_ids = encode(rows["user_id"])
    row_idx, reviewer = _explode_lists(rows["reviewers"])
    order, starts, counts = _runs(user_codes[row_idx] << 40 | reviewer)
    first_idx = order[starts]

    user_signatures = rows["signature"].to_numpy().view(np.uint64)
    collisions = rows["bestsellers"].to_numpy() - np.bitwise_count(user_signatures)
    reviewer_signatures = pc.list_flatten(rows["signatures"]).to_numpy().view(np.uint64)
    shared_bits = np.bitwise_count(
        user_signatures[row_idx[first_idx]] & reviewer_signatures[first_idx]
    )
    is_candidate = (
        counts + (shared_bits + collisions[row_idx[first_idx]]) * (shared_bits > 0)
        >= min_shared
    )

    first_idx = first_idx[is_candidate]
    counts = counts[is_candidate]
    rating_idx = order[concat_ranges(starts[is_candidate], counts)]
    starts = np.cumsum(counts) - counts
    x = rows["score"].to_numpy()[row_idx[rating_idx]].astype(np.float64)
    y = flatten_values(rows["scores"])[rating_idx]
    moments = {
        "user_id": user_ids.take(user_codes[row_idx[first_idx]]),
        "reviewer": reviewer[first_idx],
    }
    moments["shared_products"] = counts
    for name, values in {"x": x, "y": y, "xx": x * x, "yy": y * y, "xy": x * y}.items():
        moments[name] = np.add.reduceat(values, starts)
    for name, values in {"x": x, "y": y}.items():
        moments[f"min_{name}"] = np.minimum.reduceat(values, starts)
        moments[f"max_{name}"] = np.maximum.reduceat(values, starts)
    return pa.table(
        moments | {"bestsellers": rows["bestsellers"].take(row_idx[first_idx])}
    )


def top_candidate_products(
    rows: pa.Table, n: int, max_score: float, decimals: int
) -> pa.Table:
    """Return each ``product`` that could rank in a user's top ``n``, with its support as ``offered``.

    Each row holds a ``reviewer`` with their ``correlation`` (null for the user's own row),
    ``products`` and ``scores``. Both lists are omitted for very active reviewers. Instead, each
    product has one of them as its ``lead``, with the lead's score and the maximum of the others'.
    """
    user_codes, user_ids = encode(rows["user_id"])
    is_self, is_active = (
        rows[name].is_null().to_numpy() for name in ("correlation", "products")
    )
    correlation = rows["correlation"].fill_null(0).to_numpy()
    row_idx, product = _explode_lists(rows["products"])
    order, starts, counts = _runs(user_codes[row_idx] << 40 | product)
    support = correlation[row_idx] * flatten_values(rows["scores"]) / max_score
    is_unseen = ~np.logical_or.reduceat(is_self[row_idx[order]], starts)
    support_sums = np.add.reduceat(support[order], starts)[is_unseen]
    counts = counts[is_unseen]
    first_idx = order[starts[is_unseen]]
    user = user_codes[row_idx[first_idx]]
    product = product[first_idx]

    lead_keys = user << 40 | pc.list_flatten(rows["leads"]).to_numpy()[first_idx]
    neighbour_keys = pa.array(
        user_codes << 40 | rows["reviewer"].to_numpy(), mask=~is_active | is_self
    )
    lead_corr = np.append(correlation, 0)[
        pc.index_in(lead_keys, neighbour_keys).fill_null(-1).to_numpy()
    ]
    other_abs_corr = np.bincount(user_codes, abs(correlation) * is_active)[user] - abs(
        lead_corr
    )
    known_support = (
        support_sums
        + lead_corr * flatten_values(rows["lead_scores"])[first_idx] / max_score
    )
    max_error = (
        other_abs_corr * flatten_values(rows["other_scores"])[first_idx] / max_score
    )
    has_negative_corr = np.bincount(user_codes, is_active & (correlation < 0))[user] > 0
    lower = known_support - max_error * has_negative_corr - SUM_TOLERANCE
    upper = known_support + max_error + SUM_TOLERANCE
    is_candidate = _top_n_candidate_mask(
        user, np.rint(lower * 10**decimals), np.rint(upper * 10**decimals), n
    )
    # Skip pruning for very active users: their own products are not available here, so they may
    # already have reviewed any of the top candidates.
    is_candidate |= np.bincount(user_codes, is_self & is_active)[user] > 0
    columns = [
        user_ids.take(user[is_candidate]),
        product[is_candidate],
        counts[is_candidate],
        support_sums[is_candidate],
    ]
    return pa.table(columns, ["user_id", "product", "offers", "offered"])


def _top_n_candidate_mask(
    groups: np.ndarray, lower: np.ndarray, upper: np.ndarray, n: int
) -> np.ndarray:
    """Flag values whose bounds allow a top-``n`` rank in their group; ties go to the first."""
    sizes = np.bincount(groups)
    positions = np.arange(len(groups))
    cutoff_idx = (np.cumsum(sizes) - sizes + np.minimum(sizes, max(n, 1)) - 1)[groups]
    cutoff_idx = np.lexsort((-lower, groups))[cutoff_idx]
    return (upper > lower[cutoff_idx]) | (upper == lower[cutoff_idx]) & (
        positions <= cutoff_idx
    )


def _explode_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of each element in a list column."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(sizes)), sizes), pc.list_flatten(lists).to_numpy()


def _runs(pair_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order of ``pair_keys`` and the start and length of each run of equal keys."""
    order = np.argsort(pair_keys, kind="stable")
    starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
    return order, starts, np.diff(starts, append=len(pair_keys))
