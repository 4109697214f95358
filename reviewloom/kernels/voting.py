"""One label propagation step for a single block (Raghavan, Albert and Kumara, 2007).

Keys are integers that increase with their block id. Sorting a block's partners by key therefore
also orders them by block, so their votes can be sent without keys.
"""

import numpy as np
import pyarrow as pa

# A key's block id is stored above this many low-order bits.
KEY_BITS = 48

# A key with more reviews than this spans many communities. It has no vote and keeps its own label.
MAX_VOTING_REVIEWS = 2_000

_VOTE_DTYPE = np.dtype([("label", np.int64), ("weight", np.uint8)])
_LOW_BITS = (1 << 32) - 1


def pack_links(links: pa.Table) -> pa.Table:
    """Pack a block's ``key``-to-``partner`` links into one row, indexed once for all iterations."""
    keys, key_idx = np.unique(links["key"].to_numpy(), return_inverse=True)
    partners, partner_idx = np.unique(links["partner"].to_numpy(), return_inverse=True)
    routes = np.sort((partners >> KEY_BITS)[partner_idx] << 32 | key_idx)
    arrays = {
        "keys": keys,
        "links": key_idx << 32 | partner_idx,
        "routes": routes[_run_starts(routes)],
    }
    return pa.table(
        {"block": links["block"][:1]} | {k: [v.tobytes()] for k, v in arrays.items()}
    )


def select_majority_labels(
    block: pa.Table, messages: pa.Table | None = None
) -> pa.Table:
    """Return each ``key`` with its ``reviews`` count and top-voted ``label``, by default the key."""
    keys = _array(block, "keys")
    links = _array(block, "links")
    labels = keys.copy()
    review_counts = np.bincount(links >> 32)
    if messages is not None:
        payload = b"".join(messages.sort_by("sender")["ballots"].to_pylist())
        votes = np.frombuffer(payload, _VOTE_DTYPE)
        partner_idx = links & _LOW_BITS
        unique_labels, label_idx = np.unique(votes["label"], return_inverse=True)
        packed_votes = np.sort(
            (links - partner_idx + label_idx[partner_idx]) << 8
            | votes["weight"][partner_idx]
        )
        starts = _run_starts(packed_votes >> 8)
        totals = np.add.reduceat(packed_votes & 255, starts)
        pairs = packed_votes[starts] >> 8
        top_votes = np.maximum.reduceat(
            totals << 32 | pairs & _LOW_BITS, _run_starts(pairs >> 32)
        )
        should_update = (top_votes >> 32 > 0) & (review_counts <= MAX_VOTING_REVIEWS)
        labels[should_update] = unique_labels[top_votes[should_update] & _LOW_BITS]
    return pa.table({"key": keys, "reviews": review_counts, "label": labels})


def build_vote_messages(block: pa.Table, labels: pa.Table) -> pa.Table:
    """Build one vote message per partner block. Ties go to keys with more reviews."""
    review_counts = labels["reviews"].to_numpy()
    votes = np.empty(labels.num_rows, _VOTE_DTYPE)
    votes["label"] = labels["label"].to_numpy()
    votes["weight"] = np.where(
        review_counts <= MAX_VOTING_REVIEWS, 200 + 4 * np.log2(review_counts), 0
    )
    routes = _array(block, "routes")
    starts = _run_starts(routes >> 32)
    votes_by_block = np.split(votes[routes & _LOW_BITS], starts[1:])
    return pa.table(
        {
            "block": (routes[starts] >> 32).astype(np.int32),
            "sender": pa.repeat(block["block"][0], len(starts)),
            "ballots": [block_votes.tobytes() for block_votes in votes_by_block],
        }
    )


def _array(block: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(block[name][0].as_buffer(), np.int64)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))
