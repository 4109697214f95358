"""Test co-reviewed products on synthetic reviews where one user has reviewed most products."""

from itertools import product

import numpy as np
import pytest

from reviewloom.operators import co_reviews, joins
from tests.comparing import assert_rows
from tests.samples import make_df


@pytest.mark.parametrize("min_shared", [1, 2])
def test_skips_lookups_for_pairs_in_same_basket(spark, monkeypatch, min_shared):
    rng = np.random.default_rng(5)
    reviewed = rng.random((14, 60)) < 0.2
    reviewed[0], reviewed[1] = np.arange(60) % 7 > 0, np.arange(60) < 21
    reviewed[2] |= ~reviewed.any(axis=0)
    scores = rng.integers(1, 6, reviewed.shape) * reviewed
    rows = [
        (f"u{u}", f"p{p:02}", float(scores[u, p])) for u, p in np.argwhere(reviewed)
    ]
    reviews = make_df(spark, rows, "user_id string, product_id string, score double")
    lookup_counts = []
    original_lookup = co_reviews._looked_up

    def count_lookups(pairs, heavy):
        lookup_counts.append(pairs.count())
        return original_lookup(pairs, heavy)

    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 20)
    monkeypatch.setattr(co_reviews, "_looked_up", count_lookups)
    actual = co_reviews.co_reviewed(reviews, 2, min_shared)

    normalized = scores / np.linalg.norm(scores, axis=0)
    shared_counts = reviewed.T.astype(int) @ reviewed
    cosines = (
        (normalized.T @ normalized).round(9)
        * (shared_counts >= min_shared)
        * (1 - np.eye(60))
    )
    ranked_indices = np.argsort(-cosines, axis=1, kind="stable")
    expected = [
        (f"p{a:02}", rank + 1, f"p{b:02}", shared_counts[a, b], cosines[a, b])
        for a, rank in product(range(60), range(2))
        if cosines[a, b := ranked_indices[a, rank]]
    ]
    assert_rows(actual, expected)
    assert sum(lookup_counts) < np.triu(reviewed[2:].T @ reviewed[2:], 1).sum() / 3
