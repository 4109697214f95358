"""Tests for messages built from vectors stored between training jobs, using synthetic reviews."""

import numpy as np
import pyarrow as pa

from reviewloom.kernels import least_squares
from reviewloom.kernels.arrays import from_matrix


def test_bundle_messages_match_direct_messages_regardless_of_partitioning(monkeypatch):
    monkeypatch.setattr(least_squares, "REVIEWS_PER_BATCH", 3)
    keys = [f"p{i:02}" for i in range(14)]
    targets = np.arange(14) % 2
    common_fields = {"block": 1, "home": 1, "confidence": 1.0}
    reviews = [
        {
            **common_fields,
            "key": key,
            "partner": f"u{target}",
            "partner_block": target,
            "partner_home": target,
        }
        for key, target in zip(keys, targets, strict=True)
    ]
    source_block = least_squares.pack_block(pa.Table.from_pylist(reviews))
    factors = from_matrix(np.arange(28, dtype=np.float32).reshape(14, 2))
    vectors = pa.table(
        {"key": keys, "factors": factors, "needed_by": from_matrix(targets[:, None])}
    )
    bundles = least_squares.to_bundles(
        vectors, 2, 0.01, source_block, pa.scalar(1, pa.int32())
    )
    partitions = (bundles.take(indices) for indices in ([5, 1, 2], [0], [4, 3]))
    messages = pa.concat_tables(
        batch
        for part in partitions
        for batch in least_squares.bundles_to_messages(part, 2)
    )
    for expected in least_squares.build_messages(
        vectors, 2, 0.01, source_block, as_solved=True
    ).to_pylist():
        actual = messages.filter(
            messages["block"].to_numpy() == expected["block"]
        ).sort_by("sender")
        assert b"".join(actual["unnamed"].to_pylist()) == expected["unnamed"]
        assert actual["gram"].drop_null().to_pylist() == [expected["gram"]]
