"""Test SimHash against a brute-force Python reference, on synthetic text."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from reviewloom.llm import simhash
from reviewloom.llm.kernels import hamming
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.graphs import connected_components
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    bit_counts = (np.count_nonzero(hashes & np.uint64(1 << bit)) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[int], list[list[int]]]:
    """Return rows (a third are near-duplicates), their fingerprints and their connected components."""
    rng = random.Random(3)
    original = generate_text(rng, 600).split()
    texts = ["a", "A \v b", "a b", "É b", "é b", "a b", "x y z x y z x y z"]
    texts += [generate_text(rng, 30) for _ in range(200)]
    for _ in range(110):
        offset = rng.randrange(len(original))
        texts.append(
            " ".join(
                [*original[:offset], generate_text(rng, 2), *original[offset + 2 :]]
            )
        )
    rows = [*enumerate(texts), *make_edge_case_documents(), (None, texts[-1])]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return rows, fingerprints, connected_components(len(rows), edges)


def min_doc_id(rows: list[tuple], members: list[int]) -> int | None:
    return min(
        (rows[member][0] for member in members if rows[member][0] is not None),
        default=None,
    )


@pytest.mark.usefixtures("any_limits")
def test_fingerprints_and_components_match_reference(spark, corpus):
    rows, fingerprints, components = corpus
    expected = [
        (row[0], f"{bits:016x}", min_doc_id(rows, members))
        for row, bits, members in zip(rows, fingerprints, components, strict=True)
    ]
    assert_rows(simhash.simhash_groups(make_documents_df(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_component(spark, corpus):
    rows, _, components = corpus
    docs = make_documents_df(spark, rows)
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    unique_components = set(map(tuple, components))
    assert_rows(
        deduplicated.select("doc_id"),
        [(min_doc_id(rows, members),) for members in unique_components],
    )


@pytest.mark.usefixtures("any_limits")
@pytest.mark.parametrize("distance", [2, 5])
def test_tree_search_finds_all_pairs_across_split_boundaries(spark, distance):
    rng, points = random.Random(4), set()
    for _ in range(120):
        bits = rng.getrandbits(64)
        for _ in range(8):
            points.add(bits := bits ^ 1 << rng.randrange(64))
    signed = {bits: bits - (bits >> 63 << 64) for bits in points}
    expected = [
        (signed[a], signed[b])
        for a, b in combinations(sorted(points), 2)
        if (a ^ b).bit_count() <= distance
    ]
    fingerprints = table(
        spark, [(bits,) for bits in signed.values()] * 2, "bits bigint"
    )
    assert collect_sorted_rows(
        simhash.find_close_fingerprints(fingerprints, distance)
    ) == sorted(expected)


def test_split_prunes_over_a_quarter_of_pairs():
    points = np.random.default_rng(5).integers(2**64, size=10_000, dtype=np.uint64)
    inner, outer = hamming.best_split(points, 2).branches(points)
    assert len(inner) ** 2 + len(outer) ** 2 < 0.75 * len(points) ** 2


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
