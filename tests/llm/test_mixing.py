"""Test source mixing against a reference that sorts each source by sample hash, on synthetic text."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reviewloom.llm.mixing import SAMPLE_HASH_BITS, Mixture, mix_sources, plan_mixture
from reviewloom.llm.rows import document_key
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.samples import make_documents_df, make_edge_case_documents

SAMPLE_MIXTURE = Mixture(weights=(5, 2, 1), volume=1.5, max_passes=2)


def make_sized_sources(*sources: tuple[str | None, int]) -> list[tuple]:
    """Generate documents of 1 to 19 words that add up to each source's given word count."""
    rng, rows = random.Random(7), []
    for source, remaining_words in sources:
        while remaining_words:
            size = min(remaining_words, rng.randint(1, 19))
            rows.append((len(rows), "w " * size, "en", source))
            remaining_words -= size
    return rows


@pytest.mark.usefixtures("any_limits")
def test_targets_are_redistributed_and_filled_in_hash_order(spark):
    rows = make_sized_sources(
        ("B", 200), ("a", 3_000), ("b", 2_000), ("é", 2_500), (None, 300)
    )
    docs = make_documents_df(spark, rows)
    plan = plan_mixture(docs, SAMPLE_MIXTURE).collect()
    # Of 12,000 words at 5:2:1:5:2, B and null are capped at 1,000 combined, then é at 5,000.
    targets = {"B": 400, "a": 4_000, "b": 2_000, "é": 5_000, None: 600}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)

    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(0), document_key()), 64 - SAMPLE_HASH_BITS
    )
    hash_by_doc_id = dict(docs.select("doc_id", sample_hash).collect())
    remaining_words = {row.source: row.target % row.source_size for row in plan}
    for row in sorted(plan, key=lambda row: hash_by_doc_id[row.doc_id]):
        has_extra_copy = 2 * remaining_words[row.source] >= row.size
        remaining_words[row.source] -= row.size
        assert row.copies == row.target // row.source_size + has_extra_copy
        assert row.taken == row.size * row.copies


def test_smaller_volume_samples_subset_of_larger_volume(spark):
    docs = make_documents_df(
        spark, make_sized_sources(("a", 3_000), ("b", 3_000), ("c", 500), (None, 500))
    )
    small, large = (
        collect_sorted_rows(
            mix_sources(docs, Mixture({"a": 3, None: 1}, volume)), "source", "doc_id"
        )
        for volume in (0.1, 0.2)
    )
    assert set(small) < set(large) and {source for source, _ in large} == {"a", None}


def test_mixed_corpus_matches_plan_for_edge_case_rows(spark):
    rows = [
        *make_sized_sources(("a", 90_000)),
        *make_edge_case_documents(),
        (950, "a b\vc", "en", "z"),
    ]
    docs = make_documents_df(spark, rows).withColumn("epoch", F.lit("x"))
    plan = plan_mixture(docs, SAMPLE_MIXTURE)
    assert_rows(
        plan.select("doc_id", "size"),
        [(r[0], len((r[1] or "").encode().split())) for r in rows],
    )
    assert collect_sorted_rows(
        plan_mixture(docs.repartition(5), SAMPLE_MIXTURE)
    ) == collect_sorted_rows(plan)

    expected_copies = defaultdict(int)
    for row in plan.filter("copies > 0").collect():
        expected_copies[row.doc_id] += row.copies
    mixed = mix_sources(docs, SAMPLE_MIXTURE)
    assert mixed.columns == docs.columns
    actual = collect_sorted_rows(mixed, "doc_id", "epoch")
    assert Counter(doc_id for doc_id, _ in actual) == expected_copies
    assert {epoch for _, epoch in actual} == {0, 1}


def test_copies_are_capped_at_max_passes_when_corpus_is_too_small(spark):
    docs = make_documents_df(spark, make_sized_sources(("a", 50), ("b", 500)))
    assert set(
        collect_sorted_rows(plan_mixture(docs, Mixture([1], 9, max_passes=3)), "copies")
    ) == {(3,)}


def test_handles_empty_input_and_documents_without_words(spark):
    assert mix_sources(make_documents_df(spark, []), SAMPLE_MIXTURE).isEmpty()
    assert collect_sorted_rows(
        plan_mixture(make_documents_df(spark, [(1,)]), SAMPLE_MIXTURE)
    ) == [(1, 0, 0, 0, 0, 0, None)]
