"""Test the recall guarantees of approximate jobs on tables large enough to trigger pruning."""

import pytest

from reviewloom.operators import title_search
from reviewloom.operators.factors import recommend
from reviewloom.operators.search.approximate import PruningSettings
from reviewloom.plans import inputs, similarity
from reviewloom.plans.similarity_sql import SIMILAR_CATALOGUE_SQL
from tests.comparing import collect_sorted_rows, run_sql


def tie_aware_recall(actual: list[tuple], exact: list[tuple]) -> float:
    """Compute recall, counting a row as a hit if it reaches the lowest exact top-k score for its key."""
    cutoff_scores = {key: score for key, _, _, score in sorted(exact)}
    return sum(score >= cutoff_scores[key] - 1e-6 for key, _, _, score in actual) / len(
        exact
    )


@pytest.fixture(scope="module")
def closest_titles(medium_dir) -> list[tuple]:
    return [row for row in run_sql(SIMILAR_CATALOGUE_SQL, medium_dir)[1] if row[-1] > 0]


def test_approximate_title_search_meets_recall_target(
    spark, medium_dir, closest_titles
):
    actual = collect_sorted_rows(similarity.approx_similar_products(spark, medium_dir))
    assert tie_aware_recall(actual, closest_titles) >= 0.9


def test_exact_fallback_restores_recall_after_aggressive_pruning(
    spark, medium_dir, closest_titles
):
    index = inputs.build_title_recommender(spark, medium_dir).index
    without_fallback, with_fallback = (
        collect_sorted_rows(
            title_search.approx_find_similar_products(
                index, cuts=PruningSettings(1, 8, 1, exact_share)
            )
        )
        for exact_share in (0.0, 0.9)
    )
    assert (
        tie_aware_recall(without_fallback, closest_titles)
        < 0.9
        <= tie_aware_recall(with_fallback, closest_titles)
    )
