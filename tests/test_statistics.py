"""Tests for approximation accuracy, price distribution edge cases, and physical query plans."""

import numpy as np
import pytest

from reviewloom.operators import sketches
from reviewloom.operators.prices import PriceDistribution
from reviewloom.plans import inputs, preparation, reporting, similarity
from reviewloom.plans.reporting_sql import DATASET_SUMMARY_SQL
from reviewloom.plans.similarity_sql import SIMILAR_CATALOGUE_SQL, with_title_index
from tests.comparing import assert_rows, collect_sorted_rows, run_sql
from tests.samples import make_df


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_counts_are_within_five_percent(spark, data_dir):
    (exact_counts,) = run_sql(DATASET_SUMMARY_SQL, data_dir)[1]
    valid_count, *approx_counts = reporting.approx_dataset_summary(
        spark, data_dir
    ).first()
    assert valid_count == inputs.read_valid_reviews(spark, data_dir).count()
    assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_approx_counts_are_zero_for_empty_input(spark, empty_dir):
    assert reporting.approx_dataset_summary(spark, empty_dir).collect() == [
        (0, 0, 0, 0)
    ]


def test_approx_percentiles_are_within_rank_error_tolerance(spark, data_dir):
    reviews_pdf = (
        inputs.read_prepared_reviews(spark, data_dir)
        .select("score", "price")
        .toPandas()
    )
    rows = reporting.approx_price_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * len(sketches.PERCENTILES)
    for stars, percentile, count, price in rows:
        prices = (
            reviews_pdf.price[np.floor(reviews_pdf.score) == stars]
            if stars
            else reviews_pdf.price
        )
        assert count == len(prices) and (prices == price).any()
        assert (prices < price).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (prices <= price).sum() >= (percentile / 100 - 0.001) * count - 1


@pytest.mark.usefixtures("tight_limits")
def test_approx_similar_products_recall_is_at_least_ninety_percent(spark, data_dir):
    pairs = run_sql(f"{with_title_index()} FROM cosines", data_dir)[1]
    cosines = {
        (query, product): cosine for query, product, cosine in pairs if query != product
    }
    exact_rows = run_sql(SIMILAR_CATALOGUE_SQL, data_dir)[1]
    cutoff_scores = {query: score for query, rank, _, score in exact_rows if rank == 5}

    approx_rows = collect_sorted_rows(
        similarity.approx_similar_products(spark, data_dir)
    )
    assert all(
        abs(score - cosines[query, product]) < 2e-9
        for query, _, product, score in approx_rows
    )
    hit_count = sum(score >= cutoff_scores[query] for query, _, _, score in approx_rows)
    assert hit_count >= 0.9 * sum(score > 0 for *_, score in exact_rows)


def test_constant_price_yields_widened_histogram_and_empty_density(spark):
    distribution = PriceDistribution(make_df(spark, [(7.0,), (7.0,)], "price double"))
    assert distribution.histogram().count() == 30
    assert_rows(
        distribution.histogram().where("review_count > 0"), [(15, 7.0, 7 + 1 / 30, 2)]
    )
    assert distribution.density().isEmpty()


def test_density_does_not_overflow_on_extreme_prices(spark):
    distribution = PriceDistribution(
        make_df(spark, [(1.0,), (2.0,), (1e180,)], "price double")
    )
    assert np.isfinite(distribution.density().toPandas().to_numpy()).all()


def test_user_activity_uses_column_pruning_and_predicate_pushdown(
    spark, small_dir, capsys
):
    reporting.user_activity(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out.splitlines()
    assert "title" not in next(line for line in plan if line.startswith("ReadSchema"))
    assert "IsNotNull(user_id)" in next(
        line for line in plan if line.startswith("PushedFilters")
    )


def test_product_stats_uses_partial_aggregation_in_jvm(spark, small_dir, capsys):
    preparation.product_stats(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "partial_min_by" in plan and "Python" not in plan and "Window" not in plan
