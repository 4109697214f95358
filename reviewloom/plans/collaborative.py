"""Collaborative filtering and review graph jobs that do not require a trained model."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.operators import (
    co_reviews,
    correlation,
    evaluation,
    graph,
    neighbours,
    title_search,
)
from reviewloom.operators.lists import LIST_LENGTH
from reviewloom.operators.numbering import join_top_n
from reviewloom.plans import inputs
from reviewloom.session import run_concurrently
from reviewloom.sources.scratch import materialize
from reviewloom.sources.tables import read_table


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested user's ten nearest neighbours by rating correlation."""
    reviews = inputs.ratings(spark, data_dir)
    return neighbours.find_similar_users(
        reviews, read_table(spark, data_dir, "user_requests")
    )


def neighbour_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend products to each requested user based on their nearest neighbours' ratings."""
    reviews = inputs.ratings(spark, data_dir)
    user_neighbours = neighbours.find_similar_users(
        reviews, read_table(spark, data_dir, "user_requests")
    )
    return neighbours.recommend_from_neighbours(reviews, user_neighbours)


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-reviewed products by cosine similarity of ratings."""
    return co_reviews.co_reviewed(inputs.ratings(spark, data_dir))


def review_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-product review graph."""
    return graph.review_components(inputs.ratings(spark, data_dir))


def review_dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review graph's 5-core, where every user and product has at least five reviews."""
    return graph.compute_k_core(inputs.ratings(spark, data_dir))


def evaluate_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the top-rated, correlation and title recommendations against the review feed."""
    recommender = inputs.build_title_recommender(spark, data_dir)
    top_rated = recommender.top_rated()
    reviews = recommender.ratings
    targets = evaluation.later_targets(
        reviews, read_table(spark, data_dir, "review_feed")
    )
    users = evaluation.users_with_targets(targets)
    methods = {
        "top_rated": lambda: join_top_n(users, F.col("n"), top_rated, LIST_LENGTH),
        "correlation": lambda: materialize(
            correlation.recommend(reviews, users, LIST_LENGTH), "correlation-lists"
        ),
        "title": lambda: title_search.recommend_by_profile(
            recommender.index, reviews, users
        ),
    }
    metrics = [
        evaluation.mean_quality(recommendations, targets).select(
            F.lit(method).alias("method"), "*"
        )
        for method, recommendations in zip(
            methods, run_concurrently(spark, *methods.values()), strict=True
        )
    ]
    return reduce(DataFrame.union, metrics)
