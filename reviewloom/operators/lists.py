"""Ranked product lists: user recommendations and similar products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.parsing import coerce_number
from reviewloom.operators.cleaning import PAIR_KEYS
from reviewloom.operators.numbering import join_top_n, top_n_rows, top_per_group
from reviewloom.operators.search.tiles import merge_matches

LIST_LENGTH = 5

USER_LIST_COLUMNS = ["user_id", "rank", "product_id", "recommendation_score"]
NEIGHBOUR_LIST_COLUMNS = ["query_product_id", "rank", "product_id", "similarity_score"]

_MATCH_COLUMNS = ["query", "rank", "item", "score"]


def top_n_per_user(scored: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """Return each user's top ``n`` rows by ``recommendation_score``, then lowest product ID."""
    return top_per_group(
        scored, ["user_id"], [F.desc("recommendation_score"), "product_id"], n
    )


def exclude_seen(candidates: DataFrame, reviews: DataFrame) -> DataFrame:
    """Drop candidate products that the user has already reviewed."""
    return candidates.join(reviews, PAIR_KEYS, "left_anti")


def rank_candidates(
    candidates: DataFrame, reviews: DataFrame, products: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``n`` known, unreviewed products by an external ranker's scores.

    Duplicate user-product pairs keep their highest score.
    """
    score = coerce_number(F.col("candidate_score")).alias("score")
    valid = candidates.select(*PAIR_KEYS, score).filter(
        "user_id IS NOT NULL AND score IS NOT NULL"
    )
    deduplicated = valid.groupBy(*PAIR_KEYS).agg(
        F.max("score").alias("recommendation_score")
    )
    eligible = exclude_seen(deduplicated, reviews).join(
        products, "product_id", "left_semi"
    )
    return top_n_per_user(eligible, n).select(USER_LIST_COLUMNS)


def get_reviewed_pairs(reviews: DataFrame) -> DataFrame:
    """Return reviewed pairs as ``query`` and ``item``, for exclusion from a search by user."""
    return reviews.select("user_id", "product_id").toDF("query", "item")


def to_user_lists(matches: DataFrame) -> DataFrame:
    """Convert search matches to the user recommendation schema."""
    return matches.select(_MATCH_COLUMNS).toDF(*USER_LIST_COLUMNS)


def to_product_lists(matches: DataFrame) -> DataFrame:
    """Convert search matches to the similar-product schema."""
    return matches.select(_MATCH_COLUMNS).toDF(*NEIGHBOUR_LIST_COLUMNS)


def zero_score_matches(
    queries: DataFrame, items: DataFrame, max_depth: int
) -> DataFrame:
    """Match each query at score 0 with the ``depth`` lowest item keys, which rank first in ties."""
    first_items = top_n_rows(items.select("item"), ["item"], max_depth)
    matches = join_top_n(
        queries.select("query", "depth"), F.col("depth"), first_items, max_depth
    )
    return matches.withColumn("score", F.lit(0.0))


def to_neighbour_lists(*matches: DataFrame) -> DataFrame:
    """Merge search matches into similar-product lists, excluding self-matches.

    The search ``depth`` must be one more than the desired list length.
    """
    list_length = F.col("depth") - 1
    filtered = [
        df.filter("query != item").withColumn("depth", list_length) for df in matches
    ]
    return to_product_lists(merge_matches(*filtered))
