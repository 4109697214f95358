"""Content-based recommendations by title similarity, for products and for user profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.operators import lists
from reviewloom.operators.cleaning import confidence
from reviewloom.operators.joins import semi_join
from reviewloom.operators.search import approximate, sparse
from reviewloom.operators.titles import TitleIndex, title_vectors
from reviewloom.sources.scratch import ResultCache, materialize

# Profiles with more terms than this are split across shards instead of collected into one row.
MAX_PROFILE_TERMS = 2_048


def similar_to(
    index: TitleIndex,
    wanted: DataFrame,
    longest: int,
    layouts: ResultCache | None = None,
) -> DataFrame:
    """Return the ``n`` most similar products by title for each indexed ``product_id`` in ``wanted``.

    ``n`` must not exceed ``longest``. Products that share no term score 0 and pad short result lists.
    """
    requests = wanted.select(
        F.col("product_id").alias("query"), (F.col("n") + 1).alias("depth")
    )
    catalogue = index.products.select(F.col("product_id").alias("item"))
    valid_requests = requests.join(catalogue.toDF("query"), "query", "left_semi")
    queries = valid_requests.join(
        index.items.withColumnRenamed("item", "query"), "query", "left"
    )
    queries = materialize(queries, "title-queries")
    return lists.to_neighbour_lists(
        *sparse.find_partial_matches(
            queries.filter("terms IS NOT NULL"), index.items, layouts=layouts
        ),
        lists.zero_score_matches(queries, catalogue, longest + 1),
    )


def find_similar_products(index: TitleIndex, n: int = lists.LIST_LENGTH) -> DataFrame:
    """Return the ``n`` most similar other products by title for every indexed product."""
    catalogue = index.products.select(F.col("product_id").alias("item"))
    depth = F.lit(n + 1)
    queries = index.items.withColumnRenamed("item", "query").withColumn("depth", depth)
    return lists.to_neighbour_lists(
        *sparse.find_partial_matches(queries, index.items),
        lists.zero_score_matches(
            catalogue.toDF("query").withColumn("depth", depth), catalogue, n + 1
        ),
    )


def approx_find_similar_products(
    index: TitleIndex,
    n: int = lists.LIST_LENGTH,
    cuts: approximate.PruningSettings = approximate.PruningSettings(),
) -> DataFrame:
    """Approximate ``find_similar_products`` without zero-score padding; ``cuts`` controls accuracy."""
    return lists.to_neighbour_lists(
        approximate.find_neighbours(index.items, n + 1, cuts)
    )


def find_similar_for_new_products(
    index: TitleIndex, titles: DataFrame, n: int = lists.LIST_LENGTH
) -> DataFrame:
    """For each unindexed product, return up to ``n`` indexed products that share a title term."""
    vectors = title_vectors(titles, index.vocabulary).withColumnRenamed(
        "product_id", "query"
    )
    queries = vectors.select("query", F.lit(n).alias("depth"), "terms", "weights")
    queries = materialize(queries, "title-queries")
    return lists.to_product_lists(sparse.best_matches(queries, index.items))


def recommend_by_profile(
    index: TitleIndex, reviews: DataFrame, users: DataFrame, n: int = lists.LIST_LENGTH
) -> DataFrame:
    """Recommend up to ``n`` unreviewed products to each of the ``users``, based on their profile.

    A user's profile is the sum of the title vectors of their reviewed products, weighted by score.
    """
    user_reviews = semi_join(reviews, users, ["user_id"]).select(
        "user_id", "product_id", confidence()
    )
    user_reviews = materialize(user_reviews, "their-reviews")
    reviewed_vectors = user_reviews.join(index.vectors, "product_id")
    reviewed_vectors = reviewed_vectors.withColumn(
        "review", F.struct("user_id", "confidence")
    )
    term_weight = F.sum(F.col("confidence") * F.col("weight")).alias("liking")
    profiles = sparse.entries(reviewed_vectors, "review").select(
        "review.*", "term", "weight"
    )
    profiles = materialize(
        profiles.groupBy("user_id", "term").agg(term_weight), "profiles"
    )
    profile_stats = profiles.groupBy("user_id").agg(
        (F.count("*") > MAX_PROFILE_TERMS).alias("wide"),
        F.sqrt(F.sum(F.col("liking") * F.col("liking"))).alias("length"),
    )
    profile_stats = materialize(profile_stats, "profile-sizes")

    def get_terms_and_exclusions(user_stats: DataFrame) -> tuple[DataFrame, DataFrame]:
        terms = profiles.join(user_stats, "user_id").selectExpr(
            "user_id", "term", "liking / length"
        )
        return terms, lists.get_reviewed_pairs(
            user_reviews.join(user_stats, "user_id", "left_semi")
        )

    narrow_terms, excluded = get_terms_and_exclusions(profile_stats.filter("NOT wide"))
    queries = sparse.collect_sparse_vectors(narrow_terms, "query").withColumn(
        "depth", F.lit(n)
    )
    matches = sparse.best_matches(
        materialize(queries, "profile-queries"), index.items, excluded
    )
    wide_terms, excluded = get_terms_and_exclusions(
        materialize(profile_stats.filter("wide"), "wide-profiles")
    )
    return lists.to_user_lists(
        matches.unionByName(
            sparse.find_wide_query_matches(wide_terms, n, index.items, excluded)
        )
    )
