"""Product title jobs: tokenization, TF-IDF vectorization and similarity search."""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.operators import catalogue, cleaning, title_search, titles, variants
from reviewloom.plans import inputs
from reviewloom.session import run_concurrently
from reviewloom.sources.scratch import materialize
from reviewloom.sources.tables import read_table


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each product's title."""
    known_titles = catalogue.first_product_titles(
        inputs.read_valid_reviews(spark, data_dir)
    )
    return titles.tokenize_titles(
        known_titles, read_table(spark, data_dir, "stop_words")
    )


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every title term with its product count and inverse document frequency."""
    return _load_titles_and_vocabulary(spark, data_dir)[1]


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's TF-IDF title vector, with one row per term."""
    known_titles, vocabulary = _load_titles_and_vocabulary(spark, data_dir)
    return titles.explode_vectors(
        titles.title_vectors(known_titles, materialize(vocabulary, "vocabulary"))
    )


def tfidf_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize the titles of new products in the feed using the existing vocabulary."""
    known_titles, vocabulary = _load_titles_and_vocabulary(spark, data_dir)
    new_titles = _load_new_titles(spark, data_dir, known_titles)
    vectors = titles.title_vectors(new_titles, materialize(vocabulary, "vocabulary"))
    return titles.explode_vectors(vectors).drop("term_count")


def similar_for_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the existing products most similar by title to each new product in the feed."""
    index = inputs.build_title_recommender(spark, data_dir).index
    return title_search.find_similar_for_new_products(
        index, _load_new_titles(spark, data_dir, index.products)
    )


def similar_products_catalogue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each product's five nearest neighbours by title similarity."""
    neighbours = title_search.find_similar_products(
        inputs.build_title_recommender(spark, data_dir).index
    )
    return inputs.get_output_store(spark, output).publish(
        "similar_products", neighbours
    )


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five approximate title neighbours per product, with top-1 recall of at least 90%."""
    return title_search.approx_find_similar_products(
        inputs.build_title_recommender(spark, data_dir).index
    )


def close_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all product pairs with near-duplicate titles."""
    return variants.find_similar_pairs(
        inputs.build_title_recommender(spark, data_dir).index
    )


def product_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to a variant group and aggregate the ratings per group."""
    return variants.group_variants(*_load_index_and_products(spark, data_dir))


def distinct_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's top five title matches from other variant groups, at most one per group."""
    return variants.find_similar_without_variants(
        *_load_index_and_products(spark, data_dir)
    )


def title_recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend unreviewed products with titles similar to those each requesting user liked."""
    recommender = inputs.build_title_recommender(spark, data_dir)
    index, reviews = run_concurrently(
        spark, lambda: recommender.index, lambda: recommender.ratings
    )
    users = read_table(spark, data_dir, "user_requests")
    return title_search.recommend_by_profile(index, reviews, users)


def _load_index_and_products(spark: SparkSession, data_dir: str) -> list:
    recommender = inputs.build_title_recommender(spark, data_dir)
    return run_concurrently(
        spark, lambda: recommender.index, lambda: recommender.products
    )


def _load_titles_and_vocabulary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    known_titles = inputs.build_recommender(spark, data_dir).titles
    return known_titles, titles.fit_vocabulary(
        known_titles, read_table(spark, data_dir, "stop_words")
    )


def _load_new_titles(spark: SparkSession, data_dir: str, known: DataFrame) -> DataFrame:
    feed = cleaning.valid_reviews(read_table(spark, data_dir, "review_feed"))
    return catalogue.first_product_titles(feed, "feed_seq").join(
        known, "product_id", "left_anti"
    )
