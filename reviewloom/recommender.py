"""High-level interface for serving recommendations from prepared reviews."""

import logging
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.operators import catalogue, cleaning, correlation, hybrid, title_search
from reviewloom.operators.factors import recommend, training
from reviewloom.operators.factors.model import (
    DEFAULT_SETTINGS,
    FactorModel,
    FactorSettings,
)
from reviewloom.operators.lists import LIST_LENGTH
from reviewloom.operators.requests import Requests
from reviewloom.operators.titles import TitleIndex, english_stop_words
from reviewloom.session import logged_failure, locked_cached_property, run_concurrently
from reviewloom.sources.review_csv import read_lenient
from reviewloom.sources.scratch import ResultCache, materialize

log = logging.getLogger(__name__)

RATING_COLUMNS = [*cleaning.PAIR_KEYS, "seq", "price", "score"]

# Above this review count, either training or a search saturates the cores on its own. Running them
# concurrently then only increases peak shuffle disk usage.
MAX_REVIEWS_SIDE_BY_SIDE = 3_000_000


class Recommender:
    """Serve recommendations from prepared ``reviews`` and one title per product.

    The catalogue, title index and model are computed lazily and cached across calls, as are their
    search ``layouts``. To use a stored catalogue, index or model instead, assign it to the
    corresponding attribute before the first call.
    """

    def __init__(
        self,
        reviews: DataFrame,
        titles: DataFrame,
        stop_words: DataFrame | None = None,
        settings: FactorSettings = DEFAULT_SETTINGS,
    ):
        self.spark = reviews.sparkSession
        self.settings = settings
        self.layouts = ResultCache(self.spark)
        self._reviews = reviews
        self._titles = titles
        self._stop_words = stop_words

    @classmethod
    def from_raw(cls, raw_reviews: DataFrame, **options) -> "Recommender":
        """Create a recommender by eagerly reading a raw review table; ``seq`` defines row order."""
        return cls._from_valid(cleaning.valid_reviews(raw_reviews), options)

    @classmethod
    def from_csv(
        cls, spark: SparkSession, path: str, multi_line: bool = False, **options
    ) -> "Recommender":
        """Create a recommender by eagerly parsing a review CSV file or directory."""
        with logged_failure(f"Loading reviews from {path}"):
            records = read_lenient(spark, path, multi_line=multi_line)
            return cls._from_valid(records.filter(cleaning.is_valid()), options)

    @classmethod
    def _from_valid(cls, valid_reviews: DataFrame, options: dict) -> "Recommender":
        valid_reviews = materialize(
            valid_reviews.select(*RATING_COLUMNS, "title"), "valid-reviews"
        )
        return cls(
            cleaning.deduplicate_pairs(valid_reviews),
            catalogue.first_product_titles(valid_reviews),
            **options,
        )

    @locked_cached_property
    def ratings(self) -> DataFrame:
        """The prepared reviews without their text."""
        return materialize(self._reviews.select(RATING_COLUMNS), "ratings")

    @locked_cached_property
    def titles(self) -> DataFrame:
        """Each product's title."""
        return materialize(self._titles, "titles")

    @locked_cached_property
    def products(self) -> DataFrame:
        """Each product's title, mean price, review count and mean score."""
        ratings, titles = run_concurrently(
            self.spark, lambda: self.ratings, lambda: self.titles
        )
        return materialize(catalogue.product_stats(ratings, titles), "products")

    @locked_cached_property
    def index(self) -> TitleIndex:
        """The TF-IDF vectors of the titles."""
        stop_words = (
            english_stop_words(self.spark)
            if self._stop_words is None
            else self._stop_words
        )
        return TitleIndex.fit(self.titles, stop_words)

    @locked_cached_property
    def model(self) -> FactorModel | None:
        """The factor model, or ``None`` if training failed."""
        ratings = self.ratings
        try:
            return training.fit(ratings, self.settings)
        except Exception:
            log.exception("Training failed; users are answered without a model")
            return None

    def answer_users(self, requests: DataFrame) -> DataFrame:
        """Recommend unreviewed products for each request (``request_id, user_id, n_results``).

        ``source`` is ``als`` for model recommendations, ``backfill`` when a user has too few
        unreviewed products left, and ``top_rated`` for an unknown user.
        """
        model, batch = run_concurrently(
            self.spark,
            lambda: self.model,
            lambda: Requests(requests, "user", self.products),
        )
        if model is None:
            return self._answer_by_correlation(batch)
        recs = recommend.recommend_for_users(
            model, self.ratings, batch.wanted, self.layouts
        )
        recs = materialize(recs, "lists")
        known_users = model.side("user")
        return batch.deliver(
            batch.backfilled(recs, "als", known_users), batch.fallbacks(known_users)
        )

    def answer_users_without_model(self, requests: DataFrame) -> DataFrame:
        """Serve user requests by ``correlation``, falling back to ``top_rated`` on empty results."""
        return self._answer_by_correlation(Requests(requests, "user", self.products))

    def answer_products(self, requests: DataFrame) -> DataFrame:
        """Find the most similar titles for each request (``request_id, product_id, n_results``).

        ``source`` is ``title``, or ``top_rated`` for an unknown product or an empty vocabulary.
        """
        index, batch = run_concurrently(
            self.spark,
            lambda: self.index,
            lambda: Requests(requests, "product", self.products),
        )
        if index.vocabulary.isEmpty():
            return batch.deliver(batch.fallbacks(self.products.limit(0)))
        neighbours = title_search.similar_to(
            index, batch.wanted, batch.longest, self.layouts
        )
        return batch.deliver(
            batch.from_lists(neighbours, "title"), batch.fallbacks(self.products)
        )

    def shortlists(self, users: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
        """Return the top ``n`` ALS and top ``n`` title candidates for each known ``user_id``."""

        def recommend_by_title() -> DataFrame:
            recs = title_search.recommend_by_profile(self.index, self.ratings, users, n)
            return materialize(recs, "title-lists")

        model, title_recs = self._run_heavy(lambda: self.model, recommend_by_title)
        if model is None:
            raise RuntimeError(
                "These lists need the factor model, but training it failed."
            )
        requested_users = users.select("user_id").distinct().withColumn("n", F.lit(n))
        return (
            materialize(
                recommend.recommend_for_users(model, self.ratings, requested_users),
                "lists",
            ),
            title_recs,
        )

    def blended(
        self,
        users: DataFrame,
        blend_settings: hybrid.BlendSettings = hybrid.DEFAULT_BLEND_SETTINGS,
    ) -> DataFrame:
        """Blend ALS, title and rating signals into one recommendation list per ``user_id``."""
        return hybrid.blend_recommendations(
            users,
            *self.shortlists(users, blend_settings.depth),
            self.products,
            blend_settings,
        )

    def for_user(self, user_id: object, n: int = LIST_LENGTH) -> DataFrame:
        """Return recommendations for a single user, ordered by rank."""
        return self.answer_users(self._request("user_id", user_id, n)).orderBy("rank")

    def similar_to(self, product_id: object, n: int = LIST_LENGTH) -> DataFrame:
        """Return products similar to a single product, ordered by rank."""
        return self.answer_products(self._request("product_id", product_id, n)).orderBy(
            "rank"
        )

    def top_rated(self, n: int = LIST_LENGTH) -> DataFrame:
        """Return the top-rated products, the fallback for unknown users and products."""
        return catalogue.top_rated(self.products, n)

    def _run_heavy(self, *steps: Callable) -> list:
        """Run independent training or search steps concurrently, or sequentially on large inputs."""
        if self.ratings.count() > MAX_REVIEWS_SIDE_BY_SIDE:
            return [step() for step in steps]
        return run_concurrently(self.spark, *steps)

    def _answer_by_correlation(self, batch: Requests) -> DataFrame:
        recs = correlation.recommend(self.ratings, batch.wanted, batch.longest)
        recs = materialize(recs, "lists")
        return batch.deliver(
            batch.from_lists(recs, "correlation"), batch.fallbacks(recs)
        )

    def _request(self, key_col: str, key: object, n: int) -> DataFrame:
        keys = pa.array([None if key is None else str(key)], pa.string())
        request = pa.table({"request_id": [0], key_col: keys, "n_results": [n]})
        return self.spark.createDataFrame(request)
