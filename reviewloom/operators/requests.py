"""Resolve the keys in request tables and build responses from ranked lists."""

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.parsing import normalize_key, is_missing_key
from reviewloom.operators.catalogue import PRODUCT_DETAILS, top_rated
from reviewloom.operators.cleaning import is_valid, parse_numbers
from reviewloom.operators.ids import explode_by_entity
from reviewloom.operators.joins import distinct_keys, semi_join
from reviewloom.operators.lists import LIST_LENGTH
from reviewloom.operators.numbering import (
    join_top_n,
    add_group_row_numbers,
    top_per_group,
)
from reviewloom.operators.statistics import entity_activity
from reviewloom.sources.scratch import materialize, materialize_with_metrics

BACKFILL_SCORE = 0.5

_RESPONSE_COLUMNS = ["key", "n", "rank", "product_id", "score", "source"]

# Output column names for the requested key and the score, by request kind.
_RESPONSE_COLUMNS_BY_KIND = {
    "user": ("user_id", "recommendation_score"),
    "product": ("query_product_id", "similarity_score"),
}


class Requests:
    """Requests for ranked lists by ``user_id`` or ``product_id``, served from ``products``.

    Requests are deduplicated by key and list length into ``questions``, and each response is
    computed once, so a hot key costs no more than any other. These responses have the columns
    ``key``, ``n``, ``rank``, ``product_id``, ``score`` and ``source``.
    """

    def __init__(self, requests: DataFrame, kind: str, products: DataFrame):
        self.kind = kind
        self.key = f"{kind}_id"
        self.products = products
        # Cap the length: a key's matches and its backfill can each cover at most the catalogue.
        n = F.least(
            F.coalesce("n_results", F.lit(LIST_LENGTH)), F.lit(2 * products.count())
        )
        normalized = requests.select(
            "request_id",
            F.col(self.key).cast("string").alias("key"),
            n.cast("int").alias("n"),
        )
        self._calls = normalized.filter("n >= 1")
        deduplicated = self._calls.select("key", "n").distinct()
        self.questions, metrics = materialize_with_metrics(
            deduplicated, "questions", longest=F.max("n")
        )
        self.longest: int = metrics["longest"] or 0

    @property
    def wanted(self) -> DataFrame:
        """Each requested key with ``n``, its maximum requested list length."""
        grouped = self.questions.filter("key IS NOT NULL").groupBy(
            F.col("key").alias(self.key)
        )
        return grouped.agg(F.max("n").alias("n"))

    def from_lists(self, lists: DataFrame, source: str) -> DataFrame:
        """Build responses from ``lists``, whose columns are key, rank, product and score."""
        matched = self.questions.join(
            lists.toDF("key", "rank", "product_id", "score"), "key"
        )
        return (
            matched.filter("rank <= n")
            .withColumn("source", F.lit(source))
            .select(_RESPONSE_COLUMNS)
        )

    def backfilled(
        self, lists: DataFrame, source: str, known_keys: DataFrame
    ) -> DataFrame:
        """Build responses for ``known_keys`` from materialized ``lists``, backfilling short ones.

        A list missing k products is merged with the k top-rated ones, reviewed or not. Duplicates
        are dropped, so it may stay short.
        """
        lengths = lists.groupBy(F.col(self.key).alias("key")).count()
        known_requests = self.questions.join(self._keys(known_keys), "key", "left_semi")
        num_missing = F.col("n") - F.zeroifnull("count")
        backfill = self._with_top_rated(
            known_requests.join(lengths, "key", "left"), num_missing
        )
        matches = self.from_lists(lists, source).join(
            known_requests, ["key", "n"], "left_semi"
        )
        merged = (
            matches.unionByName(
                backfill.select("key", "n", "product_id"), allowMissingColumns=True
            )
            .repartition("key", "n")
            .groupBy("key", "n", "product_id")
            .agg(
                F.when(F.count("score") > 0, source)
                .otherwise("backfill")
                .alias("source"),
                F.coalesce(F.max("score"), F.lit(BACKFILL_SCORE)).alias("score"),
            )
        )
        order = [F.desc("score"), "product_id"]
        return top_per_group(merged, ["key", "n"], order, F.col("n")).select(
            _RESPONSE_COLUMNS
        )

    def fallbacks(self, known_keys: DataFrame) -> DataFrame:
        """Return top-rated products with a null score for keys that are not in ``known_keys``."""
        unknown_requests = self.questions.join(
            self._keys(known_keys), "key", "left_anti"
        )
        fallback_columns = {
            "score": F.lit(None).cast("double"),
            "source": F.lit("top_rated"),
        }
        responses = self._with_top_rated(unknown_requests, F.col("n"))
        return responses.withColumns(fallback_columns).select(_RESPONSE_COLUMNS)

    def deliver(self, *responses: DataFrame) -> DataFrame:
        """Enrich ``responses`` with product details and join them back to each distinct request."""
        key_name, score_name = _RESPONSE_COLUMNS_BY_KIND[self.kind]
        enriched = reduce(DataFrame.union, responses).join(self.products, "product_id")
        enriched = materialize(enriched, "answers")
        requests = self._calls.distinct()
        join_condition = requests["key"].eqNullSafe(enriched["key"]) & (
            requests["n"] == enriched["n"]
        )
        return requests.join(enriched, join_condition).select(
            "request_id",
            "rank",
            requests["key"].alias(key_name),
            "product_id",
            *PRODUCT_DETAILS,
            F.col("score").alias(score_name),
            "source",
        )

    def _with_top_rated(self, rows: DataFrame, n: Column) -> DataFrame:
        return join_top_n(rows, n, self._top_rated, self.longest)

    @cached_property
    def _top_rated(self) -> DataFrame:
        return top_rated(self.products, self.longest).select("rank", "product_id")

    def _keys(self, rows: DataFrame) -> DataFrame:
        """Return the requested keys found in ``rows``, which may far outnumber the requests."""
        keys = rows.select(F.col(self.key).alias("key"))
        return distinct_keys(keys.join(self.questions, "key", "left_semi"), ["key"])


def union_requests(user_requests: DataFrame, product_requests: DataFrame) -> DataFrame:
    """Union user and product requests (batch or streaming) with ``kind`` and ``request_key``."""
    users, products = (
        requests.withColumn("kind", F.lit(kind)).withColumnRenamed(
            f"{kind}_id", "request_key"
        )
        for kind, requests in (("user", user_requests), ("product", product_requests))
    )
    return users.unionByName(products)


def route_requests(requests: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Label each unioned request with a ``route``: ``known``, or the reason its key is unknown."""
    validated = parse_numbers(raw_reviews).withColumn(
        "valid", is_valid().eqNullSafe(True)
    )
    grouped = explode_by_entity(validated, "valid").groupBy(
        "kind", F.col("entity_id").alias("request_key")
    )
    seen_keys = materialize(grouped.agg(F.max("valid").alias("valid")), "seen-keys")
    route = (
        F.when(is_missing_key(F.col("request_key")), "no_key")
        .when(F.col("valid"), "known")
        .when(~F.col("valid"), "cleaned_away")
        .otherwise("never_seen")
    )
    columns = ["kind", "request_id", "request_key"]
    routed = (
        requests.select(columns)
        .distinct()
        .join(seen_keys, ["kind", "request_key"], "left")
    )
    return routed.select(*columns, route.alias("route"))


def suggest_keys(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return a ``suggested_key`` for unioned requests unmatched only because of case or padding.

    If several known keys qualify, the one with the most reviews is suggested.
    """
    known_keys = materialize(entity_activity(reviews), "activity")
    canonical_keys = known_keys.groupBy(
        "kind", normalize_key(F.col("entity_id")).alias("folded")
    ).agg(
        F.min_by("entity_id", F.struct(-F.col("review_count"), "entity_id")).alias(
            "suggested_key"
        ),
        F.max("review_count").alias("review_count"),
    )
    join_keys = ["kind", "request_key"]
    unmatched = (
        requests.select(join_keys)
        .distinct()
        .join(known_keys.toDF(*join_keys, "_"), join_keys, "left_anti")
    )
    unmatched = unmatched.withColumn("folded", normalize_key(F.col("request_key")))
    suggestions = materialize(
        unmatched.join(canonical_keys, ["kind", "folded"]), "suggestions"
    )
    columns = ["kind", "request_id", "request_key", "suggested_key", "review_count"]
    return (
        requests.select(columns[:3])
        .distinct()
        .join(suggestions, join_keys)
        .select(columns)
    )


def get_user_history(reviews: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each requested user's prepared reviews, with their ``position`` in ``seq`` order."""
    user_reviews = semi_join(reviews, requests, ["user_id"])
    detail_columns = ["title", "price", "score"]
    user_reviews = user_reviews.select("user_id", "product_id", "seq", *detail_columns)
    numbered = add_group_row_numbers(user_reviews, ["user_id"], ["seq"], "position")
    return numbered.select("user_id", "product_id", "position", *detail_columns)


def look_up_products(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the product details for each request, with nulls for unknown products."""
    deduplicated = requests.select("request_id", "product_id").distinct()
    is_known = F.col("review_count").isNotNull().alias("known")
    joined = deduplicated.join(products, "product_id", "left")
    return joined.select("request_id", "product_id", is_known, *PRODUCT_DETAILS)
