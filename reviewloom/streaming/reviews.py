"""Streaming jobs that clean reviews and incrementally update the review and product tables.

None of them uses a watermark, so late messages are never dropped. If a late message is the
earliest review for its product-user pair, it supersedes the previously counted review.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewloom.functions.parsing import normalize_title
from reviewloom.operators import catalogue, cleaning
from reviewloom.operators.cleaning import PAIR_KEYS
from reviewloom.operators.joins import semi_join
from reviewloom.operators.statistics import LEADERBOARD_ROWS
from reviewloom.plans import inputs
from reviewloom.plans.updates import history_store
from reviewloom.sources import review_csv
from reviewloom.sources.scratch import materialize
from reviewloom.sources.store import Draft, Store
from reviewloom.sources.tables import MAX_BATCH_BYTES, stream_table
from reviewloom.streaming import pairs
from reviewloom.streaming.runner import (
    await_final_version,
    with_trigger,
    publish_batches,
)

CLEANED_SCHEMA = "product_id string, user_id string, score float, title string, price float, review_time bigint"

_HISTORY_VERSION_KEY = "product_stats_history"


def clean_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    interval: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Stream CSV files from a directory and append the exportable reviews to a Parquet table."""
    lines = review_csv.stream_lines(spark, input_path, batch_bytes)
    cleaned = cleaning.exportable_reviews(review_csv.parse_by_position(lines))
    writer = cleaned.writeStream.option(
        "checkpointLocation", f"{output_path}/streams/clean_files"
    )
    return with_trigger(writer, interval).start(
        f"{output_path}/reviews", format="parquet"
    )


def read_cleaned_reviews(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the reviews that ``clean_files`` has written so far."""
    return spark.read.schema(CLEANED_SCHEMA).parquet(f"{output_path}/reviews")


def start_first_reviews_stream(
    feed: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``first_reviews``: the valid message with the lowest ``feed_seq`` for each pair."""
    columns = [*PAIR_KEYS, "feed_seq", "title", "price", "score", "review_time"]
    first_reviews = cleaning.prepare_reviews(feed.select(columns), "feed_seq")

    def upsert_batch(draft: Draft, batch: DataFrame) -> None:
        draft.upsert("first_reviews", batch, PAIR_KEYS)

    return publish_batches(
        first_reviews, location, "first_reviews", upsert_batch, interval, "update"
    )


def start_product_stats_stream(
    feed: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``live_products`` from a feed and the store's ``reviews`` and ``products``.

    Both tables are pinned when the stream first starts. Only the first batch reads ``reviews``.
    """
    store = Store(feed.sparkSession, location)
    if _HISTORY_VERSION_KEY not in store.properties:
        with store.next_version(**{_HISTORY_VERSION_KEY: store.version}) as draft:
            draft.replace("live_products", draft.read("products"))
    valid = cleaning.valid_reviews(feed).select(
        *PAIR_KEYS, "feed_seq", "title", "price", "score"
    )
    # Historical pairs have a null ``feed_seq``, so they sort before every feed message.
    history = _get_history_snapshot(store).stream("reviews").select(PAIR_KEYS)
    changes = pairs.track_earliest_per_pair(
        valid.unionByName(history, allowMissingColumns=True), "feed_seq"
    )
    feed_changes = changes.filter("feed_seq IS NOT NULL")
    return publish_batches(
        feed_changes, location, "product_stats", _update_products, interval, "update"
    )


def live_products(store: Store) -> DataFrame:
    """Read the catalogue from ``start_product_stats_stream``, with ``top_rank`` for the top ten."""
    top_products = store.read("top_products").select(
        "product_id", F.col("rank").alias("top_rank")
    )
    return store.read("live_products").join(top_products, "product_id", "left")


def stream_prepare_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed into a table with one validated review per product-user pair."""
    store = inputs.get_output_store(spark, output)
    query = start_first_reviews_stream(
        stream_table(spark, data_dir, "review_feed"), store.location
    )
    return await_final_version(query, store).read("first_reviews")


def stream_product_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed and merge it into the historical product statistics."""
    store = history_store(spark, data_dir, output, "products")
    query = start_product_stats_stream(
        stream_table(spark, data_dir, "review_feed"), store.location
    )
    return live_products(await_final_version(query, store))


def _get_history_snapshot(store: Store) -> Store:
    return Store(store.spark, store.location, store.properties[_HISTORY_VERSION_KEY])


def _update_products(draft: Draft, changes: DataFrame) -> None:
    _update_feed_sums(
        draft, pairs.log_changes(draft, "feed_reviews", changes, "feed_seq")
    )
    sums = semi_join(draft.read("feed_sums"), changes, ["product_id"]).filter(
        "reviews > 0"
    )
    feed_stats = sums.groupBy("product_id").agg(
        normalize_title(F.min_by("title", "feed_seq")).alias("title"),
        (F.sum("prices") / F.sum("reviews")).alias("price"),
        F.sum("reviews").alias("review_count"),
        (F.sum("scores") / F.sum("reviews")).alias("avg_score"),
    )
    history_stats = semi_join(
        _get_history_snapshot(draft).read("products"), changes, ["product_id"]
    )
    draft.upsert(
        "live_products",
        catalogue.merge_product_stats(history_stats, feed_stats),
        ["product_id"],
    )
    top_products = catalogue.top_rated(draft.read("live_products"), LEADERBOARD_ROWS)
    draft.replace("top_products", top_products)


def _update_feed_sums(draft: Draft, signed_changes: DataFrame) -> None:
    """Update ``feed_sums``: running review totals by product and price order of magnitude.

    With a single floating-point sum, retracting an outlier price would lose the smaller values.
    """
    keys = ["product_id", "magnitude"]
    sum_cols = ["reviews", "prices", "scores"]
    deltas = signed_changes.selectExpr(
        "product_id",
        "floor(log10(price)) AS magnitude",
        "feed_seq",
        "title",
        "sign AS reviews",
        "sign * price AS prices",
        "sign * score AS scores",
    )
    if "feed_sums" in draft:
        deltas = materialize(deltas, "moves")
        deltas = deltas.unionByName(semi_join(draft.read("feed_sums"), deltas, keys))
    sums = deltas.groupBy(*keys).agg(
        F.min("feed_seq").alias("feed_seq"),
        F.min_by("title", "feed_seq").alias("title"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )
    draft.upsert("feed_sums", sums, keys)
