"""Streaming jobs that maintain review and request metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewloom.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    unix_micros,
    utc_date,
)
from reviewloom.operators import cleaning, statistics
from reviewloom.operators.cleaning import PAIR_KEYS
from reviewloom.operators.ids import ENTITY_COLUMNS, explode_by_entity, filter_by_kind
from reviewloom.operators.joins import semi_join
from reviewloom.operators.numbering import add_row_numbers
from reviewloom.operators.requests import union_requests
from reviewloom.plans import inputs
from reviewloom.sources.scratch import materialize
from reviewloom.sources.store import Draft, Store
from reviewloom.sources.tables import stream_table
from reviewloom.streaming import pairs
from reviewloom.streaming.runner import await_final_version, publish_batches

# A message is late if it arrives more than this many seconds after its review was written.
LATE_THRESHOLD_SECONDS = SECONDS_PER_DAY

_HOURLY_GROUP_KEYS = ["kind", "request_day", "request_hour"]


def start_statistics_stream(
    raw: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain totals, rating counts and the most active users from a stream of raw reviews."""
    valid = cleaning.valid_reviews(raw).select(*PAIR_KEYS, "seq", "score")
    changes = pairs.track_earliest_per_pair(valid, "seq")
    return publish_batches(
        changes, location, "statistics", _update_statistics, interval, "update"
    )


def read_live_statistics(store: Store) -> DataFrame:
    """Read ``start_statistics_stream`` output as ``section, position, item, score, total``."""
    report = store.read("totals").selectExpr(
        "'summary' AS section",
        "stack(3, 1, 'reviews', reviews, 2, 'users', users, 3, 'products', products)"
        " AS (position, item, total)",
    )
    ratings = add_row_numbers(
        store.read("ratings"), ["score"], "position", start=1
    ).selectExpr(
        "'ratings' AS section",
        "int(position) AS position",
        "score",
        "review_count AS total",
    )
    active_users = store.read("active_users").selectExpr(
        "'active_users' AS section",
        "rank AS position",
        "user_id AS item",
        "review_count AS total",
    )
    for section in (ratings, active_users):
        report = report.unionByName(section, allowMissingColumns=True)
    return report.select("section", "position", "item", "score", "total")


def start_daily_ratings_stream(
    feed: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_ratings`` by aggregating valid feed messages per review date.

    Messages with a missing, non-positive or future event time fall back to their arrival date.
    """
    received_micros = unix_micros(F.col("received_at"))
    has_valid_time = F.col("review_time").between(
        1, F.floor(received_micros / MICROS_PER_SECOND)
    )
    event_time = F.when(has_valid_time, F.col("review_time"))
    review_day = F.coalesce(utc_date(event_time), F.col("received_at").cast("date"))
    is_late = (
        received_micros > (event_time + LATE_THRESHOLD_SECONDS) * MICROS_PER_SECOND
    )
    daily_ratings = (
        cleaning.valid_reviews(feed)
        .select(
            "feed_seq", "score", review_day.alias("review_day"), is_late.alias("late")
        )
        .dropDuplicates(["feed_seq"])
        .groupBy("review_day")
        .agg(
            F.count("*").alias("message_count"),
            F.avg("score").alias("avg_score"),
            F.count_if("late").alias("late_count"),
        )
    )

    def upsert_batch(draft: Draft, batch: DataFrame) -> None:
        draft.upsert("daily_ratings", batch, ["review_day"])

    return publish_batches(
        daily_ratings, location, "daily_ratings", upsert_batch, interval, "update"
    )


def start_fallback_rates_stream(
    requests: DataFrame,
    known_keys: DataFrame,
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``fallback_rates``: the hourly fraction of unioned requests with an unknown key.

    ``known_keys`` must be materialized and unique on ``kind`` and ``entity_id``.
    """
    unique_requests = requests.dropDuplicates(["kind", "request_id"]).select(
        "kind",
        F.col("request_key").alias("entity_id"),
        F.col("requested_at").cast("date").alias("request_day"),
        F.hour("requested_at").alias("request_hour"),
    )

    def upsert_batch(draft: Draft, batch: DataFrame) -> None:
        key_counts = batch.groupBy(*_HOURLY_GROUP_KEYS, "entity_id").count()
        flagged = key_counts.join(
            known_keys.select(*ENTITY_COLUMNS, F.lit(True).alias("known")),
            ENTITY_COLUMNS,
            "left",
        )
        hourly_counts = flagged.groupBy(*_HOURLY_GROUP_KEYS).agg(
            F.sum("count").alias("request_count"),
            F.sum(F.when(F.col("known"), 0).otherwise(F.col("count"))).alias(
                "fallback_count"
            ),
        )
        totals = _add_stored_counts(
            draft, "fallback_rates", hourly_counts, _HOURLY_GROUP_KEYS
        )
        rate = F.col("fallback_count") / F.col("request_count")
        draft.upsert(
            "fallback_rates",
            totals.withColumn("fallback_rate", rate),
            _HOURLY_GROUP_KEYS,
        )

    return publish_batches(
        unique_requests, location, "fallback_rates", upsert_batch, interval
    )


def stream_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the reviews and return the totals, rating counts and most active users."""
    store = inputs.get_output_store(spark, output)
    query = start_statistics_stream(
        stream_table(spark, data_dir, "reviews"), store.location
    )
    return read_live_statistics(await_final_version(query, store))


def stream_daily_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the feed and return the daily message count, average score and late message count."""
    store = inputs.get_output_store(spark, output)
    query = start_daily_ratings_stream(
        stream_table(spark, data_dir, "review_feed"), store.location
    )
    return await_final_version(query, store).read("daily_ratings")


def stream_fallback_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream both request tables and return the hourly fraction of requests with unknown keys."""
    store = inputs.get_output_store(spark, output)
    known_keys = materialize(
        explode_by_entity(inputs.read_valid_reviews(spark, data_dir)).distinct(),
        "known-keys",
    )
    requests = union_requests(
        stream_table(spark, data_dir, "user_requests"),
        stream_table(spark, data_dir, "product_requests"),
    )
    query = start_fallback_rates_stream(requests, known_keys, store.location)
    return await_final_version(query, store).read("fallback_rates")


def _update_statistics(draft: Draft, changes: DataFrame) -> None:
    deltas = pairs.log_changes(draft, "pairs", changes, "seq")
    ratings = _union_with_stored(
        draft, "ratings", deltas.selectExpr("score", "sign AS review_count")
    )
    ratings = ratings.groupBy("score").agg(F.sum("review_count").alias("review_count"))
    draft.replace("ratings", ratings.filter("review_count > 0"))

    new_pairs = changes.filter("known_since IS NULL")
    batch_counts = materialize(statistics.entity_activity(new_pairs), "added-activity")
    updated_counts = draft.upsert(
        "activity",
        _add_stored_counts(draft, "activity", batch_counts, ENTITY_COLUMNS),
        ENTITY_COLUMNS,
    )
    # A key is new if its cumulative review count equals its count in this batch.
    new_keys = updated_counts.join(batch_counts, batch_counts.columns, "left_semi")
    increments = new_pairs.selectExpr(
        "1L AS reviews", "0L AS users", "0L AS products"
    ).union(
        new_keys.selectExpr("0L", "bigint(kind = 'user')", "bigint(kind = 'product')")
    )
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in increments.columns]
    draft.replace(
        "totals", _union_with_stored(draft, "totals", increments).agg(*sum_exprs)
    )

    # Counts never decrease, so only the previous top users and this batch's users need ranking.
    candidates = _union_with_stored(
        draft, "active_users", filter_by_kind(updated_counts, "user")
    )
    latest_counts = candidates.groupBy("user_id").agg(
        F.max("review_count").alias("review_count")
    )
    draft.replace("active_users", statistics.most_active(latest_counts))


def _union_with_stored(store: Store, table: str, rows: DataFrame) -> DataFrame:
    """Union ``rows`` with the stored table, if it exists."""
    return (
        rows.union(store.read(table).select(rows.columns)) if table in store else rows
    )


def _add_stored_counts(
    store: Store, table: str, counts: DataFrame, keys: list[str]
) -> DataFrame:
    """Add the stored counts for matching keys to ``counts``, if the table exists."""
    if table not in store:
        return counts
    stored_counts = semi_join(store.read(table), counts, keys).select(counts.columns)
    sum_exprs = [F.sum(name).alias(name) for name in counts.columns if name not in keys]
    return counts.union(stored_counts).groupBy(*keys).agg(*sum_exprs)
