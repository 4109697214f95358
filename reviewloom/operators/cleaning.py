"""Parse, validate and de-duplicate reviews.

There are two sets of rules. The *prepared* reviews feed the statistics and recommenders: tokens
such as ``NA`` are not keys, and a user's first valid review of a product is the only one kept. The
*export* is a faithful copy for other systems: any non-null key counts and repeats stay.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.parsing import (
    pushdown_barrier,
    is_missing_key,
    normalize_title,
    parse_number,
)
from reviewloom.operators.joins import semi_join
from reviewloom.sources.scratch import materialize

PAIR_KEYS = ["product_id", "user_id"]
PREPARED_COLUMNS = [
    *PAIR_KEYS,
    "seq",
    "title",
    "price",
    "score",
    "helpfulness",
    "review_time",
]
MIN_SCORE = 1
MAX_SCORE = 5


def parse_numbers(raw: DataFrame, data_type: str = "double") -> DataFrame:
    """Replace the text of ``price`` and ``score`` by numbers, null where there is none."""
    parsed = {"price": "_price", "score": "_score"}
    numbers = [
        parse_number(F.col(name), data_type).alias(alias)
        for name, alias in parsed.items()
    ]
    replaced = {name: F.col(alias) for name, alias in parsed.items()}
    return (
        raw.select("*", pushdown_barrier(*numbers))
        .withColumns(replaced)
        .drop(*parsed.values())
    )


def has_valid_score() -> Column:
    """Whether the parsed score lies on the rating scale; null if there is none."""
    return F.col("score").between(MIN_SCORE, MAX_SCORE)


def has_valid_price() -> Column:
    """Whether the parsed price is positive; null if there is none."""
    return F.col("price") > 0


def confidence() -> Column:
    """The parsed score as the strength of a liking, from 0.2 to 1."""
    return (F.col("score") / MAX_SCORE).alias("confidence")


def has_missing_key() -> Column:
    """Whether the product or the user is null or a token for "no value"."""
    return is_missing_key(F.col("product_id")) | is_missing_key(F.col("user_id"))


def is_valid() -> Column:
    """Whether a parsed review has both keys, a score from 1 to 5 and a positive price."""
    return ~has_missing_key() & has_valid_score() & has_valid_price()


def valid_reviews(raw: DataFrame) -> DataFrame:
    """The valid rows of a raw table or stream, with parsed numbers and repeats included."""
    return parse_numbers(raw).filter(is_valid())


def deduplicate_pairs(reviews: DataFrame, order: str = "seq") -> DataFrame:
    """Keep the row with the lowest ``order`` of each product and user.

    Rows with the same ``order`` must be copies. As an aggregation this shrinks a pair's repeats
    before the shuffle, and columns that nobody selects afterwards are never read.
    """
    others = [name for name in reviews.columns if name not in (*PAIR_KEYS, order)]
    firsts = [F.min_by(name, order).alias(name) for name in others]
    return reviews.groupBy(*PAIR_KEYS).agg(F.min(order).alias(order), *firsts)


def prepare_reviews(raw: DataFrame, order: str = "seq") -> DataFrame:
    """Each pair's first valid review, with a stripped title and parsed numbers."""
    kept = deduplicate_pairs(valid_reviews(raw), order)
    return kept.withColumn("title", normalize_title(F.col("title")))


def new_reviews(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """The prepared reviews of a raw feed, by ``feed_seq``, less the pairs already stored."""
    return prepare_reviews(feed, "feed_seq").join(
        semi_join(stored, feed, PAIR_KEYS), PAIR_KEYS, "left_anti"
    )


def classify_reviews(raw: DataFrame) -> DataFrame:
    """For every raw row: its parsed numbers, why it is kept or lost, and its pair's kept row."""
    fault = (
        F.when(has_missing_key(), "missing_key")
        .when(F.col("score").isNull(), "missing_score")
        .when(~has_valid_score(), "bad_score")
        .when(F.col("price").isNull(), "missing_price")
        .when(~has_valid_price(), "bad_price")
    )
    rows = parse_numbers(raw).withColumn("fault", fault)
    sound = F.col("fault").isNull()
    # Only repeated pairs need a lookup; any other valid row is its own kept row.
    repeated = (
        rows.filter(sound)
        .groupBy(*PAIR_KEYS)
        .agg(F.min("seq").alias("first_seq"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    kept_seq = F.when(sound, F.coalesce("first_seq", "seq"))
    status = F.coalesce(
        "fault", F.when(kept_seq == F.col("seq"), "kept").otherwise("repeat")
    )
    return rows.join(materialize(repeated, "repeated-pairs"), PAIR_KEYS, "left").select(
        "seq", "price", "score", status.alias("status"), kept_seq.alias("kept_seq")
    )


def classify_export_records(records: DataFrame) -> DataFrame:
    """Parse the numbers of strictly read records as floats, and say why the export drops a row.

    ``reason`` is null for the rows that are exported. A ``malformed`` record keeps that reason.
    """
    fault = (
        F.when(F.col("product_id").isNull() | F.col("user_id").isNull(), "missing_key")
        .when(F.col("score").isNull() | ~has_valid_score(), "bad_score")
        .when(F.col("price").isNull() | ~has_valid_price(), "bad_price")
    )
    return parse_numbers(records, "float").withColumn(
        "reason", F.coalesce("malformed", fault)
    )


def exportable_reviews(records: DataFrame) -> DataFrame:
    """The strictly read records that the export keeps, with text keys and untouched titles."""
    kept = classify_export_records(records).filter(F.col("reason").isNull())
    return kept.select(*PAIR_KEYS, "score", "title", "price", "review_time")


def compare_rules(verdicts: DataFrame, files: DataFrame) -> DataFrame:
    """Count each file's records by whether the export and the prepared reviews keep them.

    The stored ``verdicts`` have a row per record: its ``file_name``, ``line_seq`` and keys, and
    whether it is ``exported`` and ``valid``. Only a pair's first valid record is prepared.
    """
    first = F.min(F.struct("file_name", "line_seq", "exported")).alias("first")
    prepared = verdicts.filter("valid").groupBy(*PAIR_KEYS).agg(first).select("first.*")
    kept = prepared.groupBy("file_name").agg(
        F.count_if("exported").alias("in_both"),
        F.count_if(~F.col("exported")).alias("store_only"),
    )
    totals = verdicts.groupBy("file_name").agg(
        F.count("*").alias("records"), F.count_if("exported").alias("exports")
    )
    counts = files.select("file_name").join(totals, "file_name", "left")
    return (
        counts.join(kept, "file_name", "left")
        .fillna(0)
        .selectExpr(
            "file_name",
            "records",
            "in_both",
            "exports - in_both AS export_only",
            "store_only",
            "records - exports - store_only AS in_neither",
        )
    )
