"""Ingestion jobs for review CSV files and raw CSV lines."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.functions.parsing import parse_integer
from reviewloom.operators import cleaning, ids
from reviewloom.operators.joins import join_lookup_tables
from reviewloom.operators.numbering import add_row_numbers
from reviewloom.plans import inputs, review_store
from reviewloom.recommender import Recommender
from reviewloom.session import logged_failure, run_concurrently
from reviewloom.sources import filesystem, review_csv
from reviewloom.sources.export_csv import (
    Export,
    export_folders,
    read_export,
    write_export,
)
from reviewloom.sources.scratch import materialize
from reviewloom.sources.store import Store
from reviewloom.sources.tables import read_table

log = logging.getLogger(__name__)

# Exported ids are 32-bit integers.
MAX_EXPORTED_KEYS = 2**31


def export_reviews(spark: SparkSession, input_path: str, output_path: str) -> Export:
    """Clean the CSV files at ``input_path``, export them with integer ids and return the export.

    Overwrites ``output_path`` with the reviews, and ``<output_path>_user_mapping`` and
    ``<output_path>_product_mapping`` with the id mappings. Ids are assigned in key order, so the
    job is idempotent and can be rerun after an interruption.
    """
    with logged_failure(f"Exporting {input_path} to {output_path}"):
        _validate_no_path_overlap(spark, input_path, output_path)
        records = review_csv.parse_by_position(review_csv.read_lines(spark, input_path))
        valid_reviews = materialize(cleaning.exportable_reviews(records), "exportable")
        mappings = run_concurrently(
            spark,
            *(
                partial(_build_export_mapping, valid_reviews, kind)
                for kind in ids.KINDS
            ),
        )
        write_export(
            Export(ids.encode_ids(valid_reviews, *mappings), *mappings), output_path
        )
    log.info("Exported %s to %s", input_path, output_path)
    return read_export(spark, output_path)


def decode_reviews(export: Export) -> DataFrame:
    """Return the exported reviews with both their original keys and their integer ids."""
    decoded = join_lookup_tables(
        export.reviews, {"user_idx": export.users, "product_idx": export.products}
    )
    id_cols = [
        F.col(f"{kind}_idx").alias(f"{kind}_num") for kind in ("product", "user")
    ]
    return decoded.select(
        *cleaning.PAIR_KEYS, *id_cols, "score", "title", "price", "review_time"
    )


def summarise_export(spark: SparkSession, export_path: str) -> DataFrame:
    """Compute the review count, distinct user count, mean score and mean price per product.

    Validates both of the export's id mappings first.
    """
    export = read_export(spark, export_path)
    reviews = materialize(
        export.reviews.drop("title", "review_time"), "exported-numbers"
    )
    run_concurrently(
        spark,
        partial(ids.check_decodable, reviews, export.users, "user"),
        partial(ids.check_decodable, reviews, export.products, "product"),
    )
    product_stats = reviews.groupBy("product_idx").agg(
        F.count("*").alias("review_count"),
        F.count_distinct("user_idx").alias("user_count"),
        F.avg("score").alias("avg_score"),
        F.avg("price").alias("price"),
    )
    return ids.decode_ids(product_stats, export.products, "product")


def load_store(
    store: Store,
    csv_path: str,
    parts: Collection[str] = ("products", "ids"),
    multi_line: bool = False,
    **options,
) -> None:
    """Load CSV files into a store as prepared reviews in file order, and build ``parts``."""
    with logged_failure(f"Loading {csv_path} into {store.location}"):
        records = review_csv.read_lenient(store.spark, csv_path, multi_line=multi_line)
        valid_reviews = records.filter(cleaning.is_valid())
        deduplicated = cleaning.deduplicate_pairs(
            valid_reviews.select(*review_csv.FIELDS, "seq")
        )
        prepared = deduplicated.withColumn(
            "review_time", parse_integer(F.col("raw_time"))
        )
        review_store.build(store, prepared, parts, **options)
    log.info("Loaded %s as version %d of %s", csv_path, store.version, store.location)


def read_loaded_reviews(store: Store) -> DataFrame:
    """Read the stored reviews with integer ids and each product's review count and mean score."""
    metric_cols = ["review_count", "avg_score"]
    products = store.read("products").join(store.read("product_ids"), "product_id")
    products = materialize(
        products.select("product_id", "product_idx", *metric_cols), "products"
    )
    lookup_tables = {"user_id": store.read("user_ids"), "product_id": products}
    return join_lookup_tables(store.read("reviews"), lookup_tables).select(
        *cleaning.PAIR_KEYS,
        "product_idx",
        "user_idx",
        "title",
        "price",
        "score",
        *metric_cols,
    )


def serve_from_files(
    store: Store,
    csv_path: str,
    user_requests: DataFrame,
    product_requests: DataFrame,
    **options,
) -> DataFrame:
    """Load CSV files once, then publish recommendations for both user and product requests."""
    recommender = Recommender.from_csv(store.spark, csv_path, **options)
    with store.next_version() as draft:
        user_results, product_results = run_concurrently(
            store.spark,
            lambda: draft.replace(
                "user_answers", recommender.answer_users(user_requests)
            ),
            lambda: draft.replace(
                "product_answers", recommender.answer_products(product_requests)
            ),
        )

    def align_schema(
        results: DataFrame, kind: str, key_col: str, score_col: str
    ) -> DataFrame:
        result_cols = [
            "product_id",
            "title",
            "price",
            F.col(score_col).alias("score"),
            "source",
        ]
        request_cols = ["request_id", "rank", F.col(key_col).alias("request_key")]
        return results.select(F.lit(kind).alias("kind"), *request_cols, *result_cols)

    return align_schema(user_results, "user", "user_id", "recommendation_score").union(
        align_schema(product_results, "product", "query_product_id", "similarity_score")
    )


def quarantine(store: Store, lines: DataFrame) -> DataFrame:
    """Publish the lines rejected by the export, with their file name and reason, for repair."""
    classified = cleaning.classify_export_records(review_csv.parse_by_position(lines))
    rejected = classified.filter("reason IS NOT NULL").select(
        "file_name", "line_text", "reason"
    )
    return store.publish("quarantine", rejected)


def reconcile(lines: DataFrame) -> DataFrame:
    """Count the records in each file accepted by the export, the store, both or neither.

    Files without a header are assumed to use the default columns.
    """
    file_headers = materialize(
        review_csv.extract_file_headers(lines).fillna(
            review_csv.DEFAULT_HEADER, "header"
        ),
        "files",
    )
    classified = cleaning.classify_export_records(review_csv.parse_by_position(lines))
    flagged_lines = classified.select(
        *lines.columns, F.col("reason").isNull().alias("exported")
    )
    validation_results = review_csv.parse_by_header(flagged_lines, file_headers).select(
        "file_name",
        "line_seq",
        *cleaning.PAIR_KEYS,
        "exported",
        cleaning.is_valid().alias("valid"),
    )
    return cleaning.compare_rules(
        materialize(validation_results, "verdicts"), file_headers
    )


def quarantine_export_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the input lines that fail export validation."""
    lines = read_table(spark, data_dir, "review_lines")
    return quarantine(inputs.get_output_store(spark, output), lines)


def compare_cleaning_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-file record counts between the export and store cleaning rules."""
    return reconcile(read_table(spark, data_dir, "review_lines"))


def _build_export_mapping(reviews: DataFrame, kind: str) -> DataFrame:
    mapping = add_row_numbers(
        reviews.select(f"{kind}_id").distinct(), [f"{kind}_id"], f"{kind}_idx"
    )
    if mapping.count() > MAX_EXPORTED_KEYS:
        raise OverflowError(f"There are too many {kind}s for the export's 32-bit ids.")
    return mapping


def _validate_no_path_overlap(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise ``ValueError`` if an output directory overlaps the input path.

    An output inside the input would be re-ingested, and one containing it would overwrite it.
    """
    source = filesystem.qualify_path(spark, input_path) + "/"
    for folder in export_folders(output_path):
        target = filesystem.qualify_path(spark, folder) + "/"
        if source.startswith(target) or target.startswith(source):
            raise ValueError(f"The output {folder} overlaps the input {input_path}.")
