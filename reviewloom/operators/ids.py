"""Dense integer ids for users and products."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.operators.cleaning import confidence
from reviewloom.operators.joins import join_lookup_tables, semi_join
from reviewloom.operators.numbering import add_row_numbers
from reviewloom.session import run_concurrently

KINDS = ("user", "product")
OTHER_KIND = {"user": "product", "product": "user"}
ENTITY_COLUMNS = ["kind", "entity_id"]


def explode_by_entity(reviews: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each review into a user row and a product row, with ``kind`` and ``entity_id``."""
    renamed = reviews.withColumnsRenamed({f"{kind}_id": kind for kind in KINDS})
    return renamed.unpivot(list(columns), list(KINDS), *ENTITY_COLUMNS)


def filter_by_kind(entities: DataFrame, kind: str) -> DataFrame:
    """Return the rows of one ``kind``, with ``entity_id`` renamed to ``<kind>_id``."""
    filtered = entities.filter(F.col("kind") == kind).drop("kind")
    return filtered.withColumnRenamed("entity_id", f"{kind}_id")


def id_mapping(reviews: DataFrame, kind: str, start: int = 0) -> DataFrame:
    """Index users or products by first appearance: ``<kind>_id, <kind>_idx, first_seq``."""
    first_seen = reviews.groupBy(f"{kind}_id").agg(F.min("seq").alias("first_seq"))
    indexed = add_row_numbers(first_seen, ["first_seq"], f"{kind}_idx", start)
    return indexed.select(f"{kind}_id", f"{kind}_idx", "first_seq")


def build_id_mappings(reviews: DataFrame) -> list[DataFrame]:
    """Build the user and product id mappings concurrently and return them in that order."""
    tasks = [partial(id_mapping, reviews, kind) for kind in KINDS]
    return run_concurrently(reviews.sparkSession, *tasks)


def assign_new_ids(mapping: DataFrame, new_reviews: DataFrame, kind: str) -> DataFrame:
    """Return mapping rows for the unmapped keys in ``new_reviews``, continuing the id sequence."""
    key = f"{kind}_id"
    first_seen = new_reviews.groupBy(key).agg(F.min("seq").alias("seq"))
    unmapped = first_seen.join(semi_join(mapping, new_reviews, [key]), key, "left_anti")
    return id_mapping(unmapped, kind, start=mapping.count())


def encode_ids(
    reviews: DataFrame, user_mapping: DataFrame, product_mapping: DataFrame
) -> DataFrame:
    """Add ``user_idx`` and ``product_idx`` to the materialized reviews."""
    mappings = {
        "user_id": user_mapping.select("user_id", "user_idx"),
        "product_id": product_mapping.select("product_id", "product_idx"),
    }
    return join_lookup_tables(reviews, mappings)


def decode_ids(encoded: DataFrame, mapping: DataFrame, kind: str) -> DataFrame:
    """Replace ``<kind>_idx`` with the original ``<kind>_id``."""
    lookup = mapping.select(f"{kind}_id", f"{kind}_idx")
    return lookup.join(encoded, f"{kind}_idx").drop(f"{kind}_idx")


def check_decodable(encoded: DataFrame, mapping: DataFrame, kind: str) -> None:
    """Raise ``ValueError`` unless every integer id maps to exactly one key."""
    index_column = f"{kind}_idx"
    all_ids = mapping.unionByName(
        encoded.select(index_column), allowMissingColumns=True
    )
    invalid_ids = (
        all_ids.groupBy(index_column)
        .agg(F.count(f"{kind}_id").alias("keys"))
        .filter("keys != 1")
    )
    if (invalid_row := invalid_ids.first()) is not None:
        raise ValueError(
            f"The {kind} id {invalid_row[0]} decodes to {invalid_row[1]} keys instead of one."
        )


def build_interaction_matrix(reviews: DataFrame) -> DataFrame:
    """Build the sparse user-product matrix, with scores scaled to a confidence from 0.2 to 1."""
    encoded = encode_ids(reviews, *build_id_mappings(reviews))
    return encoded.select("user_idx", "product_idx", confidence())
