"""Read and write the CSV export: integer-encoded reviews and the user and product ID mappings."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.session import run_concurrently

# Maps each folder suffix to its columns, as (CSV header, DataFrame column name, data type).
_COLUMNS_BY_FOLDER = {
    "": [
        ("productId", "product_idx", "int"),
        ("userId", "user_idx", "int"),
        ("score", "score", "float"),
        ("title", "title", "string"),
        ("price", "price", "float"),
        ("timestamp", "review_time", "bigint"),
    ],
    "_user_mapping": [
        ("userId", "user_id", "string"),
        ("userNumericId", "user_idx", "int"),
    ],
    "_product_mapping": [
        ("productId", "product_id", "string"),
        ("productNumericId", "product_idx", "int"),
    ],
}

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Export(NamedTuple):
    """Reviews keyed by ``user_idx`` and ``product_idx``, with mappings to the original IDs."""

    reviews: DataFrame
    users: DataFrame
    products: DataFrame


def export_folders(path: str) -> list[str]:
    """Return the three folder paths of the export at ``path``."""
    return [path.rstrip("/") + suffix for suffix in _COLUMNS_BY_FOLDER]


def write_export(export: Export, path: str) -> None:
    """Write the three CSV folders, overwriting any existing export."""

    def write_csv(
        df: DataFrame, folder: str, columns: list[tuple[str, str, str]]
    ) -> None:
        output_df = df.select(
            [F.col(name).cast(dtype).alias(header) for header, name, dtype in columns]
        )
        output_df.write.csv(folder, mode="overwrite", **_CSV_OPTIONS)

    write_args = zip(
        export, export_folders(path), _COLUMNS_BY_FOLDER.values(), strict=True
    )
    run_concurrently(
        export.reviews.sparkSession, *(partial(write_csv, *args) for args in write_args)
    )


def read_export(spark: SparkSession, path: str) -> Export:
    """Read the export with explicit schemas. A header mismatch or malformed record is an error."""

    def read_csv(folder: str, columns: list[tuple[str, str, str]]) -> DataFrame:
        schema = ", ".join(f"{header} {dtype}" for header, _, dtype in columns)
        df = spark.read.csv(
            folder, schema, mode="FAILFAST", enforceSchema=False, **_CSV_OPTIONS
        )
        return df.toDF(*(name for _, name, _ in columns))

    return Export(*map(read_csv, export_folders(path), _COLUMNS_BY_FOLDER.values()))
