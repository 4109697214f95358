"""Test data builders for the corpus operators. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CLASHING_COLUMNS = "key row bits size label score words site origin lot listed first n_rows part".split()

_SYLLABLES = "ba ko mi ru te so la ne vi du pé qü".split()
_COMMON_WORDS = "the of and to a in is it".split()


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions, padding short rows with nulls."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(arrow_table, struct).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("x") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_clashing_columns(table(spark, rows, DOCUMENT_SCHEMA))


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with common stop words."""
    words = [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]
    sentences = (words[start : start + 12] for start in range(0, n_words, 12))
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def make_edge_case_documents() -> list[tuple]:
    """Return null, empty, blank and very long texts, a duplicate row, and duplicate and null IDs."""
    rng = random.Random(0)
    duplicate_row = (904, generate_text(rng, 40), "en", "web")
    return [
        (900, None, None, None),
        (901, "", "en", "web"),
        (902, " \t\r\n", "en", None),
        (903, generate_text(rng, 120_000), "en", "web"),
        duplicate_row,
        duplicate_row,
        (905, generate_text(rng, 30), None, "web"),
        (905, generate_text(rng, 30), "en", "web"),
        (None, generate_text(rng, 30), "en", "web"),
        (None, "Ünï 😀 çödé İ K " + generate_text(rng, 30), "en", "web"),
    ]
