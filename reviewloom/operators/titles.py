"""TF-IDF vectors of product titles."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.functions.parsing import pushdown_barrier
from reviewloom.functions.text import words
from reviewloom.functions.vectors import norm
from reviewloom.sources.scratch import materialize


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words, for use when no custom list is provided."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return spark.createDataFrame(pa.table({"word": stop_words}))


def tokenize_titles(titles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Tokenize each title into ``terms``, removing stop words but keeping order and duplicates."""
    tokens = titles.select("product_id", F.posexplode_outer(words(F.col("title"))))
    joined = tokens.join(stop_words, F.col("col") == F.col("word"), "left")
    term = F.when(
        F.col("col").isNotNull() & F.col("word").isNull(), F.struct("pos", "col")
    )
    ordered_terms = F.sort_array(F.collect_list(term))["col"]
    return joined.groupBy("product_id").agg(ordered_terms.alias("terms"))


def document_frequencies(titles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count the titles containing each term as ``product_count``, excluding stop words."""
    terms = titles.select(
        F.explode(F.array_distinct(words(F.col("title")))).alias("term")
    )
    counts = terms.groupBy("term").agg(F.count("*").alias("product_count"))
    return counts.join(
        stop_words.select(F.col("word").alias("term")), "term", "left_anti"
    )


def idf(num_products: int) -> Column:
    """Compute the smoothed inverse document frequency (at least 1) from ``product_count``."""
    return F.log((1 + num_products) / (1 + F.col("product_count"))) + 1


def fit_vocabulary(titles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each term in the materialized ``titles`` with its ``product_count`` and ``idf``."""
    return document_frequencies(titles, stop_words).withColumn(
        "idf", idf(titles.count())
    )


def extend_vocabulary(
    vocabulary: DataFrame, titles: DataFrame, stop_words: DataFrame, num_products: int
) -> DataFrame:
    """Merge new products' ``titles`` into the vocabulary and recompute the IDF.

    ``num_products`` is the total product count, including the new products.
    """
    counts = vocabulary.select("term", "product_count").union(
        document_frequencies(titles, stop_words)
    )
    merged_counts = counts.groupBy("term").agg(
        F.sum("product_count").alias("product_count")
    )
    return merged_counts.withColumn("idf", idf(num_products))


def title_vectors(titles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build L2-normalized TF-IDF vectors as ``terms`` (sorted), ``term_counts`` and ``weights``.

    Out-of-vocabulary tokens are ignored, and titles with no remaining tokens are dropped.
    """
    tokens = titles.select("product_id", F.explode(words(F.col("title"))).alias("term"))
    term_weights = (
        tokens.join(vocabulary.select("term", "idf"), "term")
        .repartition("product_id")
        .groupBy("product_id", "term")
        .agg(F.count("*").alias("uses"), (F.count("*") * F.max("idf")).alias("raw"))
    )
    entries = F.sort_array(F.collect_list(F.struct("term", "uses", "raw")))
    raw_vectors = term_weights.groupBy("product_id").agg(entries.alias("entries"))
    return raw_vectors.select(
        "*", pushdown_barrier(norm("entries.raw").alias("length"))
    ).select(
        "product_id",
        F.col("entries.term").alias("terms"),
        F.col("entries.uses").alias("term_counts"),
        F.transform("entries.raw", lambda weight: weight / F.col("length")).alias(
            "weights"
        ),
    )


def explode_vectors(vectors: DataFrame) -> DataFrame:
    """Explode vectors into one row per product and term, with ``term_count`` and ``weight``."""
    entries = F.inline(F.arrays_zip("terms", "term_counts", "weights"))
    return vectors.select("product_id", entries.alias("term", "term_count", "weight"))


@dataclass(frozen=True)
class TitleIndex:
    """A TF-IDF index of products (``product_id``, ``title``), with its vocabulary and vectors."""

    products: DataFrame
    vocabulary: DataFrame
    vectors: DataFrame

    @classmethod
    def fit(cls, products: DataFrame, stop_words: DataFrame) -> "TitleIndex":
        """Fit a vocabulary on the materialized ``products`` and vectorize their titles."""
        return cls.of(
            products, materialize(fit_vocabulary(products, stop_words), "vocabulary")
        )

    @classmethod
    def of(cls, products: DataFrame, vocabulary: DataFrame) -> "TitleIndex":
        """Index ``products`` with an existing vocabulary. Both inputs should be materialized."""
        vectors = materialize(title_vectors(products, vocabulary), "title-vectors")
        return cls(products, vocabulary, vectors)

    @property
    def items(self) -> DataFrame:
        """The title vectors in the schema expected by the search operators."""
        return self.vectors.select(
            F.col("product_id").alias("item"), "terms", "weights"
        )
