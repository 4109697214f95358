"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last return rows of ``documents`` unchanged. See the operators for how null,
empty and duplicate rows are handled; every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.llm import decontamination, mixing, quality, simhash
from reviewloom.llm.jobs import DOCUMENT_SITE, MIXTURE, read_corpus_table
from reviewloom.sources.scratch import LoopState


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by a classifier trained on ``labels``."""
    model = quality.fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model, **DOCUMENT_SITE)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from ``benchmark``."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; ``epoch`` numbers the copies."""
    return mixing.mix_sources(docs, MIXTURE)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_copy),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    state = LoopState("corpus")
    for _, stage in STAGES:
        docs = state.advance(stage(spark, docs, sf_dir))
    return docs
