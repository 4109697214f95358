"""Integration tests for the corpus jobs and pipeline on the sample tables."""

import html
import re
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from reviewloom.llm import decontamination, jobs, simhash
from reviewloom.llm.jobs import read_corpus_table
from reviewloom.llm.jobs_sql import BENCHMARK_LEAKS_SQL
from reviewloom.sources.scratch import materialize
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.samples import make_documents_df, make_edge_case_documents, table


def test_benchmark_leaks_match_reference_sql(spark, medium_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(str(Path(medium_dir, f"{name}.parquet"))).create_view(
                name
            )
        expected = conn.sql(BENCHMARK_LEAKS_SQL).fetchall()
    assert expected
    assert_rows(jobs.benchmark_leaks(spark, medium_dir), expected)


def test_extracted_text_matches_article_element(spark, medium_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = read_corpus_table(spark, medium_dir, "pages").collect()
    articles_df = jobs.page_articles(spark, medium_dir).select("page_id", "text")
    assert_rows(
        articles_df, [(page.page_id, extract_article_text(page.html)) for page in pages]
    )


@pytest.mark.parametrize(
    ("job", "name", "key"),
    [
        (jobs.license_scan, "documents", "doc_id"),
        (jobs.near_duplicate_documents, "documents", "doc_id"),
        (jobs.archive_pages, "pages", "page_id"),
        (jobs.rendered_chats, "conversations", "conv_id"),
        (jobs.document_quality, "documents", "doc_id"),
        (jobs.source_mixture, "documents", "doc_id"),
        (jobs.token_counts, "documents", "doc_id"),
        (jobs.near_duplicate_embeddings, "embeddings", "vec_id"),
    ],
)
def test_jobs_return_one_row_per_input_key(spark, small_dir, job, name, key):
    keys_df = read_corpus_table(spark, small_dir, name).select(key).distinct()
    assert collect_sorted_rows(job(spark, small_dir), key) == collect_sorted_rows(
        keys_df
    )


def test_pipeline_stages_filter_and_resample_documents(spark, medium_dir):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, medium_dir), "stage")
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and filtered_df.exceptAll(docs_df).isEmpty()
        )
        assert 0.75 * docs_df.count() < filtered_df.count() < docs_df.count()
        docs_df = filtered_df
    benchmark_df = read_corpus_table(spark, medium_dir, "benchmark")
    assert decontamination.find_contamination(docs_df, benchmark_df).isEmpty()
    assert simhash.simhash_groups(docs_df).filter("doc_id != component_id").isEmpty()

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, medium_dir)
    words_before, words_after = (
        sum(len(t.split()) for (t,) in collect_sorted_rows(df, "text"))
        for df in (docs_df, mixed_df)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()], ids=["empty", "odd"])
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, rows):
    tables = {
        "documents": make_documents_df(spark, rows),
        "labels": table(spark, [], "doc_id bigint, quality int"),
        "benchmark": table(spark, [(None, None)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.columns == [*tables["documents"].columns, "epoch"]
    expected = [None, None, 903, 904, 905, 905] if rows else []
    assert collect_sorted_rows(mixed_df.filter("epoch = 0"), "doc_id") == [
        (doc_id,) for doc_id in expected
    ]
