"""Test the quality classifier on held-out labels, and its priors on synthetic sites."""

import math
import random

import pytest
from pyspark.sql import functions as F

from reviewloom.llm import jobs, quality
from reviewloom.llm.kernels.signals import SIGNALS, text_signals
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
)

LABEL_SCHEMA = "doc_id bigint, quality int"

# Fixed weights give known predictions: log-odds of 6 without symbols, 0 if half the words have them.
SYMBOL_PENALTY_MODEL = quality.QualityModel(
    weights=(
        *(-12.0 * (name == "words_with_symbols") for name in SIGNALS),
        *[0.0] * len(SIGNALS),
    ),
    intercept=6.0,
    base_rate=0.5,
)
GOOD, UNSURE, JUNK = "plain words", "plain w#rds", "pl#in w#rds"


def test_held_out_accuracy(spark, medium_dir):
    docs, labels = (
        jobs.read_corpus_table(spark, medium_dir, t) for t in ("documents", "labels")
    )
    model = quality.fit_quality_model(docs, labels.filter("doc_id % 3 != 0"))
    scored = quality.score_quality(docs, model, **jobs.DOCUMENT_SITE).select(
        "doc_id", "kept"
    )
    held_out = scored.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.2


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, medium_dir):
    docs, labels = (
        jobs.read_corpus_table(spark, medium_dir, t) for t in ("documents", "labels")
    )
    model = quality.fit_quality_model(docs, labels, max_rows=49)
    assert model.base_rate * 50 % 1 == pytest.approx(0.5)
    assert (
        quality.fit_quality_model(docs.repartition(5), labels.repartition(3), 49)
        == model
    )


def test_computes_signals_for_short_text():
    (values,) = text_signals(["GO on 42 |\nGO on 42 |\nThe end."])
    signals = dict(zip(SIGNALS, values, strict=True))
    assert signals["capital_share"] == 5 / 30 and signals["words_in_capitals"] == 2 / 10
    assert (
        signals["words_with_symbols"] == 2 / 10
        and signals["words_without_letters"] == 4 / 10
    )
    assert signals["repeated_line_share"] == pytest.approx(10 / 28)
    assert (
        signals["unfinished_line_share"] == 20 / 28 and signals["repeated_words"] == 0.4
    )


@pytest.mark.usefixtures("any_limits")
def test_ambiguous_text_uses_site_prior_weighted_by_sample_size(spark):
    sites = {
        "https://good.example/news/": (200, 0),
        "https://good.example/forum/": (0, 40),
        "https://good.example/new/": (0, 0),
        "https://spam.example/a/": (0, 100),
        "https://spam.example/new/": (0, 0),
        "https://small.example/a/": (0, 1),
        "https://unseen.example/": (0, 0),
    }
    rows = [(n, UNSURE, url) for n, url in enumerate(sites)]
    for url, (n_good, n_junk) in sites.items():
        rows += [(None, GOOD, url)] * n_good + [(None, JUNK, url)] * n_junk
    docs = table(spark, rows, "doc_id bigint, text string, url string")
    scored = quality.score_quality(
        docs, SYMBOL_PENALTY_MODEL, **quality.url_site("url")
    ).collect()

    mean = sum(row.text_quality for row in scored) / len(scored)
    ambiguous = sorted(
        (row for row in scored if row.doc_id is not None), key=lambda row: row.doc_id
    )
    news, forum, new, spam, new_spam, small, unseen = (row.quality for row in ambiguous)
    assert unseen == pytest.approx(mean) and new == ambiguous[2].host_quality
    assert spam < new_spam < 0.05 < small < unseen < new < news and forum < 0.1
    for row in scored:
        odds = math.prod(
            rate / (1 - rate) for rate in (row.text_quality, row.path_quality)
        )
        assert row.quality == pytest.approx(odds / (1 + odds), abs=1e-5)


def test_site_priors_shrink_to_corpus_mean_when_differences_are_noise(spark):
    rows = [(n, JUNK if n % 5 == 0 else GOOD, "en", f"s{n % 7}") for n in range(140)]
    scored = quality.score_quality(
        make_documents_df(spark, rows), SYMBOL_PENALTY_MODEL, **jobs.DOCUMENT_SITE
    )
    assert all(
        abs(prior - 0.8) <= 0.01
        for (prior,) in collect_sorted_rows(scored, "path_quality")
    )


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(6)
    rows = [
        (n, generate_text(rng, 40).replace(" ", " ## " if n % 4 == 0 else " "))
        for n in range(80)
    ]
    labels = [(n, int(n % 4 != 0)) for n in range(60)]
    labels += [(1, 1), (2, None), (None, 0), (3, 7), (900, 1), (5_000, 0)]
    docs = make_documents_df(spark, rows + make_edge_case_documents())
    model = quality.fit_quality_model(docs, table(spark, labels, LABEL_SCHEMA))
    filtered = quality.drop_low_quality(docs, model, **jobs.DOCUMENT_SITE)
    assert filtered.columns == docs.columns
    expected = [None, None, *(n for n in range(80) if n % 4), 903, 904, 904, 905, 905]
    assert collect_sorted_rows(filtered, "doc_id") == [(n,) for n in expected]


def test_model_without_labels_keeps_all_documents_with_words(spark):
    docs = make_documents_df(spark, [(1, JUNK), (2, "")])
    empty_docs = make_documents_df(spark, [])
    model = quality.fit_quality_model(docs, table(spark, [], LABEL_SCHEMA))
    scored = quality.score_quality(docs, model, **jobs.DOCUMENT_SITE)
    assert collect_sorted_rows(scored, "doc_id", "kept") == [(1, True), (2, False)]
    assert quality.score_quality(empty_docs, model, **jobs.DOCUMENT_SITE).isEmpty()
