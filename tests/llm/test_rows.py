"""Test group lookups and document removal, with and without broadcast joins."""

import pytest
from pyspark.sql import functions as F

from reviewloom.llm.rows import Groups, document_key, drop_documents, text_or_empty
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.samples import make_documents_df


@pytest.mark.parametrize("how", ["inner", "left"])
def test_attach_matches_plain_join_on_skewed_keys(spark, how):
    df = spark.range(300).selectExpr("id", "IF(id % 3 = 0, -1, id % 50) AS k")
    group_sizes = df.filter("k != 7").groupBy("k").agg(F.count("*").alias("n_rows"))
    joined = Groups.store(group_sizes, "k", limit=5).attach(df, how)
    assert_rows(joined, collect_sorted_rows(df.join(group_sizes, "k", how)))


@pytest.mark.usefixtures("any_limits")
def test_drop_documents_distinguishes_duplicate_and_null_ids_by_text(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "b"), (None, "a"), (None, "b"), (2, None), (3, None)]
    )
    keys_to_drop = docs.filter("text = 'a' OR doc_id = 2").select(document_key())
    filtered = drop_documents(docs, keys_to_drop)
    assert filtered.columns == docs.columns
    assert collect_sorted_rows(filtered, "doc_id", "text") == [
        (None, "b"),
        (1, "b"),
        (3, None),
    ]


def test_invalid_utf8_bytes_are_replaced(spark):
    # The second byte is intentionally invalid UTF-8.
    texts = spark.range(2).selectExpr(
        "IF(id = 0, NULL, CAST(X'61FF62' AS STRING)) AS text"
    )
    assert collect_sorted_rows(texts.select(F.hex(text_or_empty()))) == [
        ("",),
        ("61EFBFBD62",),
    ]
