"""Tests for prefix filtering of candidate pairs, using synthetic title vectors for one brand."""

from reviewloom.operators import variants
from tests.comparing import assert_rows


def test_titles_that_share_only_their_brand_are_not_paired(spark):
    rows = [(f"v{kind:02}", ["brand", f"kind{kind}"], [0.8, 0.6]) for kind in range(20)]
    rows += [("variant", ["brand", "kind0"], [0.6, 0.8])]
    rows += [
        (f"w{i}", [f"code{i}", f"kind{i % 20}"], [0.8, 0.6]) for i in range(20 * 25)
    ]
    schema = "vector_id string, terms array<string>, weights array<double>"
    vectors_df = spark.createDataFrame(rows, schema)
    prefix_terms_df = variants._select_prefix_terms(vectors_df, 0.9)
    candidates_df = variants._generate_candidate_pairs(
        prefix_terms_df, prefix_terms_df, 0.9
    )
    assert candidates_df.count() <= 10
    assert_rows(
        variants._verify(candidates_df, vectors_df, 0.9), [("v00", "variant", 0.96)]
    )
