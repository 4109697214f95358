"""Tests for user profiles with too many terms to fit in one row."""

from pyspark.sql import functions as F

from reviewloom.operators import title_search
from reviewloom.operators.search import sparse, tiles
from reviewloom.plans import similarity
from reviewloom.plans.similarity_sql import TITLE_RECOMMENDATIONS_SQL
from tests import samples
from tests.comparing import assert_job_matches_sql


def test_shard_returns_one_top_k_list_per_wide_profile(spark, tmp_path, monkeypatch):
    # The synthetic titles all share a term so that every profile matches every product.
    rows = [
        (f"p{i}", f"Mug m{i % 7} s{i % 11}", 1, f"u{i % 4}", 1 + i % 5)
        for i in range(60)
    ]
    tables = {
        "reviews": samples.make_raw_reviews(rows),
        "user_requests": [
            (user, samples.START_TIME, f"u{user}", 5) for user in range(3)
        ],
        "stop_words": [("the",)],
    }
    data_dir = samples.write_tables(tmp_path, tables)
    result_dfs = []
    original_search_tiles = tiles.search_tiles

    def spy_search_tiles(*args):
        result_dfs.append(original_search_tiles(*args))
        return result_dfs[-1]

    monkeypatch.setattr(title_search, "MAX_PROFILE_TERMS", 0)
    monkeypatch.setattr(sparse, "TERMS_PER_WIDE_TILE", 100)
    monkeypatch.setattr(tiles, "search_tiles", spy_search_tiles)
    job = similarity.title_recommend_for_users
    assert_job_matches_sql(spark, job, TITLE_RECOMMENDATIONS_SQL, data_dir)
    assert [df.agg(F.max("rank")).first()[0] for df in result_dfs] == [5]
