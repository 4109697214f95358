"""Shared fixtures: a local SparkSession and input data directories for the jobs."""

import os

import pytest

from reviewloom import Store, session_builder
from reviewloom.operators import (
    correlation,
    graph,
    joins,
    numbering,
    title_search,
    variants,
)
from reviewloom.operators.factors import blocks
from reviewloom.operators.search import cosine, inner_product, sparse, tiles
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.showConsoleProgress", "false")
        # Jobs must not depend on the session time zone or plan an implicit cross join.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.crossJoin.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Input directory with requests and a feed, but empty review history tables."""
    tables = {**samples.generate_edge_case_tables(), "reviews": [], "review_lines": []}
    return samples.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def shipped_queries(monkeypatch) -> list[int]:
    """Record the number of query vectors that each search step sends to its tiles."""
    query_counts, original_stack = [], tiles._stack

    def stack_spy(dfs):
        query_counts.extend(
            df.count() for df in dfs if {"query", "weights"} <= set(df.columns)
        )
        return original_stack(dfs)

    monkeypatch.setattr(tiles, "_stack", stack_spy)
    return query_counts


@pytest.fixture
def tight_limits(monkeypatch):
    """Lower every size limit so that a few hundred rows exercise the large-data code paths."""
    limits = {
        blocks: {"MAX_REVIEWS_PER_BLOCK": 150, "MAX_REVIEWS_PER_KEY": 20},
        correlation: {"MAX_GATHERED_LENGTH": 5},
        cosine: {"MAX_UNSHARDED_WEIGHTS": 0, "ITEMS_PER_PIVOT": 6},
        graph: {"MAX_RESIDUAL_EDGES": 2},
        inner_product: {
            "MAX_UNSHARDED_ITEMS": 0,
            "SHORTLIST_SIZE": 8,
            "LOWEST_KEYS": 4,
        },
        joins: {"ROWS_PER_PIECE": 7, "ROWS_PER_LOOKUP": 9},
        numbering: {"MAX_MERGED_ROWS": 6, "ROWS_PER_RUN": 3},
        sparse: {
            "MAX_UNSHARDED_TERMS": 0,
            "ITEMS_PER_PIECE": 3,
            "TERMS_PER_SHARD": 300,
            "TERMS_PER_WIDE_TILE": 500,
        },
        tiles: {"ITEMS_PER_SHARD": 8, "MAX_QUERIES_PER_TILE": 30},
        title_search: {"MAX_PROFILE_TERMS": 20},
        variants: {"CROWD_SIZE": 2},
    }
    for module, overrides in limits.items():
        for name, value in overrides.items():
            monkeypatch.setattr(module, name, value)


@pytest.fixture(params=["usual limits", "tight limits"])
def any_limits(request):
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")
