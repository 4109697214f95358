"""Approximate sparse vector search using sorted neighbourhoods (Hernández and Stolfo, 1995).

Each item is indexed under its rarest terms. Postings are sorted by term and the item's next two
terms, then split into blocks, and items are compared within each block. An uncompared pair can only
share terms whose postings are not all in one block, which gives an upper bound on its score.
Queries whose results could still improve fall back to exact search, except for a limited number
with the smallest possible improvement.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.functions.vectors import SCORE_DECIMALS
from reviewloom.kernels import scoring
from reviewloom.operators.numbering import add_row_numbers, top_per_group
from reviewloom.operators.search import sparse, tiles
from reviewloom.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class PruningSettings:
    """First-pass limits and the fraction of full result lists that must be exact.

    Each item is indexed under its ``listed_terms`` rarest terms and compared within blocks of
    ``run_length`` postings. A term's ``strongest_holders`` highest-weighted items are the best
    matches on that term alone, so they are added to each of its blocks. Lowering these limits
    shifts work to the exact search without weakening the ``exact_share`` guarantee.
    """

    listed_terms: int = 4
    run_length: int = 1_024
    strongest_holders: int = 16
    exact_share: float = 0.9


def find_neighbours(
    items: DataFrame, depth: int, settings: PruningSettings = PruningSettings()
) -> DataFrame:
    """Return each unit vector's approximate nearest neighbours, including itself, with exact scores."""
    limit_columns = {"depth": F.lit(depth), "floor": F.lit(10**-SCORE_DECIMALS / 2)}
    shared_terms = sparse.document_frequencies(items).filter("frequency > 1")
    postings = sparse.entries(items, "item").join(shared_terms, "term")
    rare_postings = _rarest_term_postings(postings, depth, settings)

    top_postings = top_per_group(
        rare_postings, ["term"], [F.desc("weight"), "item"], settings.strongest_holders
    )
    replicated = (
        rare_postings.select("term", "run")
        .distinct()
        .join(top_postings.drop("run"), "term")
    )
    members = rare_postings.select("item", "run").union(
        replicated.select("item", "run")
    )
    members = members.repartition("item").distinct().join(items, "item")
    scorer = partial(scoring.best_among_themselves, decimals=SCORE_DECIMALS)
    first_pass = tiles.merge_matches(
        tiles.search_tiles([members.withColumns(limit_columns)], ["run"], scorer)
    )
    full_list_count = F.count_if(F.col("rank") == depth)
    first_pass, metrics = materialize_with_metrics(
        first_pass, "first-matches", full=full_list_count
    )

    queries = items.withColumnRenamed("item", "query").withColumns(limit_columns)
    queries = tiles.update_score_thresholds(queries, first_pass)
    max_inexact = int((1 - settings.exact_share) * metrics["full"])
    to_refine = _select_queries_to_refine(
        queries, _unseen_score_bounds(postings, rare_postings), max_inexact
    )
    exact_queries = materialize(
        queries.join(to_refine, "query", "left_semi"), "open-queries"
    )
    return tiles.merge_matches(
        first_pass, *sparse.find_partial_matches(exact_queries.drop("last_item"), items)
    )


def _rarest_term_postings(
    postings: DataFrame, depth: int, settings: PruningSettings
) -> DataFrame:
    """Return the postings for each item's rarest terms, with their block ID in ``run``."""
    rare_first = Window.partitionBy("item").orderBy("frequency", "term")
    next_terms = {
        f"next_{offset}": F.lead("term", offset).over(rare_first) for offset in (1, 2)
    }
    # Terms that occur in too few items to fill a result list do not count towards the limit.
    term_count = F.count_if(F.col("frequency") >= depth).over(rare_first)
    postings = postings.withColumns(
        {**next_terms, "is_listed": term_count <= settings.listed_terms}
    )
    numbered = add_row_numbers(
        postings.filter("is_listed"), ["term", *next_terms, "item"], "place"
    )
    block_id = F.floor(F.col("place") / settings.run_length)
    return numbered.select("term", "frequency", "item", "weight", block_id.alias("run"))


def _unseen_score_bounds(postings: DataFrame, rare_postings: DataFrame) -> DataFrame:
    """Return an upper ``bound`` on unscored candidates for each ``query`` that may still have any."""
    covered_terms = (
        rare_postings.groupBy("term", "run", "frequency")
        .count()
        .filter("count = frequency")
    )
    uncovered = postings.join(covered_terms, "term", "left_anti").groupBy(
        F.col("item").alias("query")
    )
    return uncovered.agg(F.expr("sqrt(sum(weight * weight)) AS bound"))


def _select_queries_to_refine(
    queries: DataFrame, bounds: DataFrame, max_inexact: int
) -> DataFrame:
    """Select the queries whose results could still improve.

    Skips up to ``max_inexact`` queries with full result lists, smallest possible improvement first.
    """
    gaps = queries.join(bounds, "query").selectExpr(
        "query", "last_item IS NULL AS short", "bound - floor AS gap"
    )
    ranked = add_row_numbers(gaps.filter("gap > 0"), ["short", "gap", "query"], "place")
    return ranked.filter(F.col("short") | (F.col("place") >= max_inexact))
