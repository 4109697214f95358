"""Reference DuckDB SQL for the model-free jobs in ``updates``, using a full recompute."""

from reviewloom.plans.preparation_sql import (
    NEW_REVIEWS_SQL,
    PREPARED_REVIEWS_SQL,
    product_stats_sql,
)
from reviewloom.plans.similarity_sql import TITLE_VOCABULARY_SQL, with_title_index

_REVIEW_COLUMNS = "product_id, user_id, title, price, score, review_time"

MERGED_REVIEWS_SQL = f"""
    SELECT {_REVIEW_COLUMNS}, 'stored' AS origin, seq AS origin_seq FROM ({PREPARED_REVIEWS_SQL})
    UNION ALL SELECT {_REVIEW_COLUMNS}, 'feed', feed_seq FROM ({NEW_REVIEWS_SQL})"""

MERGED_PRODUCTS_SQL = product_stats_sql(
    MERGED_REVIEWS_SQL, "origin = 'feed', origin_seq"
)

UPSERTED_PRODUCT_STATS_SQL = f"""
    SELECT *, CASE new_reviews WHEN review_count THEN 'inserted' WHEN 0 THEN 'unchanged'
                               ELSE 'updated' END AS outcome
    FROM ({MERGED_PRODUCTS_SQL})
    JOIN (SELECT product_id, count(*) FILTER (origin = 'feed') AS new_reviews
          FROM ({MERGED_REVIEWS_SQL}) GROUP BY product_id) USING (product_id)"""

EXTENDED_IDS_SQL = " UNION ALL ".join(f"""
    SELECT '{kind}' AS kind, {kind}_id AS entity_id,
           row_number() OVER (ORDER BY min((origin = 'feed', origin_seq))) - 1 AS idx,
           bool_and(origin = 'feed') AS is_new
    FROM ({MERGED_REVIEWS_SQL}) GROUP BY {kind}_id""" for kind in ("user", "product"))

REFRESHED_VOCABULARY_SQL = f"""
    SELECT term, coalesce(earlier.product_count, 0) AS previous_count,
           later.product_count, later.idf
    FROM ({with_title_index(MERGED_PRODUCTS_SQL)} FROM vocabulary) later
    LEFT JOIN ({TITLE_VOCABULARY_SQL}) earlier USING (term)"""

_NEIGHBOUR_LISTS_SQL = """
    SELECT products.product_id,
           coalesce(list(nearest.product_id ORDER BY rank) FILTER (rank <= 5), []) AS listed
    FROM products LEFT JOIN nearest ON query_product_id = products.product_id AND rank <= 5
    GROUP BY products.product_id"""

CHANGED_LISTS_SQL = f"""
    SELECT product_id, earlier.listed AS old_list, later.listed AS new_list
    FROM ({with_title_index(MERGED_PRODUCTS_SQL)} {_NEIGHBOUR_LISTS_SQL}) later
    LEFT JOIN ({with_title_index()} {_NEIGHBOUR_LISTS_SQL}) earlier USING (product_id)
    WHERE old_list IS DISTINCT FROM new_list"""
