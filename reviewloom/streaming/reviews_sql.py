"""DuckDB reference SQL for the output of the ``reviews`` streams over the full input."""

from reviewloom.plans.preparation_sql import prepared_sql
from reviewloom.plans.reporting_sql import TOP_RATED_RANK_SQL
from reviewloom.plans.updates_sql import MERGED_PRODUCTS_SQL

FIRST_FEED_REVIEWS_SQL = f"""
    SELECT product_id, user_id, feed_seq, title, price, score, review_time
    FROM ({prepared_sql("review_feed", "feed_seq")})"""

LIVE_PRODUCTS_SQL = f"""
    SELECT * EXCLUDE (rank), CASE WHEN rank <= 10 THEN rank END AS top_rank
    FROM (SELECT *, {TOP_RATED_RANK_SQL} AS rank FROM ({MERGED_PRODUCTS_SQL}))"""
