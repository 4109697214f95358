"""DuckDB reference SQL for the output of the ``monitoring`` streams over the full input."""

from reviewloom.plans.preparation_sql import (
    IS_VALID_SQL,
    WITH_CATALOGUE_SQL,
    parsed_sql,
)
from reviewloom.plans.reporting_sql import (
    DATASET_SUMMARY_SQL,
    MOST_ACTIVE_USERS_SQL,
    RATING_DISTRIBUTION_SQL,
)

LIVE_STATISTICS_SQL = f"""
    SELECT 'summary' AS section, unnest([1, 2, 3]) AS position,
           unnest(['reviews', 'users', 'products']) AS item, NULL::DOUBLE AS score,
           unnest([review_count, user_count, product_count]) AS total
    FROM ({DATASET_SUMMARY_SQL})
    UNION ALL
    SELECT 'ratings', row_number() OVER (ORDER BY score)::INT, NULL, score, review_count
    FROM ({RATING_DISTRIBUTION_SQL})
    UNION ALL
    SELECT 'active_users', rank, user_id, NULL, review_count FROM ({MOST_ACTIVE_USERS_SQL})"""

DAILY_RATINGS_SQL = f"""
    WITH messages AS (
        SELECT DISTINCT feed_seq, score, received_at,
               CASE WHEN review_time >= 1 AND review_time <= epoch(received_at)
                    THEN make_timestamp(review_time * 1000000) ELSE received_at END AS written_at
        FROM ({parsed_sql("review_feed")}) WHERE {IS_VALID_SQL})
    SELECT written_at::DATE AS review_day, count(*) AS message_count, avg(score) AS avg_score,
           count(*) FILTER (received_at > written_at + INTERVAL 1 DAY) AS late_count
    FROM messages GROUP BY ALL"""

FALLBACK_RATES_SQL = WITH_CATALOGUE_SQL + " UNION ALL ".join(f"""
    SELECT '{kind}' AS kind, requested_at::DATE AS request_day,
           hour(requested_at)::INT AS request_hour, count(*) AS request_count,
           count(*) FILTER (known IS NOT TRUE) AS fallback_count,
           count(*) FILTER (known IS NOT TRUE) / count(*) AS fallback_rate
    FROM (SELECT DISTINCT *, {kind}_id IN (SELECT {kind}_id FROM prepared) AS known
          FROM {kind}_requests)
    GROUP BY ALL""" for kind in ("user", "product"))
