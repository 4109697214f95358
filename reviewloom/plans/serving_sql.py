"""Reference DuckDB SQL for the expected output of the model-free jobs in ``serving``."""

from reviewloom.plans.preparation_sql import WITH_CATALOGUE_SQL, parse_key_sql, trim_sql
from reviewloom.plans.reporting_sql import TOP_RATED_RANK_SQL
from reviewloom.plans.similarity_sql import with_title_index

_DETAIL_COLUMNS = "title, price, review_count, avg_score"

_TOP_RATED_CTE = (
    f"top_rated AS (SELECT {TOP_RATED_RANK_SQL} AS rank, product_id FROM products)"
)

USER_RANK_SQL = """row_number() OVER (
    PARTITION BY user_id ORDER BY recommendation_score DESC NULLS LAST, product_id)::INT"""


def _calls(kind: str) -> str:
    return f"""calls AS (
        SELECT DISTINCT request_id, {kind}_id AS asked, coalesce(n_results, 5) AS n
        FROM {kind}_requests)"""


def _responses_sql(
    key_col: str, score_col: str, source: str, lists_table: str, is_known_sql: str
) -> str:
    return f"""
        SELECT request_id, rank, asked AS {key_col}, product_id, {_DETAIL_COLUMNS}, {score_col}, source
        FROM (SELECT request_id, rank, asked, product_id, {score_col}, '{source}' AS source
              FROM calls JOIN {lists_table} ON asked = {key_col} AND rank <= n WHERE {is_known_sql}
              UNION ALL
              SELECT request_id, rank, asked, product_id, NULL, 'top_rated'
              FROM calls JOIN top_rated ON rank <= n WHERE NOT coalesce({is_known_sql}, false))
        JOIN products USING (product_id)"""


def correlations_sql(pairs_sql: str) -> str:
    """Build SQL for the score correlation of each known, unreviewed pair in ``pairs_sql``."""
    return f"""{WITH_CATALOGUE_SQL},
        sequences AS (
            SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS user_position,
                   row_number() OVER (PARTITION BY product_id ORDER BY seq) AS product_position,
                   count(*) OVER (PARTITION BY user_id) AS user_reviews,
                   count(*) OVER (PARTITION BY product_id) AS product_reviews
            FROM prepared),
        pairs AS (
            SELECT DISTINCT user_id, product_id, user_reviews, product_reviews FROM ({pairs_sql})
            JOIN (SELECT DISTINCT user_id, user_reviews FROM sequences) USING (user_id)
            JOIN (SELECT DISTINCT product_id, product_reviews FROM sequences) USING (product_id)
            ANTI JOIN prepared USING (user_id, product_id)),
        correlated AS (
            SELECT u.user_id, p.product_id, round(corr(u.score, p.score), 9) AS r
            FROM sequences u JOIN sequences p
              ON u.user_reviews = p.product_reviews AND u.user_position = p.product_position
            WHERE u.user_id IN (SELECT user_id FROM pairs)
            GROUP BY ALL HAVING min(u.score) < max(u.score) AND min(p.score) < max(p.score))
        SELECT pairs.*, if(user_reviews = product_reviews, r, 0) AS correlation
        FROM pairs LEFT JOIN correlated USING (user_id, product_id)"""


def correlation_lists_sql(users_table: str) -> str:
    """Build SQL ranking all unreviewed products by correlation for each user in ``users_table``."""
    pairs_sql = f"FROM (SELECT DISTINCT user_id FROM {users_table}), (SELECT product_id FROM products)"
    return f"""
        SELECT user_id, correlation AS recommendation_score, {USER_RANK_SQL} AS rank, product_id
        FROM ({correlations_sql(pairs_sql)})"""


CORRELATION_SCORES_SQL = correlations_sql("FROM scored_candidates")

_HAS_LIST_SQL = "asked IN (SELECT user_id FROM lists)"

RESPONSES_WITHOUT_MODEL_SQL = f"""{WITH_CATALOGUE_SQL}, {_TOP_RATED_CTE}, {_calls("user")},
    lists AS ({correlation_lists_sql("user_requests")})
    {_responses_sql("user_id", "recommendation_score", "correlation", "lists", _HAS_LIST_SQL)}"""

_IS_INDEXED_SQL = (
    "asked IN (SELECT product_id FROM products) AND EXISTS (FROM vocabulary)"
)


def title_responses_sql(title_index_ctes: str) -> str:
    """Build SQL for the responses to product requests, using the CTEs from ``with_title_index``."""
    return f"""{title_index_ctes}, {_TOP_RATED_CTE}, {_calls("product")}
        {_responses_sql("query_product_id", "similarity_score", "title", "nearest", _IS_INDEXED_SQL)}"""


SIMILAR_PRODUCT_RESPONSES_SQL = title_responses_sql(with_title_index())

USER_HISTORY_SQL = f"""{WITH_CATALOGUE_SQL}
    SELECT user_id, product_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS position,
           title, price, score
    FROM prepared SEMI JOIN user_requests USING (user_id)"""

PRODUCT_LOOKUP_SQL = f"""{WITH_CATALOGUE_SQL}
    SELECT DISTINCT request_id, product_id, title IS NOT NULL AS known, {_DETAIL_COLUMNS}
    FROM product_requests LEFT JOIN products USING (product_id)"""

REQUEST_ROUTES_SQL = WITH_CATALOGUE_SQL + " UNION ALL ".join(f"""
    SELECT DISTINCT '{kind}' AS kind, request_id, {kind}_id AS request_key,
           CASE WHEN {parse_key_sql(f"{kind}_id")} IS NULL THEN 'no_key'
                WHEN {kind}_id IN (SELECT {kind}_id FROM prepared) THEN 'known'
                WHEN {kind}_id IN (SELECT {kind}_id FROM reviews) THEN 'cleaned_away'
                ELSE 'never_seen' END AS route
    FROM {kind}_requests""" for kind in ("user", "product"))

SUGGESTED_KEYS_SQL = WITH_CATALOGUE_SQL + " UNION ALL ".join(f"""
    SELECT '{kind}' AS kind, request_id, {kind}_id AS request_key,
           first(known ORDER BY reviews DESC, known) AS suggested_key, max(reviews) AS review_count
    FROM {kind}_requests ANTI JOIN prepared USING ({kind}_id)
    JOIN (SELECT {kind}_id AS known, count(*) AS reviews FROM prepared GROUP BY ALL)
      ON lower({trim_sql(f"{kind}_id")}) = lower({trim_sql("known")})
    GROUP BY ALL""" for kind in ("user", "product"))

_WITH_CANDIDATES_SQL = f"""{WITH_CATALOGUE_SQL},
    usable AS (
        SELECT user_id, product_id, max(candidate_score) AS recommendation_score
        FROM scored_candidates SEMI JOIN products USING (product_id)
        ANTI JOIN prepared USING (user_id, product_id)
        WHERE user_id IS NOT NULL AND NOT isnan(candidate_score) GROUP BY ALL),
    candidates AS (SELECT *, {USER_RANK_SQL} AS rank FROM usable)"""

RANKED_CANDIDATES_SQL = f"""{_WITH_CANDIDATES_SQL}
    SELECT user_id, rank, product_id, {_DETAIL_COLUMNS}, recommendation_score
    FROM candidates JOIN products USING (product_id) WHERE rank <= 5"""

BACKFILLED_CANDIDATES_SQL = f"""{_WITH_CANDIDATES_SQL}, {_TOP_RATED_CTE}, {_calls("user")},
    own AS (
        SELECT request_id, user_id, product_id, recommendation_score, 'candidate' AS source
        FROM calls JOIN candidates ON asked = user_id AND rank <= n),
    shortfalls AS (
        SELECT *, n - (SELECT count(*) FROM own WHERE own.request_id = calls.request_id) AS missing
        FROM calls),
    added AS (
        SELECT request_id, asked, product_id, 0.5, 'backfill'
        FROM shortfalls JOIN top_rated ON rank <= missing
        ANTI JOIN own USING (request_id, product_id))
    SELECT request_id, row_number() OVER (
               PARTITION BY request_id ORDER BY recommendation_score DESC, product_id)::INT AS rank,
           user_id, product_id, recommendation_score, source
    FROM (FROM own UNION ALL FROM added) SEMI JOIN prepared USING (user_id)"""
