"""Brute-force DuckDB reference queries for the jobs in ``collaborative``."""

from reviewloom.plans.preparation_sql import NEW_REVIEWS_SQL, WITH_CATALOGUE_SQL
from reviewloom.plans.reporting_sql import TOP_PRODUCTS_SQL
from reviewloom.plans.serving_sql import USER_RANK_SQL, correlation_lists_sql
from reviewloom.plans.similarity_sql import connected_components_sql, profile_lists_sql

SIMILAR_USERS_SQL = f"""{WITH_CATALOGUE_SQL},
    scored AS (
        SELECT a.user_id, b.user_id AS neighbour_id, count(*) AS shared_products,
               round(corr(a.score, b.score), 9) AS correlation
        FROM prepared a JOIN prepared b ON a.product_id = b.product_id AND a.user_id <> b.user_id
        WHERE a.user_id IN (SELECT user_id FROM user_requests) GROUP BY ALL
        HAVING shared_products >= 3 AND correlation > 0
           AND min(a.score) < max(a.score) AND min(b.score) < max(b.score))
    SELECT user_id, row_number() OVER (
               PARTITION BY user_id
               ORDER BY correlation DESC, shared_products DESC, neighbour_id)::INT AS rank,
           neighbour_id, shared_products, correlation
    FROM scored QUALIFY rank <= 10"""

NEIGHBOUR_RECOMMENDATIONS_SQL = f"""{WITH_CATALOGUE_SQL},
    scored AS (
        SELECT alike.user_id, product_id, count(*) AS neighbours,
               round(sum(correlation * score / 5)::DECIMAL(18, 12), 6)::DOUBLE
                   AS recommendation_score
        FROM ({SIMILAR_USERS_SQL}) alike JOIN prepared ON prepared.user_id = neighbour_id
        GROUP BY ALL)
    SELECT user_id, {USER_RANK_SQL} AS rank, product_id, neighbours, recommendation_score
    FROM scored ANTI JOIN prepared USING (user_id, product_id) QUALIFY rank <= 5"""

CO_REVIEWED_SQL = f"""{WITH_CATALOGUE_SQL},
    sized AS (
        SELECT product_id, user_id, score,
               sqrt(sum(score * score) OVER (PARTITION BY product_id)) AS length
        FROM prepared),
    scored AS (
        SELECT a.product_id, b.product_id AS related_product_id, count(*) AS shared_users,
               round(sum(a.score * b.score) / max(a.length * b.length), 9) AS cosine
        FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.product_id <> b.product_id
        GROUP BY ALL HAVING shared_users >= 2)
    SELECT product_id, row_number() OVER (
               PARTITION BY product_id ORDER BY cosine DESC, related_product_id)::INT AS rank,
           related_product_id, shared_users, cosine
    FROM scored QUALIFY rank <= 5"""

_COMPONENT_LABELS = connected_components_sql(
    "SELECT node, min(product_id) FROM ends GROUP BY node",
    "SELECT node AS a, other AS b FROM ends",
)

GRAPH_COMPONENTS_SQL = f"""{WITH_CATALOGUE_SQL},
    ends AS (
        SELECT product_id, 'u' || user_id AS node, 'p' || product_id AS other FROM prepared
        UNION ALL SELECT product_id, 'p' || product_id, 'u' || user_id FROM prepared)
    SELECT if(node[1] = 'u', 'user', 'product') AS kind, node[2:] AS entity_id, label AS component,
           count(*) FILTER (node[1] = 'u') OVER (PARTITION BY label) AS user_count,
           count(*) FILTER (node[1] = 'p') OVER (PARTITION BY label) AS product_count
    FROM ({_COMPONENT_LABELS})"""

DENSE_CORE_SQL = f"""{WITH_CATALOGUE_SQL}
    SELECT product_id, user_id, score, user_reviews, product_reviews FROM (
        WITH RECURSIVE passes AS (
            SELECT product_id, user_id, score, 5::BIGINT AS user_reviews,
                   5::BIGINT AS product_reviews, false AS settled
            FROM prepared
            UNION ALL
            SELECT *, min(least(user_reviews, product_reviews)) OVER () >= 5 FROM (
                SELECT product_id, user_id, score,
                       count(*) OVER (PARTITION BY user_id) AS user_reviews,
                       count(*) OVER (PARTITION BY product_id) AS product_reviews
                FROM passes
                WHERE NOT settled AND least(passes.user_reviews, passes.product_reviews) >= 5))
        FROM passes WHERE settled)"""

FALLBACK_QUALITY_SQL = f"""{WITH_CATALOGUE_SQL},
    targets AS (
        SELECT user_id, product_id FROM ({NEW_REVIEWS_SQL})
        SEMI JOIN prepared USING (user_id) SEMI JOIN products USING (product_id)),
    testers AS (SELECT user_id, count(*) AS target_count FROM targets GROUP BY user_id),
    lists AS (
        SELECT 'top_rated' AS method, user_id, rank, product_id FROM testers, ({TOP_PRODUCTS_SQL})
        UNION ALL
        SELECT 'correlation', user_id, rank, product_id FROM ({correlation_lists_sql("testers")})
        UNION ALL
        SELECT 'title', user_id, rank, product_id FROM ({profile_lists_sql("testers")})),
    found AS (
        SELECT method, rank, target_count, list_sum(list_transform(
                   range(least(target_count, 5)), lambda place: 1 / log2(place + 2))) AS best_gain
        FROM lists JOIN targets USING (user_id, product_id) JOIN testers USING (user_id)
        WHERE rank <= 5)
    SELECT method, test_users, count(rank) AS hits,
           count(rank) / 5 / nullif(test_users, 0) AS precision_at_5,
           coalesce(sum(1 / target_count), 0) / nullif(test_users, 0) AS recall_at_5,
           coalesce(sum(1 / log2(rank + 1) / best_gain), 0) / nullif(test_users, 0) AS ndcg_at_5
    FROM (SELECT unnest(['top_rated', 'correlation', 'title']) AS method,
                 (SELECT count(*) FROM testers) AS test_users)
    LEFT JOIN found USING (method) GROUP BY method, test_users"""
