"""Reference DuckDB SQL for the exact jobs in ``similarity``, using brute-force pair comparison."""

from reviewloom.plans.preparation_sql import (
    NEW_REVIEWS_SQL,
    PREPARED_REVIEWS_SQL,
    PRODUCT_STATS_SQL,
    product_stats_sql,
)

_TOKENIZE_SQL = r"regexp_extract_all(lower(title), '[\pL\pN_]{2,}')"


def _vectors_sql(titles_table: str) -> str:
    return f"""
        SELECT product_id, term, count(*) AS term_count,
               count(*) * idf / sqrt(sum(pow(count(*) * idf, 2)) OVER (PARTITION BY product_id))
                   AS weight
        FROM (SELECT product_id, unnest({_TOKENIZE_SQL}) AS term FROM {titles_table})
        JOIN vocabulary USING (term) GROUP BY product_id, term, idf"""


def with_title_index(products_sql: str = PRODUCT_STATS_SQL) -> str:
    """Build a ``WITH`` clause defining a catalogue's title vectors and nearest neighbours."""
    return f"""
        WITH products AS ({products_sql}),
        tokens AS (
            SELECT product_id, list_filter({_TOKENIZE_SQL}, lambda word: word NOT IN stops) AS terms
            FROM products, (SELECT coalesce(list(word), []) AS stops FROM stop_words)),
        vocabulary AS (
            SELECT term, count(DISTINCT product_id) AS product_count,
                   ln((SELECT 1 + count(*) FROM products) / (1 + count(DISTINCT product_id))) + 1
                       AS idf
            FROM (SELECT product_id, unnest(terms) AS term FROM tokens) GROUP BY term),
        vectors AS ({_vectors_sql("products")}),
        cosines AS (
            SELECT a.product_id AS query_product_id, b.product_id,
                   round(sum(a.weight * b.weight), 9) AS cosine
            FROM vectors a JOIN vectors b USING (term) GROUP BY ALL),
        nearest AS (
            SELECT query_product_id, row_number() OVER (
                       PARTITION BY query_product_id
                       ORDER BY coalesce(cosine, 0) DESC, product_id)::INT AS rank,
                   product_id, coalesce(cosine, 0) AS similarity_score
            FROM (SELECT a.product_id AS query_product_id, b.product_id
                  FROM products a JOIN products b ON a.product_id <> b.product_id)
            LEFT JOIN cosines USING (query_product_id, product_id))"""


def connected_components_sql(nodes_sql: str, edges_sql: str) -> str:
    """Build SQL propagating the minimum ``label`` to each ``node`` along edges from ``a`` to ``b``."""
    return f"""
        WITH RECURSIVE spread(node, label) USING KEY (node) AS (
            {nodes_sql}
            UNION ALL
            SELECT b, min(spread.label)
            FROM spread JOIN ({edges_sql}) ON a = spread.node
            JOIN recurring.spread known ON known.node = b
            WHERE spread.label < known.label GROUP BY b)
        FROM spread"""


TITLE_TOKENS_SQL = f"{with_title_index()} FROM tokens"

TITLE_VOCABULARY_SQL = f"{with_title_index()} FROM vocabulary"

TITLE_VECTORS_SQL = f"{with_title_index()} FROM vectors"

_WITH_NEW_VECTORS_SQL = f"""{with_title_index()},
    arrivals AS (
        FROM ({product_stats_sql(NEW_REVIEWS_SQL, "feed_seq")})
        ANTI JOIN products USING (product_id)),
    new_vectors AS ({_vectors_sql("arrivals")})"""

NEW_TITLE_VECTORS_SQL = (
    f"{_WITH_NEW_VECTORS_SQL} SELECT product_id, term, weight FROM new_vectors"
)

SIMILAR_TO_NEW_PRODUCTS_SQL = f"""{_WITH_NEW_VECTORS_SQL},
    scored AS (
        SELECT a.product_id AS query_product_id, b.product_id,
               round(sum(a.weight * b.weight), 9) AS similarity_score
        FROM new_vectors a JOIN vectors b USING (term) GROUP BY ALL HAVING similarity_score > 0)
    SELECT query_product_id, row_number() OVER (
               PARTITION BY query_product_id
               ORDER BY similarity_score DESC, product_id)::INT AS rank,
           product_id, similarity_score
    FROM scored QUALIFY rank <= 5"""

SIMILAR_CATALOGUE_SQL = f"{with_title_index()} FROM nearest WHERE rank <= 5"

CLOSE_TITLE_PAIRS_SQL = f"""{with_title_index()}
    SELECT a.product_id AS product_a, b.product_id AS product_b, cosine AS similarity_score,
           a.title = b.title AS same_title
    FROM cosines JOIN products a ON a.product_id = query_product_id
    JOIN products b ON b.product_id = cosines.product_id
    WHERE cosine >= 0.9 AND a.product_id < b.product_id"""

_GROUP_LABELS = connected_components_sql(
    "SELECT product_id, product_id FROM products",
    "SELECT product_a AS a, product_b AS b FROM pairs UNION SELECT product_b, product_a FROM pairs",
)

VARIANT_GROUPS_SQL = f"""
    WITH pairs AS ({CLOSE_TITLE_PAIRS_SQL}), products AS ({PRODUCT_STATS_SQL})
    SELECT product_id, label AS group_id, count(*) OVER family AS group_size,
           (sum(review_count) OVER family)::BIGINT AS group_reviews,
           sum(avg_score * review_count) OVER family / group_reviews AS group_avg_score
    FROM products JOIN ({_GROUP_LABELS}) ON node = product_id
    WINDOW family AS (PARTITION BY label)"""

SIMILAR_WITHOUT_VARIANTS_SQL = f"""{with_title_index()},
    grouped AS ({VARIANT_GROUPS_SQL}),
    shown AS (
        SELECT group_id, first(product_id ORDER BY review_count DESC, product_id) AS product_id
        FROM grouped JOIN products USING (product_id) GROUP BY group_id)
    SELECT query_product_id, row_number() OVER (
               PARTITION BY query_product_id ORDER BY cosine DESC, shown.product_id)::INT AS rank,
           shown.product_id, cosine AS similarity_score
    FROM cosines JOIN shown USING (product_id) JOIN grouped own ON own.product_id = query_product_id
    WHERE own.group_id <> shown.group_id AND cosine > 0 QUALIFY rank <= 5"""


def profile_lists_sql(users_table: str) -> str:
    """Build SQL for the top five products by title profile for each user in ``users_table``."""
    return f"""{with_title_index()},
        theirs AS (FROM ({PREPARED_REVIEWS_SQL}) SEMI JOIN {users_table} USING (user_id)),
        likings AS (
            SELECT user_id, term, sum(score / 5 * weight) AS liking
            FROM theirs JOIN vectors USING (product_id) GROUP BY ALL),
        profiles AS (
            SELECT *, liking / sqrt(sum(liking * liking) OVER (PARTITION BY user_id)) AS share
            FROM likings),
        scored AS (
            SELECT user_id, product_id, round(sum(share * weight), 9) AS recommendation_score
            FROM profiles JOIN vectors USING (term) GROUP BY ALL HAVING recommendation_score > 0)
        SELECT user_id, row_number() OVER (
                   PARTITION BY user_id
                   ORDER BY recommendation_score DESC, product_id)::INT AS rank,
               product_id, recommendation_score
        FROM scored ANTI JOIN theirs USING (user_id, product_id) QUALIFY rank <= 5"""


TITLE_RECOMMENDATIONS_SQL = profile_lists_sql("user_requests")
