"""DuckDB reference queries over the input tables for the jobs in ``preparation``.

Tests compare each job's output with its reference query. The queries favour clarity over
scalability.
"""

from reviewloom.functions.parsing import MISSING_KEY_TOKENS


def parse_number_sql(column: str, data_type: str = "DOUBLE") -> str:
    """Build a SQL expression that parses a raw price or score as a number."""
    digits = f"regexp_replace({column}, '[^0-9.]', '', 'g')"
    return f"nullif(try_cast({digits} AS {data_type}), 'Infinity'::{data_type})"


def parse_key_sql(column: str) -> str:
    """Build a SQL expression that converts missing-key placeholders to null."""
    return f"CASE WHEN {column} NOT IN {MISSING_KEY_TOKENS} THEN {column} END"


def trim_sql(text: str) -> str:
    """Build a SQL expression that strips leading and trailing whitespace."""
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


IS_VALID_SQL = "product_id IS NOT NULL AND user_id IS NOT NULL AND score BETWEEN 1 AND 5 AND price > 0"


def parsed_sql(table: str) -> str:
    """Build a query that parses the keys, title, price and score of a raw table."""
    return f"""
        SELECT * REPLACE (
            {parse_key_sql("product_id")} AS product_id, {parse_key_sql("user_id")} AS user_id,
            coalesce({trim_sql("title")}, '') AS title,
            {parse_number_sql("price")} AS price, {parse_number_sql("score")} AS score)
        FROM {table}"""


def prepared_sql(table: str, order_by: str) -> str:
    """Build a query that selects the first valid row per user-product pair in a raw table."""
    return f"""
        SELECT * FROM ({parsed_sql(table)}) WHERE {IS_VALID_SQL}
        QUALIFY row_number() OVER (PARTITION BY product_id, user_id ORDER BY {order_by}) = 1"""


def product_stats_sql(reviews_sql: str, order_by: str) -> str:
    """Build a query that aggregates the rows of ``reviews_sql`` into the product catalogue."""
    return f"""
        SELECT product_id, first(title ORDER BY {order_by}) AS title, avg(price) AS price,
               count(*) AS review_count, avg(score) AS avg_score
        FROM ({reviews_sql}) GROUP BY product_id"""


PREPARED_REVIEWS_SQL = f"""
    SELECT product_id, user_id, seq, title, price, score, helpfulness, review_time
    FROM ({prepared_sql("reviews", "seq")})"""

PRODUCT_STATS_SQL = product_stats_sql(PREPARED_REVIEWS_SQL, "seq")

# Shared CTEs for queries that use the prepared reviews and the product catalogue.
WITH_CATALOGUE_SQL = f"""
    WITH prepared AS ({PREPARED_REVIEWS_SQL}),
    products AS ({product_stats_sql("FROM prepared", "seq")})"""

REVIEW_VALIDATION_SQL = f"""
    WITH judged AS (
        SELECT *, CASE WHEN product_id IS NULL OR user_id IS NULL THEN 'missing_key'
                       WHEN score IS NULL THEN 'missing_score'
                       WHEN score < 1 OR score > 5 THEN 'bad_score'
                       WHEN price IS NULL THEN 'missing_price'
                       WHEN price = 0 THEN 'bad_price' END AS fault
        FROM ({parsed_sql("reviews")})),
    firsts AS (
        SELECT *, CASE WHEN fault IS NULL
                       THEN min(seq) OVER (PARTITION BY product_id, user_id, fault) END AS kept_seq
        FROM judged)
    SELECT seq, price, score, coalesce(fault, if(seq = kept_seq, 'kept', 'repeat')) AS status,
           kept_seq
    FROM firsts"""


def _id_mapping_sql(kind: str) -> str:
    return f"""
        SELECT {kind}_id, row_number() OVER (ORDER BY min(seq)) - 1 AS {kind}_idx,
               min(seq) AS first_seq
        FROM ({PREPARED_REVIEWS_SQL}) GROUP BY {kind}_id"""


USER_IDS_SQL = _id_mapping_sql("user")

PRODUCT_IDS_SQL = _id_mapping_sql("product")

INTERACTION_MATRIX_SQL = f"""
    SELECT user_idx, product_idx, score / 5 AS confidence
    FROM ({PREPARED_REVIEWS_SQL})
    JOIN ({USER_IDS_SQL}) USING (user_id) JOIN ({PRODUCT_IDS_SQL}) USING (product_id)"""

ATTRIBUTE_CONFLICTS_SQL = f"""{WITH_CATALOGUE_SQL},
    counted AS (SELECT *, count(*) OVER (PARTITION BY product_id, title) AS uses FROM prepared)
    SELECT product_id, first(title ORDER BY seq) AS title,
           first(title ORDER BY uses DESC, seq) FILTER (title <> '') AS usual_title,
           count(DISTINCT title) AS title_count, count(DISTINCT price) AS price_count,
           min(price) AS min_price, max(price) AS max_price
    FROM counted GROUP BY product_id HAVING title_count > 1 OR price_count > 1"""

NEW_REVIEWS_SQL = f"""
    SELECT * FROM ({prepared_sql("review_feed", "feed_seq")})
    ANTI JOIN ({PREPARED_REVIEWS_SQL}) USING (product_id, user_id)"""
