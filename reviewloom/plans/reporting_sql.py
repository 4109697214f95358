"""Reference DuckDB SQL for the expected output of the exact jobs in ``reporting``."""

from reviewloom.plans.preparation_sql import (
    IS_VALID_SQL,
    NEW_REVIEWS_SQL,
    WITH_CATALOGUE_SQL,
    parsed_sql,
)

TOP_RATED_RANK_SQL = "row_number() OVER (ORDER BY round(avg_score, 9) DESC, review_count DESC, product_id)::INT"

DATASET_SUMMARY_SQL = f"""{WITH_CATALOGUE_SQL}
    SELECT count(*) AS review_count, count(DISTINCT user_id) AS user_count,
           count(DISTINCT product_id) AS product_count
    FROM prepared"""

RATING_DISTRIBUTION_SQL = f"""{WITH_CATALOGUE_SQL}
    SELECT score, count(*) AS review_count FROM prepared GROUP BY score"""

_WITH_BINS_SQL = f"""{WITH_CATALOGUE_SQL},
    bounds AS (
        SELECT if(min(price) = max(price), 0.5, 0) AS margin,
               min(price) - margin AS lo, max(price) + margin AS hi
        FROM prepared HAVING count(*) > 0)"""

PRICE_HISTOGRAM_SQL = f"""{_WITH_BINS_SQL}
    SELECT bin::INT AS bin, lo + bin * (hi - lo) / 30 AS lower_edge,
           lo + (bin + 1) * (hi - lo) / 30 AS upper_edge,
           (SELECT count(*) FROM prepared
            WHERE least(floor((price - lo) / (hi - lo) * 30), 29) = bin) AS review_count
    FROM bounds, range(30) bins(bin)"""

PRICE_DENSITY_SQL = f"""{WITH_CATALOGUE_SQL},
    spread AS (
        SELECT count(*) AS n, min(price) AS lo, max(price) AS hi,
               stddev_samp(price) * pow(count(*), -0.2) AS h
        FROM prepared HAVING lo < hi),
    estimates AS (
        SELECT *, lo + point * (hi - lo) / 199 AS x,
               (SELECT sum(exp(-pow((lo + point * (hi - lo) / 199 - price) / h, 2) / 2))
                FROM prepared) / (n * h * sqrt(2 * pi())) AS estimate
        FROM spread, range(200) points(point))
    SELECT point::INT AS point, x AS price, if(estimate < 1e-200, 0, estimate) AS density,
           density * n * (hi - lo) / 30 AS curve
    FROM estimates"""

TOP_PRODUCTS_SQL = f"""{WITH_CATALOGUE_SQL}
    SELECT {TOP_RATED_RANK_SQL} AS rank, * FROM products QUALIFY rank <= 10"""

USER_ACTIVITY_SQL = f"""{WITH_CATALOGUE_SQL}
    SELECT user_id, count(*) AS review_count FROM prepared GROUP BY user_id"""

MOST_ACTIVE_USERS_SQL = f"""
    SELECT row_number() OVER (ORDER BY review_count DESC, user_id)::INT AS rank, *
    FROM ({USER_ACTIVITY_SQL}) QUALIFY rank <= 10"""

PRICE_VS_RATING_SQL = f"""{WITH_CATALOGUE_SQL}
    SELECT product_id, price, avg_score, review_count,
           20 + coalesce(180 * (review_count - fewest) / nullif(most - fewest, 0), 0) AS marker_size
    FROM products, (SELECT min(review_count) AS fewest, max(review_count) AS most FROM products)"""

PRICE_RATING_GRID_SQL = f"""{_WITH_BINS_SQL}
    SELECT greatest(least(floor((round(price, 9) - lo) / (hi - lo) * 30), 29), 0)::INT AS price_bin,
           floor(round(avg_score, 9) * 2)::INT AS score_band,
           count(*) AS product_count, sum(review_count)::BIGINT AS review_count
    FROM products, bounds GROUP BY ALL"""

ACTIVITY_LONG_TAIL_SQL = f"""{WITH_CATALOGUE_SQL},
    activity AS (
        SELECT 'user' AS kind, count(*) AS review_count FROM prepared GROUP BY user_id
        UNION ALL SELECT 'product', count(*) FROM prepared GROUP BY product_id)
    SELECT DISTINCT kind, review_count,
           count(*) OVER (PARTITION BY kind, review_count) AS key_count,
           cume_dist() OVER so_far AS key_share,
           sum(review_count) OVER so_far / (SELECT count(*) FROM prepared) AS review_share
    FROM activity WINDOW so_far AS (PARTITION BY kind ORDER BY review_count)"""

MONTHLY_STATISTICS_SQL = f"""{WITH_CATALOGUE_SQL}
    SELECT CASE WHEN review_time >= 1 AND review_time < 4102444800
                THEN strftime(make_timestamp(review_time * 1000000), '%Y-%m')
                ELSE 'undated' END AS review_month,
           count(*) AS review_count, count(DISTINCT user_id) AS user_count,
           count(DISTINCT product_id) AS product_count,
           avg(score) AS avg_score, avg(price) AS avg_price
    FROM prepared GROUP BY ALL"""

TRUSTED_RATINGS_SQL = f"""{WITH_CATALOGUE_SQL},
    weighted AS (
        SELECT *, try_cast(split_part(helpfulness, '/', 1) AS DOUBLE) AS helpful,
               try_cast(split_part(helpfulness, '/', 2) AS DOUBLE) AS votes,
               regexp_full_match(helpfulness, '[0-9]{{1,9}}/[0-9]{{1,9}}') AS readable,
               if(readable AND helpful <= votes, 2 * (helpful + 1) / (votes + 2), 1) AS weight
        FROM prepared)
    SELECT product_id, count(*) AS review_count, avg(score) AS avg_score,
           sum(weight) AS review_weight,
           (sum(weight * score) + 5 * (SELECT sum(weight * score) / sum(weight) FROM weighted))
               / (sum(weight) + 5) AS trusted_score
    FROM weighted GROUP BY product_id"""

RATING_SHIFTS_SQL = f"""{WITH_CATALOGUE_SQL},
    arrivals AS (
        SELECT product_id, count(*) AS new_reviews, avg(score) AS new_avg_score
        FROM ({NEW_REVIEWS_SQL}) GROUP BY product_id)
    SELECT product_id, review_count AS old_reviews, avg_score AS old_avg_score,
           new_reviews, new_avg_score,
           round((new_avg_score - avg_score) / sqrt(1 / review_count + 1 / new_reviews) / spread, 9)
               AS z_score,
           CASE WHEN z_score >= 3 THEN 'better' WHEN z_score <= -3 THEN 'worse'
                ELSE 'steady' END AS shift
    FROM products JOIN arrivals USING (product_id),
         (SELECT nullif(stddev_pop(score), 0) AS spread FROM prepared)"""


def _section_sql(
    name: str, query: str, item_expr: str, measures: str, title_expr: str = "NULL"
) -> str:
    return f"""
        SELECT '{name}' AS section, item, unnest({measures.split(", ")}) AS measure,
               unnest([{measures}]::DOUBLE[]) AS value, {title_expr}::VARCHAR AS title
        FROM (SELECT *, ({item_expr})::VARCHAR AS item FROM ({query}))"""


_SCORE_POSITION_SQL = "row_number() OVER (ORDER BY score)"
_COUNT_COLUMNS = "review_count, user_count, product_count"
_METRIC_COLUMNS = "price, review_count, avg_score"

STATISTICS_REPORT_SQL = " UNION ALL ".join(
    _section_sql(*section)
    for section in [
        ("dataset_summary", DATASET_SUMMARY_SQL, "'all'", _COUNT_COLUMNS),
        (
            "rating_distribution",
            RATING_DISTRIBUTION_SQL,
            _SCORE_POSITION_SQL,
            "score, review_count",
        ),
        (
            "price_histogram",
            PRICE_HISTOGRAM_SQL,
            "bin",
            "lower_edge, upper_edge, review_count",
        ),
        ("price_density", PRICE_DENSITY_SQL, "point", "price, density, curve"),
        (
            "top_products",
            TOP_PRODUCTS_SQL,
            "product_id",
            f"rank, {_METRIC_COLUMNS}",
            "title",
        ),
        ("most_active_users", MOST_ACTIVE_USERS_SQL, "user_id", "rank, review_count"),
        (
            "price_vs_rating",
            PRICE_VS_RATING_SQL,
            "product_id",
            f"{_METRIC_COLUMNS}, marker_size",
        ),
    ]
)

HEAVY_KEYS_SQL = f"""
    WITH valid AS (FROM ({parsed_sql("reviews")}) WHERE {IS_VALID_SQL})
    SELECT kind, entity_id, count(*) AS row_count
    FROM (SELECT 'user' AS kind, user_id AS entity_id FROM valid
          UNION ALL SELECT 'product', product_id FROM valid)
    GROUP BY ALL HAVING row_count / (SELECT count(*) FROM valid) >= 0.005"""
