"""DuckDB reference queries for the jobs in ``ingest`` that process raw CSV lines."""

from reviewloom.plans.preparation_sql import parse_number_sql, prepared_sql
from reviewloom.sources.review_csv import DEFAULT_HEADER

CSV_RECORDS_SQL = f"""
    WITH split AS (
        SELECT *, list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
            lambda field: nullif(
                if(field LIKE '"%',
                   replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'),
                   field),
                '')) AS fields
        FROM review_lines WHERE trim(line_text, ' ') <> '' AND line_text <> '{DEFAULT_HEADER}')
    SELECT file_name, line_seq, line_text, len(fields) AS field_count, fields[1] AS product_id,
           fields[2] AS title, fields[3] AS price, fields[4] AS user_id, fields[5] AS helpfulness,
           fields[6] AS score, fields[7] AS raw_time,
           CASE WHEN regexp_full_match(raw_time, '[+-]?[0-9]+')
                THEN try_cast(raw_time AS BIGINT) END AS review_time
    FROM split"""

EXPORT_VALIDATION_SQL = f"""
    SELECT *, CASE WHEN field_count <> 7 THEN 'field_count'
                   WHEN raw_time IS NOT NULL AND review_time IS NULL THEN 'bad_timestamp'
                   WHEN product_id IS NULL OR user_id IS NULL THEN 'missing_key'
                   WHEN score IS NULL OR score < 1 OR score > 5 THEN 'bad_score'
                   WHEN price IS NULL OR price = 0 THEN 'bad_price' END AS reason
    FROM (SELECT * REPLACE ({parse_number_sql("price", "FLOAT")} AS price,
                            {parse_number_sql("score", "FLOAT")} AS score)
          FROM ({CSV_RECORDS_SQL}))"""

QUARANTINED_LINES_SQL = f"""
    SELECT file_name, line_text, reason FROM ({EXPORT_VALIDATION_SQL}) WHERE reason IS NOT NULL"""

RULE_COMPARISON_SQL = f"""
    WITH exports AS (SELECT line_seq, reason IS NULL AS exported FROM ({EXPORT_VALIDATION_SQL})),
    kept AS (
        SELECT line_seq, true AS loaded
        FROM ({prepared_sql(f"({CSV_RECORDS_SQL})", "file_name, line_seq")}))
    SELECT file_name, count(exported) AS records,
           count(*) FILTER (exported AND loaded) AS in_both,
           count(*) FILTER (exported AND loaded IS NULL) AS export_only,
           count(*) FILTER (NOT exported AND loaded) AS store_only,
           count(*) FILTER (NOT exported AND loaded IS NULL) AS in_neither
    FROM review_lines LEFT JOIN exports USING (line_seq) LEFT JOIN kept USING (line_seq)
    GROUP BY file_name"""
