"""DuckDB reference queries for the jobs that can be expressed as a single SQL statement."""

_SHINGLES = r"""
    SELECT DISTINCT {id}, unnest(list_transform(
        range(1, greatest(len(words) - 4, least(len(words), 1)) + 1),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM (SELECT {id}, regexp_extract_all(lower(text), '[\pL\pN]+') AS words FROM {table}
          WHERE text IS NOT NULL)
"""

BENCHMARK_LEAKS_SQL = f"""
    WITH held AS ({_SHINGLES.format(id="doc_id", table="documents")}),
    wanted AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS item_shingles
        FROM ({_SHINGLES.format(id="item_id", table="benchmark")})
    )
    SELECT doc_id, item_id, item_shingles, count(*) AS shared_shingles,
           count(*) / item_shingles AS containment
    FROM held JOIN wanted USING (shingle)
    GROUP BY doc_id, item_id, item_shingles
    HAVING containment >= 0.8
"""
