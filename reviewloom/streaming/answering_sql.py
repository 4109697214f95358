"""DuckDB reference SQL for the final output of the model-free stream in ``answering``."""

from reviewloom.plans.serving_sql import SIMILAR_PRODUCT_RESPONSES_SQL

SERVED_PRODUCTS_SQL = f"""
    SELECT request_id, rank, query_product_id, product_id, similarity_score, source
    FROM ({SIMILAR_PRODUCT_RESPONSES_SQL})"""
