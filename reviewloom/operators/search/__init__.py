"""Top-k search by dot product, without comparing every query with every item.

``tiles`` scores bounded groups of queries against bounded shards of items. ``sparse``, ``cosine``
and ``inner_product`` first probe a few promising shards to get a lower bound on each query's k-th
best score, its *floor*. They then prune only items whose upper bound is below that floor, so the
results are exact. ``approximate`` resolves what it can in one linear pass, and guarantees exact
results for a given fraction of the queries.

Queries have the columns ``query``, ``depth`` (the number of results requested) and a vector; items
have ``item`` and a vector. Matches have ``query``, ``depth``, ``rank``, ``item`` and ``score``.
Inputs are read several times and should be materialized.
"""
