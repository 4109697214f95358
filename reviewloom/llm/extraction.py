"""Extract article text from web pages using per-host wrapper induction.

As in RoadRunner (Crescenzi, Mecca and Merialdo, 2001), a wrapper is a union-free regular
expression. It starts as one page's sequence of tags and text nodes and is aligned with each further
page: text mismatches become slots, and tag mismatches become optional or repeated groups. The
article is the block whose slots contain the most prose across the host, excluding anything the
markup identifies as boilerplate (menus, adverts, comments and so on). Unmarked comments appear in
the wrapper as a repeated record of a byline and a text after the last paragraph.

All pages are used, with no sampling. Pages with the same shape are pre-aggregated before the
shuffle, and each host's shapes are merged by tree aggregation over buckets, which spreads a large
host across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reviewloom.llm.kernels import articles
from reviewloom.llm.rows import Groups, text_or_empty
from reviewloom.session import task_count

# Number of buckets per host at each level of the tree aggregation.
MERGE_BUCKETS = (1_024, 1)

# A serialised wrapper is at most a few tens of kilobytes.
MAX_BROADCAST_WRAPPERS = 2_000

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return the ``wrapper`` and ``n_rows`` for each ``host`` in ``pages`` (``url``, ``html``)."""
    schema = from_arrow_schema(articles.PATTERN_SCHEMA)
    valid_pages = pages.select(_host(), text_or_empty("html")).where(
        "host != '' AND html != ''"
    )
    patterns = valid_pages.mapInArrow(articles.shape_patterns, schema)
    for n_buckets in MERGE_BUCKETS:
        patterns = (
            patterns.withColumn("bucket", F.col("shape") % n_buckets)
            .repartition(task_count(pages.sparkSession), "host", "bucket")
            .sortWithinPartitions("host", "bucket", "shape")
            .mapInArrow(articles.merge_patterns, schema)
        )
    return patterns.drop("shape")


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for each page.

    Character references are decoded, whitespace within a block is collapsed, and the trimmed blocks
    are joined with newlines in document order; ``<br>`` also ends a block. Pass ``wrappers`` to
    reuse an earlier ``infer_wrappers`` result; otherwise they are inferred from ``pages``.

    Null or empty ``html`` produces empty text. If the URL is null or has no known host, only the
    page's own markup is used. Ties between blocks go to the innermost and earliest. Null ids and
    duplicate rows are preserved. Extra columns are ignored, and empty input produces empty
    output.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    rows = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        _host(),
        text_or_empty("html"),
    )
    return (
        Groups.store(wrappers, "host", MAX_BROADCAST_WRAPPERS)
        .attach(rows, "left")
        .select("page_id", "url", "html", "wrapper")
        .mapInArrow(articles.article_batches, "page_id bigint, url string, text string")
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def _host() -> Column:
    return F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1)).alias(
        "host"
    )
