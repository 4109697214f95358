"""Infer wrappers from batches of pages and use them to extract each page's article."""

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import batched, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
import xxhash

from reviewloom.llm.kernels import wrappers
from reviewloom.llm.kernels.markup import (
    CONTAINERS,
    HEADINGS,
    LINK,
    PARAGRAPHS,
    TEXT,
    parse,
)
from reviewloom.llm.kernels.text import slice_batches
from reviewloom.llm.kernels.wrappers import (
    Pattern,
    deserialise,
    generalise,
    build_pattern,
    prune_pattern,
)

PATTERN_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shape": pa.int64(),
        "n_rows": pa.int64(),
        "wrapper": pa.binary(),
    }
)

# A task flushes its buffered patterns once it holds this many page shapes.
MAX_BUFFERED_SHAPES = 512

# Article text counts as template text if it appears in the same position on at least half of the
# pages, and on at least this many.
MIN_TEMPLATE_PAGES = 3

# A block's score is multiplied by this factor for each signal: it is marked up as an article, the
# headline is in or before it, and the headline is a direct sibling of its paragraphs.
MARKED_FACTOR = 4

# Prose in a repeated container counts slightly more towards the parent's score than its own.
PART_SHARE, REPEAT_SHARE = 0.6, 0.5

# Maximum number of characters between a headline and the block it introduces.
MAX_LEAD_IN = 300

# Use the common ancestor of the headline and the top-scoring container as the article if the
# container holds at least this fraction of the ancestor's prose.
MIN_CORE_SHARE = 0.6

# Maximum average length, in characters, of the name or date that starts a reader comment.
MAX_BYLINE = 40

SUBHEADINGS = HEADINGS - {"h1"}

# Matches names that explicitly identify an article header.
ARTICLE_HEADER = re.compile(r"(article|entry|post|story)[-_]*header", re.IGNORECASE)


def shape_patterns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate pages into one pattern per ``host`` and ``shape``."""
    buffer: dict[tuple, Pattern] = {}
    for batch in slice_batches(batches, "html"):
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            pattern = prune_pattern(build_pattern(parse(html)))
            key = host, xxhash.xxh64_intdigest(wrappers.shape_signature(pattern)) >> 1
            buffer[key] = generalise(buffer[key], pattern) if key in buffer else pattern
        if len(buffer) >= MAX_BUFFERED_SHAPES:
            yield _pattern_rows(buffer.items())
            buffer = {}
    yield _pattern_rows(buffer.items())


def merge_patterns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge patterns, sorted by ``host``, ``bucket`` and ``shape``, into one per host and bucket.

    Patterns with the same shape are merged first, so the result is independent of partitioning.
    """

    def merge(rows: Iterable[dict]) -> Pattern:
        shapes = (
            reduce(generalise, (deserialise(row["wrapper"]) for row in group))
            for _, group in groupby(rows, itemgetter("shape"))
        )
        return reduce(
            lambda wrapper, shape: prune_pattern(generalise(wrapper, shape)), shapes
        )

    rows = (
        row for batch in slice_batches(batches, "wrapper") for row in batch.to_pylist()
    )
    buckets = (
        (key, merge(group))
        for key, group in groupby(rows, itemgetter("host", "bucket"))
    )
    yield from map(_pattern_rows, batched(buckets, MAX_BUFFERED_SHAPES))


def _pattern_rows(patterns: Iterable[tuple[tuple, Pattern]]) -> pa.RecordBatch:
    rows = [
        (*key, pattern.pages, wrappers.serialise(pattern)) for key, pattern in patterns
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(PATTERN_SCHEMA)))


def article_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the ``html`` and ``wrapper`` columns with the extracted article ``text``."""
    load_wrapper = lru_cache(maxsize=128)(deserialise)
    for batch in slice_batches(batches, "html"):
        pages = zip(batch["html"].to_pylist(), batch["wrapper"].to_pylist())
        texts = [
            read_article(html, blob and load_wrapper(blob)) for html, blob in pages
        ]
        yield batch.drop_columns(["html", "wrapper"]).append_column(
            "text", pa.array(texts)
        )


def read_article(html: str, wrapper: Pattern | None) -> str:
    """Align a page with its site's wrapper and return the text in the article's slots."""
    pattern = build_pattern(parse(html), reading=True)
    if wrapper is not None:
        pattern = generalise(wrapper, pattern)
    _mark_comment_threads(pattern)
    blocks = _CandidateScorer(pattern).article()
    # If almost nothing varies, the pages are duplicates and their shared text is not a template.
    varies = 2 * _prose_weight(blocks[-1]) > sum(
        map(_mean_chars, _iter_page_nodes(blocks[-1]))
    )
    varies = varies or any(map(_is_variable_headline, blocks[-1].children))
    template_threshold = (
        max(MIN_TEMPLATE_PAGES, blocks[-1].pages / 2) if varies else math.inf
    )
    runs = (run for block in blocks for run in _article_runs(block, template_threshold))
    return "\n".join(text for _, text in sorted(runs))


class _ArticleCandidate(NamedTuple):
    strength: float
    path: tuple[Pattern, ...]
    headline: tuple[Pattern, ...]


class _CandidateScorer:
    """Scores each container on a page by its average amount of prose across the site."""

    def __init__(self, page: Pattern):
        self._page, self._claims = page, []
        self._headline, self._since_headline = (), 0.0
        self._visit((page,))

    def article(self) -> list[Pattern]:
        """Return the top-scoring container, extended to its enclosing article or its headline."""
        _, path, headline = max(self._claims, key=attrgetter("strength"))
        if article_blocks := [block for block in path if block.tag == "article"]:
            return article_blocks[-1:]
        if not headline:
            return [*_heading_before(path), path[-1]]
        if path[-1] in headline:
            return [path[-1]]
        ancestor = [block for block in path if block in headline][-1]
        if ancestor is not self._page and _prose_weight(
            path[-1]
        ) >= MIN_CORE_SHARE * _prose_weight(ancestor):
            return [ancestor]
        return [headline[-1], path[-1]]

    def _visit(self, path: tuple[Pattern, ...]) -> float:
        """Return a block's direct prose weight plus a share from sections and repeated children."""
        block, prose = path[-1], 0.0
        headline = self._headline if self._since_headline <= MAX_LEAD_IN else ()
        for child in block.children:
            if titles := _titles_in_header(block, child):
                prose += sum(self._visit((*path, child, title)) for title in titles)
            elif child.chars and not child.is_furniture:
                weight = _text_weight(child) / max(child.pages, 1)
                prose, self._since_headline = (
                    prose + weight,
                    self._since_headline + weight,
                )
            elif child.tag not in CONTAINERS:
                prose += 0 if child.is_furniture else self._visit((*path, child))
            elif child.runs is not None and (
                not child.is_furniture or self._frames_article(child)
            ):
                weight = self._visit((*path, child))
                prose += (
                    PART_SHARE * weight
                    if child.repeated or child.tag == "section"
                    else 0
                )
        if block.tag == "h1" and _prose_weight(block) >= 1:
            self._headline, self._since_headline = path, 0.0
        if block.tag in CONTAINERS or block is self._page:
            headline = self._headline if block in self._headline else headline
            n_signals = bool(headline) + any(
                node.tag in ("article", "main") for node in path
            )
            n_signals += headline[-2:-1] == (block,) and _has_body(block)
            score = (
                prose
                * MARKED_FACTOR**n_signals
                * (REPEAT_SHARE if block.repeated else 1)
            )
            self._claims.append(_ArticleCandidate(score, path, headline))
        return prose

    def _frames_article(self, block: Pattern) -> bool:
        """Return whether a block marked as boilerplate, such as a form, wraps the article."""
        if block.tag not in ("form", "div", "section", "article", "main"):
            return False
        tags = {node.tag for node in _iter_page_nodes(block)}
        return (
            "main" in tags
            or {"h1", "p"} <= tags
            and 2 * _prose_weight(block) > _prose_weight(self._page)
        )


def _article_runs(
    block: Pattern, template_threshold: float
) -> Iterator[tuple[int, str]]:
    """Yield the page's text runs in a block, skipping boilerplate, link lists and template text."""
    texts = [child for child in block.children if child.chars]
    is_prose = block.tag in PARAGRAPHS or block.tag == "td"
    is_menu = not is_prose and 2 * sum(t.link_chars for t in texts) > sum(
        t.chars for t in texts
    )
    for child in block.children:
        if child.runs is None:
            continue
        if child.is_furniture:
            for title in _titles_in_header(block, child):
                yield from _article_runs(title, template_threshold)
        elif child.chars:
            is_template = (
                child.literal is not None and child.pages >= template_threshold
            )
            is_label = block.tag in HEADINGS or block.tag == "th"
            if not (is_menu and child.tag == LINK or is_template and not is_label):
                yield from child.runs
        else:
            yield from _article_runs(child, template_threshold)


def _titles_in_header(block: Pattern, child: Pattern) -> list[Pattern]:
    """Return the headings in ``child`` if it is an article header rather than a site header."""
    if not child.is_furniture or "header" not in child.key.lower():
        return []
    titles = [
        node
        for node in _iter_page_nodes(child)
        if node.tag in HEADINGS and not node.is_furniture
    ]
    is_explicit = block.tag in ("article", "section", "main") or ARTICLE_HEADER.search(
        child.key
    )
    introduces_body = _has_body(block) and any(
        _prose_weight(title) >= 1 for title in titles
    )
    is_implicit = introduces_body or any(map(_is_variable_headline, titles))
    return titles if is_explicit or is_implicit and block.tag != "body" else []


def _has_body(block: Pattern) -> bool:
    """Return whether a block's direct paragraphs contain more than a headline and a byline."""
    paragraphs = (
        node for node in block.children if node.tag in PARAGRAPHS and node.tag != "h1"
    )
    return any(_prose_weight(paragraph) > MAX_BYLINE for paragraph in paragraphs)


def _is_variable_headline(part: Pattern) -> bool:
    return part.tag == "h1" and any(
        node.tag == TEXT and not node.literal for node in part.children
    )


def _heading_before(path: tuple[Pattern, ...]) -> list[Pattern]:
    """Return the heading just before the last block in ``path``, unless it never varies."""
    if len(path) < 2:
        return []
    siblings = [node for node in path[-2].children if node.runs is not None]
    preceding = [
        node for node in siblings[: siblings.index(path[-1])] if not node.is_furniture
    ]
    return [
        node
        for node in preceding[-1:]
        if node.tag in HEADINGS and _prose_weight(node) >= 1
    ]


def _mark_comment_threads(block: Pattern, after_body: bool = False) -> bool:
    """Mark structurally detected comment threads as boilerplate; return whether a body was seen.

    A thread must follow a multi-paragraph body and have no paragraph after it on any page.
    """
    p_indices = [
        index for index, child in enumerate(block.children) if child.tag == "p"
    ]
    last_text_index = max(
        [-1, *p_indices, *(last for _, last in block.groups if p_indices)]
    )
    for index, child in enumerate(block.children):
        if child.runs is None or child.is_furniture:
            continue
        is_trailing = after_body and index > last_text_index
        if child.tag in ("p", TEXT):
            after_body = (
                after_body or child.repeated and _prose_weight(child) > MAX_BYLINE
            )
        elif is_trailing and _is_thread(child):
            child.is_furniture = True
        elif child.tag not in PARAGRAPHS:
            after_body |= _mark_comment_threads(child, is_trailing)
    return after_body


def _is_thread(block: Pattern) -> bool:
    """Return whether a block is a repeated comment or contains only comments and their heading."""
    if block.tag not in ("div", "section", "article", "ul", "ol", "li"):
        return False
    children = [
        c for c in block.children if not c.is_furniture and c.tag not in SUBHEADINGS
    ]
    # Other site layouts may use this block differently, so use them only if it is empty here.
    children = [c for c in children if c.runs is not None] or children
    return bool(children) and (_is_comment(block) or all(map(_is_thread, children)))


def _is_comment(record: Pattern) -> bool:
    """Return whether a block repeats, each time with a short byline followed by longer text."""
    if not record.repeated or record.children[0].tag in HEADINGS:
        return False
    slots = [
        (node, node.count + len(node.runs or ()))
        for node in record.walk()
        if node.chars
    ]
    if len(slots) < 2:
        return False
    (byline, n_bylines), *texts = slots
    has_byline = byline.count == record.count and byline.chars <= MAX_BYLINE * n_bylines
    return has_byline and any(
        n >= n_bylines > 1 and t.chars > MAX_BYLINE * n for t, n in texts
    )


def _text_weight(node: Pattern) -> float:
    """Count a text node's non-link characters, heavily discounting text that never varies."""
    is_constant = node.literal is not None and node.pages > 1
    return (node.chars - node.link_chars) * (0.001 if is_constant else 1.0)


def _mean_chars(part: Pattern) -> float:
    return part.chars / max(part.pages, 1)


def _prose_weight(block: Pattern) -> float:
    """Sum the site-wide mean weights of a block's text nodes that appear on the current page."""
    return sum(
        _text_weight(node) / max(node.pages, 1)
        for node in _iter_page_nodes(block)
        if node.chars
    )


def _iter_page_nodes(block: Pattern) -> Iterator[Pattern]:
    """Yield a block and its descendants, skipping those absent from the current page."""
    stack = [block]
    while stack:
        if (node := stack.pop()).runs is not None:
            yield node
            stack += node.children
