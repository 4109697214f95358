"""Wrapper induction: build and align union-free regular expressions over page tags and text."""

import json
import zlib
from collections.abc import Iterator
from functools import reduce
from operator import attrgetter

from reviewloom.llm.kernels.markup import CONTAINERS, MAX_NAME, Block

# Maximum nodes per wrapper, ranked by page count. Rarer nodes come from the page being extracted.
MAX_PARTS = 1_000


class Pattern:
    """A pattern tree node for one element or text run, with statistics from the pages it matches.

    ``children`` match in order; each may be ``optional`` or ``repeated``, and ``groups`` holds the
    index ranges of children that repeat together. A text run is a ``literal``, identified by its
    checksum, until two pages differ, when it becomes a variable slot. ``runs`` holds the text of
    the page being extracted.
    """

    STORED = "key tag is_furniture optional repeated groups pages count chars link_chars literal"
    __slots__ = (*STORED.split(), "children", "runs")

    def __init__(self, key: str, tag: str, is_furniture: bool):
        self.key = key
        self.tag = tag
        self.is_furniture = is_furniture
        self.optional = self.repeated = False
        self.pages = self.count = self.chars = self.link_chars = 0
        self.groups = self.children = ()
        self.literal = self.runs = None

    def walk(self) -> Iterator["Pattern"]:
        """Yield this node and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def made_optional(self) -> "Pattern":
        if self.optional:
            return self
        clone = Pattern.__new__(Pattern)
        for name in self.__slots__:
            setattr(clone, name, getattr(self, name))
        clone.optional = True
        return clone

    def __str__(self) -> str:
        """Format the pattern, e.g. ``<ul>(<li>#link</li>)+</ul>``. Literals appear as ``#same``."""
        parts = list(map(str, self.children))
        for first, last in self.groups:
            parts[first], parts[last] = f"({parts[first]}", f"{parts[last]})+"
        if self.tag.startswith("#"):
            body = self.tag if self.literal is None else "#same"
        else:
            body = f"<{self.key.partition('/')[0]}>{''.join(parts)}</{self.tag}>"
        quantifiers = {(True, True): "*", (True, False): "?", (False, True): "+"}
        return (
            f"({body}){quantifiers[flags]}"
            if any(flags := (self.optional, self.repeated))
            else body
        )


def build_pattern(block: Block, reading: bool = False) -> Pattern:
    """Build the pattern for a single page.

    If ``reading`` is true, retain the text runs and leave ``pages`` and ``count`` at zero.
    """
    children = [build_pattern(child, reading) for child in block.children]
    key = f"{block.tag}.{block.name}" if block.name else block.tag
    if block.is_furniture:
        key += "/furniture"
    elif children and not block.name and block.tag in CONTAINERS - {"article", "main"}:
        # Disambiguate unnamed containers by their first child's key.
        key += "/" + children[0].key[:MAX_NAME]
    pattern = Pattern(key, block.tag, block.is_furniture)
    if block.text:
        pattern.literal = zlib.crc32(block.text.encode())
        pattern.chars, pattern.link_chars = len(block.text), min(
            block.link_chars, len(block.text)
        )
    else:
        pattern.children, pattern.groups = _collapse_repeats(children, [])
    if reading:
        pattern.runs = [(block.place, block.text)] if block.text else []
    else:
        pattern.pages = pattern.count = 1
    return pattern


def generalise(a: Pattern, b: Pattern, same_page: bool = False) -> Pattern:
    """Merge two patterns with the same key into one that matches everything either matches.

    Text mismatches become variable slots, and tag mismatches become optional or repeated nodes.
    """
    merged = Pattern(a.key, a.tag, a.is_furniture)
    merged.optional = a.optional or b.optional
    merged.repeated = same_page or a.repeated or b.repeated
    merged.pages = max(a.pages, b.pages) if same_page else a.pages + b.pages
    merged.count, merged.chars = a.count + b.count, a.chars + b.chars
    merged.link_chars = a.link_chars + b.link_chars
    merged.literal = a.literal if a.literal == b.literal else None
    merged.runs = b.runs if a.runs is None else a.runs
    if a.runs and b.runs:
        merged.runs += b.runs
    if a.children or b.children:
        merged.children, merged.groups = _align(a, b, same_page)
    return merged


def _align(a: Pattern, b: Pattern, same_page: bool) -> tuple[list[Pattern], list]:
    """Merge two patterns' children along the longest common subsequence of their keys."""
    children, index_maps = [], ([], [])
    for pair in _align_by_key(a.children, b.children):
        for node, index_map in zip(pair, index_maps):
            if node is not None:
                index_map.append(len(children))
        left, right = pair
        if left is None or right is None:
            children.append((left or right).made_optional())
        else:
            children.append(generalise(left, right, same_page))
            children[-1].repeated = left.repeated or right.repeated
    groups = [
        (index_map[first], index_map[last])
        for node, index_map in zip((a, b), index_maps)
        for first, last in node.groups
    ]
    return _collapse_repeats(children, groups)


def _align_by_key(left: list[Pattern], right: list[Pattern]) -> Iterator[tuple]:
    """Yield an alignment that maximises key matches. Keys must be unique on each side."""
    if [node.key for node in left] == [node.key for node in right]:
        yield from zip(left, right)
        return
    left_index = {node.key: i for i, node in enumerate(left)}
    chains: list[list[tuple[int, int]]] = []
    for j, node in enumerate(right):
        if (i := left_index.get(node.key)) is not None:
            prefix = max(
                (chain for chain in chains if chain[-1][0] < i), key=len, default=[]
            )
            chains.append([*prefix, (i, j)])
    left_start = right_start = 0
    for i, j in [*max(chains, key=len, default=[]), (len(left), len(right))]:
        yield from ((node, None) for node in left[left_start:i])
        yield from ((None, node) for node in right[right_start:j])
        yield from zip(left[i : i + 1], right[j : j + 1])
        left_start, right_start = i + 1, j + 1


def _collapse_repeats(
    children: list[Pattern], groups: list
) -> tuple[list[Pattern], list]:
    """Collapse each span of children with recurring keys into a repeated group of unique keys."""
    last_index = {child.key: index for index, child in enumerate(children)}
    if len(last_index) == len(children) and not groups:
        return children, groups
    span_ends = [last_index[child.key] for child in children]
    for first, last in groups:
        span_ends[first] = max(span_ends[first], last)

    collapsed, collapsed_groups, nodes_by_key, end = [], [], {}, 0
    for index, child in enumerate(children):
        nodes_by_key.setdefault(child.key, []).append(child)
        if (end := max(end, span_ends[index])) == index:
            merged = [
                reduce(lambda a, b: generalise(a, b, True), nodes)
                for nodes in nodes_by_key.values()
            ]
            if len(merged) > 1:
                merged = [node.made_optional() for node in merged]
                collapsed_groups.append(
                    (len(collapsed), len(collapsed) + len(merged) - 1)
                )
            collapsed += merged
            nodes_by_key = {}
    return collapsed, collapsed_groups


def shape_signature(pattern: Pattern) -> bytes:
    """Return a signature of the pattern's structure, ignoring text and counts."""
    get_shape = attrgetter("key", "optional", "repeated", "groups")
    shapes = [(*get_shape(node), len(node.children)) for node in pattern.walk()]
    return repr(shapes).encode()


def prune_pattern(pattern: Pattern) -> Pattern:
    """Prune a pattern in place to the ``MAX_PARTS`` nodes with the highest page counts."""
    nodes = list(pattern.walk())
    if len(nodes) > MAX_PARTS:
        top_nodes = set(sorted(nodes, key=lambda node: -node.pages)[:MAX_PARTS])
        for node in top_nodes:
            indices = [
                index for index, child in enumerate(node.children) if child in top_nodes
            ]
            spans = (
                [i for i, old_index in enumerate(indices) if a <= old_index <= b]
                for a, b in node.groups
            )
            node.groups = [(span[0], span[-1]) for span in spans if span]
            node.children = [node.children[index] for index in indices]
    return pattern


def serialise(pattern: Pattern) -> bytes:
    fields = Pattern.STORED.split()
    records = [
        [*(getattr(node, name) for name in fields), len(node.children)]
        for node in pattern.walk()
    ]
    return zlib.compress(json.dumps(records, separators=(",", ":")).encode(), 1)


def deserialise(stored: bytes) -> Pattern:
    fields = Pattern.STORED.split()
    records = iter(json.loads(zlib.decompress(stored)))

    def read_node() -> Pattern:
        *values, n_children = next(records)
        pattern = Pattern(*values[:3])
        for name, value in zip(fields, values):
            setattr(pattern, name, value)
        pattern.children = [read_node() for _ in range(n_children)]
        return pattern

    return read_node()
