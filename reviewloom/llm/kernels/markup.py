"""Parse possibly malformed HTML into a tree of block elements and text runs."""

import html
import re
from functools import lru_cache

# Matches comments, non-text elements, tags and declarations, any of which may be truncated.
TOKEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe|svg|video|audio|canvas)"
    r"(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SERIAL_NUMBER = re.compile(r"[-_]\d{3,}$")
OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# Block-level tags by purpose: text content, grouping and page layout.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset(
    "p pre blockquote figcaption caption dt dd th summary".split()
)
LISTS = frozenset("ul ol li dl figure details hgroup address".split())
TABLE_PARTS = frozenset("table thead tbody tfoot tr".split())
CONTAINERS = frozenset(
    "div td section article main center nav header footer aside form fieldset menu dialog".split()
)
BLOCKS = PARAGRAPHS | LISTS | TABLE_PARTS | CONTAINERS

BREAKS = frozenset("br hr".split())
VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
DOCUMENT_TAGS = frozenset("html head body".split())

# Open blocks that each start tag implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select label".split()
)
BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form dialog alertdialog "
    "alert".split()
)
BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar topbar "
    "header masthead footer copyright sidebar side aside widget related recommended share sharing "
    "social notice cookie cookies consent gdpr popup modal banner ad ads advert adverts "
    "advertising advertisement sponsor sponsored promo newsletter subscribe signup login comment "
    "comments reply replies adsbygoogle disqus".split()
)
# Also match keywords with a position prefix or layout suffix, such as "mainmenu" and "adbox".
BOILERPLATE_NAME = re.compile(
    "(?:main|site|page|global|top|bottom|left|right|sub|user|reader)?"
    f"({'|'.join(sorted(BOILERPLATE_WORDS))})"
    "(?:area|bar|block|box|container|form|links|list|section|slot|unit|wrap|wrapper)?"
)
# Class names that begin with these words describe a block's context or topic, not the block itself.
MODIFIERS = frozenset("has with without no tag category".split())

# Headings of trailing sections (comments, related articles) and labels that introduce adverts.
APPENDIX_HEADING = re.compile(
    r"(\d+ |reader |user )?(comments?|replies|responses)( ?\(\d+\))?:?|leave a (comment|reply)"
    r"|related (articles|posts|stories)",
    re.IGNORECASE,
)
ADVERT_LABEL = re.compile(r"(advertisement|sponsored( content)?):?", re.IGNORECASE)

# Blocks nested deeper than this end the current text run but do not create a node.
MAX_DEPTH = 120
MAX_NAME = 60

TEXT, LINK = "#text", "#link"


class Block:
    """A block element with its children, or a text run. ``place`` counts the preceding runs."""

    __slots__ = (
        "tag",
        "name",
        "is_furniture",
        "children",
        "text",
        "place",
        "link_chars",
    )

    def __init__(self, tag: str, name: str = "", is_boilerplate: bool = False):
        self.tag = tag
        self.name = name
        self.is_furniture = is_boilerplate
        self.children = []
        self.text = ""
        self.place = 0
        self.link_chars = 0


def parse(page: str) -> Block:
    """Parse a page into a block tree, stripping inline tags and inferring missing end tags."""
    builder, position = _BlockTreeBuilder(), 0
    for token in TOKEN.finditer(page):
        start, end = token.span()
        if position < start:
            builder.add_text(page[position:start])
        position = end
        _, closing_slash, tag, attributes = token.groups()
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(page[position:])
    builder.end_run()
    for block in builder.with_appendix:
        _mark_appendix(block)
    return builder.open_blocks[0]


class _BlockTreeBuilder:
    def __init__(self):
        self.open_blocks = [Block("body")]
        self.with_appendix: set[Block] = set()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._runs = 0
        # Stack of open tags for an inline element whose text is skipped, such as a button.
        self._muted: list[str] = []

    def add_text(self, fragment: str) -> None:
        if self._muted:
            return
        if "&" in fragment:
            fragment = html.unescape(OVERLONG_REFERENCE.sub("�", fragment))
        self._pieces.append(fragment)
        if self._in_link:
            self._link_chars += len(fragment.strip())

    def end_run(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                run = Block(LINK if self._link_chars > 0.7 * len(text) else TEXT)
                run.text, run.place, run.link_chars = text, self._runs, self._link_chars
                self.open_blocks[-1].children.append(run)
                self._read_label(text)
                self._runs += 1
            self._pieces, self._link_chars = [], 0

    def _read_label(self, text: str) -> None:
        """Flag the enclosing block if the text introduces comments, related links or an advert."""
        block = self.open_blocks[-1]
        if block.tag in HEADINGS and APPENDIX_HEADING.fullmatch(text):
            self.with_appendix.add(self.open_blocks[-2])
        elif len(block.children) == 1 and ADVERT_LABEL.fullmatch(text):
            if block.tag in PARAGRAPHS:
                block.is_furniture, block = True, self.open_blocks[-2]
            block.is_furniture |= len(block.children) == 1 and block.tag in (
                "div",
                "section",
            )

    def _is_past_headline(self) -> bool:
        """Check if an open article has text past its headline, making a nested article a reply."""
        return any(
            block.tag == "article" and self._runs > block.place + 1
            for block in self.open_blocks
        )

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.end_run()
            self._muted.clear()
            blocks = self.open_blocks
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                (last := blocks[-1].tag) == "p"
                or last in HEADINGS
                or last in tags_to_close
            ):
                blocks.pop()
            if len(blocks) < MAX_DEPTH:
                block = Block(tag, *_classify_element(tag, attributes))
                block.place = self._runs
                block.is_furniture |= tag == "article" and self._is_past_headline()
                blocks[-1].children.append(block)
                blocks.append(block)
        elif tag in BREAKS:
            self.end_run()
        elif self._muted:
            if tag == self._muted[0]:
                self._muted.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif (
            tag not in VOID_TAGS
            and tag not in DOCUMENT_TAGS
            and self.open_blocks[-1].tag != "pre"
        ):
            if _classify_element(tag, attributes)[1] and not attributes.endswith("/"):
                self._muted.append(tag)

    def close(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_run()
            self._muted.clear()
            self._in_link &= tag not in CONTAINERS
            for depth in range(len(self.open_blocks) - 1, 0, -1):
                if self.open_blocks[depth].tag == tag:
                    del self.open_blocks[depth:]
                    break
        elif tag == "a":
            self._in_link = False
        elif self._muted and tag == self._muted[0]:
            self._muted.pop()


def _mark_appendix(block: Block) -> None:
    """Mark an appendix heading and its later siblings as boilerplate, unless the article resumes."""
    start = len(block.children)
    top_content_heading = "h7"
    for index, child in reversed(list(enumerate(block.children))):
        if child.tag in HEADINGS and child.children:
            if not APPENDIX_HEADING.fullmatch(child.children[0].text):
                top_content_heading = min(top_content_heading, child.tag)
            elif child.tag < top_content_heading:
                start = index
    if start == 0:
        block.is_furniture |= block.tag in ("div", "section")
    else:
        for child in block.children[start:]:
            child.is_furniture = True


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return a name built from the element's classes and id, and whether it is boilerplate."""
    if not attributes:
        return "", tag in BOILERPLATE_TAGS
    values = {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)
    }
    names = f"{values.get('class', '')} {values.get('id', '')}".split()
    keywords = {word for name in names for word in _boilerplate_words(name)}
    if tag in HEADINGS:
        keywords.discard("header")
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or values.get("role") in BOILERPLATE_ROLES
        or "hidden" in values
        or values.get("aria-hidden") == "true"
        or HIDDEN_STYLE.search(values.get("style", "")) is not None
        or bool(keywords)
    )
    return (
        ".".join(SERIAL_NUMBER.sub("", name) for name in names)[:MAX_NAME],
        is_boilerplate,
    )


@lru_cache(maxsize=4_096)
def _boilerplate_words(name: str) -> tuple[str, ...]:
    """Return the ``BOILERPLATE_WORDS`` in a class name or id, unless it starts with a modifier."""
    words = [word.lower() for word in NAME_WORD.findall(name)]
    if not words or words[0] in MODIFIERS:
        return ()
    return tuple(match[1] for match in map(BOILERPLATE_NAME.fullmatch, words) if match)
