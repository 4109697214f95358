"""Test wrapper inference and article extraction on synthetic pages with known article text."""

import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewloom.llm.extraction import extract_articles, infer_wrappers
from reviewloom.llm.kernels import wrappers
from reviewloom.llm.kernels.articles import read_article
from reviewloom.llm.kernels.markup import parse
from reviewloom.llm.kernels.wrappers import generalise, build_pattern
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.samples import generate_text, table, with_clashing_columns

MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About")
)
COOKIE_NOTICE = (
    "This site keeps small files on your device, and by going on you agree to that. "
    * 12
)

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav><ul>{menu}</ul></nav><main><article>
        <header><h1>{title}</h1></header>{body}<div class="ad-slot">{other}</div>
        <form><label>Mail</label><button>Go</button></form><footer>{other}</footer></article>
        <section id="comments">{comments}</section></main><aside><p>{other}</p></aside>
        <div class="cookie-notice">{notice}</div><footer>{other}</footer>""",
    "named": """<form><div class="page has-sidebar"><div id="topMenu"><ul>{menu}</ul></div>
        <div class="post"><h1>{title}</h1><div class="entry">{body}</div>
        <div class="tools">Print this page</div></div><div class="sidebar"><p>{other}</p></div>
        <div class="comment-list">{comments}</div></div></form>""",
    "meaningless": """<div class="qa"><ul>{menu}</ul></div><div class="qb"><p>{notice}</p></div>
        <div class="qc"><div class="qd"><h1>{title}</h1>{body}<ul class="qe">{menu}</ul></div>
        <div class="qf">{comments}</div><div class="qg"><p>{other}</p></div></div>""",
    "unnamed": """<div><ul>{menu}</ul></div><div>{notice}</div><div><h1>{title}</h1>{body}</div>
        <div>{comments}</div><div><h3>More</h3><p>{other}</p></div>""",
    "grid": """<div class="row"><div class="col c12"><ul>{menu}</ul></div></div><div class="row">
        <div class="col c8"><h1>{title}</h1>{body}<div class="c1"><h3>2 Comments</h3>{comments}
        </div></div><div class="col c4"><p>{other}</p></div></div>""",
    "table": """<table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}<td>{other}</table>
        <center>{notice}</center>""",
}

# Layouts with the headline separated from the body, or comments and ads adjacent to the article.
AMBIGUOUS_LAYOUTS = {
    "nested replies": """<nav>{menu}</nav><article><h1>{title}</h1>{body}<section>
        <article><p>{other}</p></article><article><p>{other}</p></article></section></article>""",
    "named header": """<div id="masthead"><h1>Site</h1></div><div class="post">
        <div class="entry-header"><h1>{title}</h1></div><div class="entry-content">{body}</div>
        </div><div id="respond">{comments}</div>""",
    "plain header": """<div class="post"><header><h1>{title}</h1></header>{body}</div>
        <div id="disqus_thread">{comments}</div>""",
    "site header": """<div id="page"><header><h1>Site</h1></header><div><h2>{title}</h2>{body}
        </div></div>""",
    "thread in article": """<article><div class="article-header"><h1>{title}</h1></div>{body}
        <div class="discussion">{comments}</div></article>""",
    "player": """<article><h1 class="page-header">{title}</h1>{body}
        <video src="a"><p>{other}</p></video></article>""",
    "flat comments": """<div><ul>{menu}</ul></div><div><h1>{title}</h1>{body}<h3>Comments</h3>
        {other}<p>{other}</p>{comments}</div>""",
    "no container": "<div><ul>{menu}</ul></div><h1>{title}</h1>{body}<div>{notice}</div>",
    "joined names": """<div><div class="mainmenu">{other}</div><h1>{title}</h1>{body}
        <div class="adbox">{other}</div><div id="commentlist">{comments}</div>
        <div class="cookiebar">{other}</div><div class="sitefooter">{other}</div></div>""",
    "second-rank headline": """<div class="a"><h1>Site</h1><ul>{menu}</ul></div><div class="b">
        <div class="c"><h2>{title}</h2><div class="e">{body}</div></div>
        <div class="d">{comments}</div></div>""",
    "unnamed thread": """<div class="a"><h1>{title}</h1>{body}
        <div class="b"><h3>What readers say</h3>{comments}</div></div>""",
    "sections": """<section class="a"><h1>{title}</h1>{body}</section>
        <section class="b">{comments}</section><section class="c"><p>{other}</p></section>""",
    "labelled advert": """<div class="a"><h1>{title}</h1>{body}
        <div class="b"><span>Advertisement</span><p>{other}</p></div></div>""",
}


def pages(spark, rows: list[tuple]):
    return with_clashing_columns(
        table(spark, rows, "page_id bigint, url string, html string")
    )


def generate_page_and_article(rng: random.Random, layout: str) -> tuple[str, str]:
    title = generate_text(rng, 5)
    blocks = [
        (rng.choice(["p", "p", "h2", "blockquote"]), generate_text(rng, 30))
        for _ in range(5)
    ]
    blocks = [("p", "Fish & <chips>"), *blocks[: rng.randint(2, 5)]]
    comments = (
        f"<div><b>Ann</b><p>{generate_text(rng, 40)}</p></div>"
        for _ in range(rng.randrange(9))
    )
    page = (LAYOUTS | AMBIGUOUS_LAYOUTS)[layout].format(
        menu=MENU_HTML,
        notice=COOKIE_NOTICE,
        title=title,
        body="".join(f"<{tag}>\n {html.escape(text)}</{tag}>" for tag, text in blocks),
        other=generate_text(rng, 25),
        comments="".join(comments),
    )
    return f"<title>{title}</title><body>{page}", "\n".join(
        [title, *(t for _, t in blocks)]
    )


def induce_wrapper(*html_pages: str) -> wrappers.Pattern:
    return reduce(generalise, (build_pattern(parse(page)) for page in html_pages))


@pytest.mark.usefixtures("any_limits")
def test_extracts_articles_from_multiple_layouts(spark):
    rng, rows, expected = random.Random(14), [], []
    for n, layout in enumerate([*LAYOUTS] * 12):
        host = layout if n < 30 else "mixed"
        page, article = generate_page_and_article(rng, layout)
        rows.append((n, f"https://user@{host.title()}.example:80/{n}", page))
        expected.append((*rows[-1][:2], article, len(article)))
    assert_rows(extract_articles(pages(spark, rows)), expected)


@pytest.mark.parametrize("layout", AMBIGUOUS_LAYOUTS)
def test_separates_articles_from_adjacent_boilerplate(layout):
    rng = random.Random(19)
    html_pages, articles = zip(
        *(generate_page_and_article(rng, layout) for _ in range(20))
    )
    wrapper = induce_wrapper(*html_pages)
    assert tuple(read_article(page, wrapper) for page in html_pages) == articles


@pytest.mark.parametrize("layout", ["meaningless", "unnamed", "table", "plain header"])
def test_locates_article_by_headline_for_single_page_host(layout):
    rng = random.Random(21)
    for page, article in (generate_page_and_article(rng, layout) for _ in range(20)):
        assert read_article(page, induce_wrapper(page)) == article


@pytest.mark.parametrize(
    "inner",
    [
        "<h2>Comments</h2><p>{0}</p><h2>Loops</h2><p>{0}</p>",
        "<ul><li>Term<p>{0}</p></li><li>Word<p>{0}</p></li></ul><p>{0}</p>",
        "<div><h2>One</h2><p>{0}</p></div><div><h2>Two</h2><p>{0}</p></div>",
        "<ul><li>One</li><li>{0}</li></ul>",
        "<ol><li>One<ul><li>{0}</li></ul></li><li>Two</li></ol>",
        '<div class="address">{0}</div>',
    ],
)
def test_preserves_article_content_that_resembles_boilerplate(inner):
    page = f"<article><h1>Title</h1><p>{{0}}</p><p>{{0}}</p>{inner}</article>"
    page = page.format(generate_text(random.Random(20), 30))
    article = "\n".join(filter(None, re.split("<[^>]*>", page)))
    assert (
        read_article(page, None) == read_article(page, induce_wrapper(page)) == article
    )


def test_generalises_mismatches_to_slots_and_optional_and_repeated_groups():
    wrapper = induce_wrapper(
        "<h1>Books</h1><p>Ann</p><dl><dt>a<dd>1</dl>",
        "<h1>Books</h1><p>Bob</p><pre>new</pre><dl><dt>b<dd>2<dt>c<dd>3</dl><ul><li>x<li>y</ul>",
    )
    assert str(wrapper) == (
        "<body><h1>#same</h1><p>#text</p>(<pre>#same</pre>)?"
        "<dl>((<dt>#text</dt>)*(<dd>#text</dd>)*)+</dl>(<ul>(<li>#text</li>)+</ul>)?</body>"
    )


TAG_SOUP_STRATEGY = st.lists(
    st.sampled_from("<p> </p> <div> </div> <ul> <li> </ul> <h2> <br> a b".split()),
    max_size=9,
).map("".join)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(TAG_SOUP_STRATEGY, min_size=1, max_size=4))
def test_wrapper_matches_all_source_pages(html_pages):
    def serialise_block(block) -> str:
        inner = "".join(map(serialise_block, block.children))
        return "#text" if block.text else f"<{block.tag}>{inner}</{block.tag}>"

    wrapper = wrappers.deserialise(wrappers.serialise(induce_wrapper(*html_pages)))
    regex = str(wrapper).replace("#same", "#text")
    assert all(re.fullmatch(regex, serialise_block(parse(page))) for page in html_pages)


def test_wrapper_is_required_to_distinguish_long_notice_from_short_article():
    html_pages = [
        f'<div class="a">{COOKIE_NOTICE}</div><div class="b">Item {n} is here.</div>'
        for n in (1, 2)
    ]
    assert read_article(html_pages[0], None) == COOKIE_NOTICE.strip()
    assert read_article(html_pages[0], induce_wrapper(*html_pages)) == "Item 1 is here."


def test_text_shared_by_few_duplicate_pages_is_not_boilerplate():
    rng = random.Random(18)
    html_pages = [f"<article><p>{generate_text(rng, 50)}" for _ in range(8)]
    duplicate_page = f"{html_pages[0]}<blockquote>Quoted"
    assert read_article(
        duplicate_page, induce_wrapper(*html_pages, *[duplicate_page] * 4)
    ).endswith("\nQuoted")


def test_preserves_article_when_all_pages_are_duplicates():
    page, article = generate_page_and_article(random.Random(15), "semantic")
    assert read_article(page, induce_wrapper(*[page] * 5)) == article


@pytest.mark.parametrize(
    ("page", "article"),
    [
        ("plain &amp; simple &#x1F600; 1 < 2", "plain & simple 😀 1 < 2"),
        (
            "<P>un<b>bro</B>ken<br>next<p><i>open<p>\t last \n one",
            "unbroken\nnext\nopen\nlast one",
        ),
        ('<script>a="</p>"</script><!-- <p>no --><p title="a>b">yes<style>p{}', "yes"),
        (
            "<p>a<span hidden>b<span>c</span>d</span><button>e</button>f<p hidden>g",
            "af",
        ),
        (
            '<article><h1></h1></article><div class="ad">Buy</div><footer>End</footer>',
            "",
        ),
        ('<article><p><a href="/">Only a link</a></p></article>', "Only a link"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<p>&#" + "9" * 5_000 + ";<p>cut <a href='", "�\ncut"),
    ],
    ids=range(8),
)
def test_handles_malformed_html(page, article):
    assert (
        read_article(page, None) == read_article(page, induce_wrapper(page)) == article
    )


def test_pruned_wrapper_preserves_all_text(monkeypatch):
    monkeypatch.setattr(wrappers, "MAX_PARTS", 6)
    page = "<article>" + "".join(f'<p class="{name}">{name}</p>' for name in "abcdefgh")
    wrapper = wrappers.prune_pattern(induce_wrapper(page))
    assert len(list(wrapper.walk())) == 6 and read_article(page, wrapper) == "\n".join(
        "abcdefgh"
    )


def test_wrappers_are_independent_of_partitioning(spark):
    rng = random.Random(16)
    rows = [
        (n, "http://a.example", generate_page_and_article(rng, "unnamed")[0])
        for n in range(40)
    ]
    inferred = collect_sorted_rows(infer_wrappers(pages(spark, rows)))
    assert inferred == collect_sorted_rows(
        infer_wrappers(pages(spark, rows[::-1]).coalesce(1))
    )
    assert inferred[0][:2] == ("a.example", 40)


def test_handles_edge_case_pages(spark):
    url = "http://a.example"
    rows = [
        (1, url, None),
        (2, None, "<p>x"),
        (None, "not a url", ""),
        *[(3, url, "<p>y")] * 2,
    ]
    rows.append((4, url, "<p>word" * 100_000))
    expected_texts = ["", "x", "", "y", "y", "\n".join(["word"] * 100_000)]
    expected = [
        (*row[:2], text, len(text))
        for row, text in zip(rows, expected_texts, strict=True)
    ]
    assert_rows(extract_articles(pages(spark, rows)), expected)
    assert extract_articles(pages(spark, [])).isEmpty()
