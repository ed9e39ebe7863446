from __future__ import annotations

import html
import random
import re
import time
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homeward.llm import main_text, queries, rows
from homeward.llm.corpus import PAGES
from homeward.llm.main_text import extract_main_text, host_consensus
from homeward.llm.page_containers import Containers, hash_path
from homeward.runtime.lineage import literal_table
from tests.comparison import sort_rows, rows_of
from tests.llm.corpora import make_prose, read_sample_rows, with_clashing_columns

# All pages and hosts here are synthetic, and some are deliberately malformed.
BOILERPLATE_PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p > b {}</style></head><body class="comments-open">
<header><h1>Site name</h1></header><div id="cookieNotice">We use cookies, and say so at very great length.</div>
<div class="page has-sidebar"><ul><li><a href="/">Home</a><li><a href="/a">About</a><li><a href="/b">Blog</a></ul>
<article class="post-123 tag-social"><header><h1 id="share-prices">Share  prices</h1></header>
<div class="text"><p title="a > b">One <b>bo</b>ld &amp; <a href="/x">linked</a>&nbsp;line&#33;<p>Two &lt;p&gt; 1 < 2
<div class="ad-slot">Buy now</div><script>document.write("</p><p>no")</script><!-- <p>no</p> -->
<ul><li>Three<li>Four<br>Five</ul><p>Six <button><span>Click</span></button><span hidden>no</span>seven</p>
<table><tr><td>Eight<td>Nine</table><form><p>Sign up</p></form><p style="display: none">no</p></div>
<section id="comments"><article><p>A reader writes far more than the author did. So much more, in fact, that it would
win by length alone.</p></article></section><footer>Filed under</footer></article>
<aside>Sidebar</aside></div><div role="contentinfo">Imprint</div></body></html>"""

CASES = {
    BOILERPLATE_PAGE: "Share prices\nOne bold & linked line!\nTwo <p> 1 < 2\nThree\nFour\nFive\nSix seven\nEight\nNine",
    "": "",
    "only   text": "only text",
    "<nav>Menu</nav><article><h1></h1></article><footer>End</footer>": "",
    "<form><div class='sidebar-layout'><main><p>Wrapped</p></main><aside>no</aside></div></form>": "Wrapped",
    "<div>Hi</div><div><H2>Head</H2><div><p>The body of the text, which is long</div></div>": (
        "Head\nThe body of the text, which is long"
    ),
    "<div><section><p>The first and by far the longer part</section><section><p>End</section></div>": (
        "The first and by far the longer part\nEnd"
    ),
    "<article><p>Kept<svg><title>no</title><path d='M0'/></svg> whole<script>never closed <p>no": "Kept whole",
    "<article><p><a href='/'>Only a link</a></p><p>&amp;lt; once</p></article>": "Only a link\n&lt; once",
    "<div>" * 5000 + "deep": "deep",
    "<div>" * 300 + "<nav>Menu</nav><p>Deep</p><footer>End</footer>": "Deep",
    "<div class='ad'>Buy now</div><div id='footer'>Imprint</div>": "",
    f"<div class='sidebar'>{'Much to say. ' * 30}</div><article></article>": "",
    "<article><p>One <span class='ad'>never closed<p>Two</article>": "One\nTwo",
}
COMMENTS_HTML = "<div class='comments'><p>{0}<p>{0}<p>{0}</div>"
LINK_TABLE_HTML = "<table><tr><td><a href='/a'>Ann Lee</a><td><a href='/b'>Bo Ray</a><td><a href='/c'>Cy Fox</a><td>7</table>"
# Layouts with misleading class names or structure, mapped to the expected text. {0} is the article body.
LAYOUTS = {
    "<div class='content sidebar-right'><article><h2>Title</h2><p>{0}": "Title\n{0}",
    "<form id='aspnetForm'><div><article><h2>Title</h2><p>{0}</article></div></form><div>Imprint</div>": "Title\n{0}",
    "<form><div><h2>Title</h2><p>{0}</div></form>": "Title\n{0}",
    "<div class='sidebar'><h2>Title</h2><p>{0}</div>": "Title\n{0}",
    "<article class='post comments-open'><h2>Title</h2><p>{0}": "Title\n{0}",
    "<div class='sidebar-layout'><article><h1>Title</h1><p>{0}</article></div>"
    + COMMENTS_HTML: "Title\n{0}",
    "<div class='sidebar-layout'><article><h1>Title</h1><p>{0}</article>"
    + COMMENTS_HTML: "Title\n{0}",
    "<main><article><h1>Title</h1><div class='elementor-widget-container'><p>{0}": "Title\n{0}",
    "<article><p>{0}<section id='social-impact'><h2>Impact</h2><p>{0}</section></article>": "{0}\nImpact\n{0}",
    "<article><p>{0}<div class='scroll'>"
    + LINK_TABLE_HTML
    + "</div></article>": "{0}\nAnn Lee\nBo Ray\nCy Fox\n7",
    "<article><p>{0} <span class='advert'>BUY NOW</span> End.</p></article>": "{0} End.",
    "<article><p>one <x-tip>two</x-tip> three</p><p>{0}</article>": "one two three\n{0}",
    "<article><pre>x = 1 <span class='comment'># one</span></pre><p>{0}</article>": "x = 1 # one\n{0}",
    "<header>Never closed<main><p>{0}</main>": "{0}",
    "<article><h1>Title</h1><p>{0}</article>"
    + COMMENTS_HTML.replace("comments", "unnamed"): "Title\n{0}",
    "<div class='notice'><article><h2>Title</h2><p>{0}</article></div>": "Title\n{0}",
    "<article><div class='header'><h2><a href='/'>Title</a></h2></div><p>{0}<div class='comment-body'>No": "Title\n{0}",
    "<article><p>{0}<ul><li><a href='/'>Home</a><li><a href='/a'>About</a><li><a href='/b'>Blog</a></ul>": "{0}",
}


def make_article_text(seed: int, num_words: int = 200) -> str:
    return " ".join(make_prose(seed, num_words).split())


def extract_texts(spark, pages):
    """Return the main text extracted from each ``(host, html)`` page."""
    pages_df = literal_table(
        spark,
        [(n, f"http://{host}.example", page) for n, (host, page) in enumerate(pages)],
        PAGES,
    )
    return [row[2] for row in rows_of(extract_main_text(pages_df))]


def make_templated_page(page_number: int, text: str) -> str:
    boilerplate = "The same long blurb about this site stands on every page."
    return f'<div class="x"><p>{boilerplate}</p></div><div class="y n{1000 + page_number}"><p>{text}</p></div>'


@pytest.mark.parametrize("page", CASES, ids=range(len(CASES)))
def test_extracts_main_text_from_single_page(page):
    assert Containers(page).extract()[0] == CASES[page]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>|&\S+;", BOILERPLATE_PAGE)
            + [*"<>/\"'= a", "&#" + "9" * 5000]
        )
    )
)
def test_malformed_html_yields_trimmed_lines(fragments):
    containers = Containers("".join(fragments))
    text, path = containers.extract()
    assert path == containers.extract(hash_path(path or ""))[1] and (path is None) == (
        text == ""
    )
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        "<a b='",
        '<a b="c> ',
        "<!--",
        "</b>",
        "<p><b>x",
        "<div>x",
        "<a = ",
        "<svg>",
    ],
)
def test_pathological_markup_parses_in_linear_time(piece):
    start = time.process_time()
    Containers(piece * 40_000).extract(hash_path("body div"))
    assert time.process_time() - start < 10


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_host_consensus_overrides_single_page_extraction(
    spark, salted, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_BYTES", broadcast_bytes)
    articles = [make_article_text(n) for n in range(9)] + ["Brief."]
    expected = [
        (n, f"https://News.example:80/{n}", text) for n, text in enumerate(articles)
    ]
    pages = [(n, url, make_templated_page(n, text)) for n, url, text in expected]
    single_page_text = Containers(pages[-1][2]).extract()[0]
    assert "blurb" in single_page_text
    for page_id, url, page, text in [
        (
            20,
            "//news.example/other",
            "<article>Another template</article>",
            "Another template",
        ),
        (21, "http://elsewhere.example", pages[-1][2], single_page_text),
        (22, None, pages[-1][2], single_page_text),
        (None, "no url", None, ""),
        (
            23,
            "http://news.example",
            "<p>long line</p>" * 50_000,
            "\n".join(["long line"] * 50_000),
        ),
        (*pages[0], articles[0]),
    ]:
        pages.append((page_id, url, page))
        expected.append((page_id, url, text))
    pages_df = with_clashing_columns(literal_table(spark, pages, PAGES))
    assert rows_of(host_consensus(pages_df)) == [
        ("news.example", hash_path("body div.y"), True, 9, 0.9)
    ]
    assert rows_of(extract_main_text(pages_df).drop("path")) == sort_rows(expected)


def test_ignores_boilerplate_longer_than_most_articles(spark, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        main_text, "Containers", lambda page: parse_count.add(1) or Containers(page)
    )
    articles = [make_article_text(n) for n in range(3)] + [
        f"Brief {n}." for n in range(30)
    ]
    pages = [
        (n, "http://news.example", make_templated_page(n, text))
        for n, text in enumerate(articles)
    ]
    pages_df = literal_table(spark, pages, PAGES)
    assert rows_of(extract_main_text(pages_df).select("page_id", "text")) == list(
        enumerate(articles)
    )
    assert parse_count.value == 2 * len(pages)
    incremental_df = extract_main_text(
        pages_df.filter("page_id = 20"), agreed=host_consensus(pages_df)
    )
    assert rows_of(incremental_df.select("text")) == [(articles[20],)]


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_misleading_layouts_without_host_consensus(layout):
    assert Containers(layout.format(make_article_text(1))).extract()[0] == LAYOUTS[
        layout
    ].format(make_article_text(1))


def test_misleading_layouts_with_host_consensus(spark):
    articles = [make_article_text(seed) for seed in range(4)]
    cases = [
        (host, layout, text)
        for n, layout in enumerate(LAYOUTS)
        for host in (n, "all")
        for text in articles
    ]
    actual = extract_texts(
        spark, [(host, layout.format(text)) for host, layout, text in cases]
    )
    assert actual == [LAYOUTS[layout].format(text) for _, layout, text in cases]


def test_consensus_applies_per_template_at_any_nesting_depth(spark):
    texts = [
        [make_article_text(10 * layout + n) for n in range(2 + 20 * (layout == 0))]
        + ["Brief."]
        for layout in range(6)
    ]
    wrappers = [
        f"<div class='layout-{name}'>" + "<div class='nest'>" * 300 for name in "abcdef"
    ]
    pages = [
        ("news", wrapper + make_templated_page(0, text))
        for wrapper, articles in zip(wrappers, texts)
        for text in articles
    ]
    assert extract_texts(spark, pages) == sum(texts, [])


def test_suspected_boilerplate_is_removed_only_when_repeated_within_host(spark):
    donation_text = "Readers like you keep this site alive, so please give today."
    layout = "<article><h2>Method</h2><div class='text-widget'>{}</div><div class='text-widget'>Follow us</div>"
    layout += f"<p>Serve hot.</p><div class='k7'><p>{donation_text}</p></div></article>"
    pages = (
        [("news", make_article_text(n)) for n in range(4)]
        + [("mirror", make_article_text(0))] * 4
        + [("blog", make_article_text(n)) for n in (1, 2)]
    )
    cleaned_text = "Method\n{}\nServe hot."
    full_text = "Method\n{}\nFollow us\nServe hot.\n" + donation_text
    actual = extract_texts(spark, [(host, layout.format(text)) for host, text in pages])
    assert actual == [
        (cleaned_text if host == "news" else full_text).format(text)
        for host, text in pages
    ]


def test_body_repeated_under_different_headlines_is_not_boilerplate(spark):
    pages = [
        (
            "wire",
            f"<article><h1>Take {n}</h1><div class='text-widget'>{make_article_text(0)}</div>",
        )
        for n in range(5)
    ]
    assert extract_texts(spark, pages) == [
        f"Take {n}\n{make_article_text(0)}" for n in range(5)
    ]


def test_host_consensus_matches_reference_vote_count(spark, salted):
    rng = random.Random(0)
    pages = []
    votes_by_path = defaultdict(set)
    texts_by_path = defaultdict(set)
    for n in range(400):
        host, class_names = rng.choice("aaaabbcdefgh") + ".example", rng.sample(
            "pqrstuvw", rng.randint(2, 6)
        )
        text = make_article_text(rng.randrange(60), 80)
        short_divs = [f"<div class='{name}'>Short.</div>" for name in class_names[1:]]
        pages.append(
            (
                n,
                f"http://{host}/",
                f"<div class='{class_names[0]}'>{text}</div>{''.join(short_divs)}",
            )
        )
        votes_by_path[host, hash_path(f"body div.{class_names[0]}")].add(text)
        for name in class_names:
            texts_by_path[host, hash_path(f"body div.{name}")].add(text)
    candidates = [
        (*path, True, len(texts), len(texts) / len(texts_by_path[path]))
        for path, texts in votes_by_path.items()
    ]
    expected = [row for row in candidates if row[3] >= 2 and row[4] >= 0.25]
    assert 20 < len(expected) < len(candidates) - 10
    assert rows_of(host_consensus(literal_table(spark, pages, PAGES))) == sorted(
        expected
    )


def test_consensus_path_extracts_all_sections_of_one_article():
    sections = '<div class="y">One</div><h2>Two</h2><div class="ad">no</div><div class="y">Three, the longest</div>'
    assert Containers(f"<div>no</div>{sections}<p>no").extract(hash_path("body div.y"))[
        0
    ] == ("One\nTwo\nThree, the longest")
    for tag in ("article", "div"):
        page = f"<{tag}>no</{tag}><{tag}>The story</{tag}>"
        assert Containers(page).extract(hash_path(f"body {tag}"))[0] == "The story"


def test_extracts_article_elements_from_sample_pages(spark, data_dir):
    expected = []
    for page_id, url, page in read_sample_rows(data_dir, "pages"):
        blocks = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert rows_of(queries.page_texts(spark, data_dir).drop("path")) == sort_rows(
        expected
    )
