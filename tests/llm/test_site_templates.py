"""Test article extraction and boilerplate removal. All pages are synthetic."""

import html
import re

import pytest

from carbontally.llm.jobs import page_articles
from carbontally.llm.page_outline import PageOutline
from carbontally.llm.site_templates import extract_main_text
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.conftest import CLUSTER_LIKE_SETTINGS
from tests.llm.documents import prose, read_table_rows, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_article_text(seed: int) -> str:
    return " ".join(prose(seed, 40).split())


def make_unmarked_page(n: int, extra_html: str = "") -> str:
    """Build a page with no semantic markup to distinguish the template from the article."""
    return f"""<body><div class="x{n}"><span>The Daily Example</span></div>
        <div><h2>Story {n}</h2><p>{make_article_text(n)}</p>{extra_html}<div>Tell a  friend</div></div>
        <p>All rights reserved</p>"""


def extract_texts(spark, pages) -> list[str]:
    pages_df = make_df(
        spark, PAGE_SCHEMA, [(n, *page) for n, page in enumerate(pages)]
    ).repartition(3)
    return [row.text for row in sorted(extract_main_text(pages_df).collect())]


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    expected = []
    for page in read_table_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_articles(spark, medium_dir), expected)


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_LIKE_SETTINGS], ids=["broadcast", "salted"]
)
def test_removes_template_only_on_host_where_it_repeats(spark, configure, settings):
    configure(settings)
    urls = [
        f"https://{host}/{n}"
        for n in range(3)
        for host in ("a.example", "u@A.example:8080")
    ]
    urls += ["https://b.example/1", None, "not a url"]
    texts = extract_texts(
        spark, [(url, make_unmarked_page(n)) for n, url in enumerate(urls)]
    )
    articles = [f"Story {n}\n{make_article_text(n)}" for n in range(len(urls))]
    assert texts[:6] == articles[:6]
    template = "The Daily Example\n{}\nTell a friend\nAll rights reserved"
    assert texts[6:] == [template.format(article) for article in articles[6:]]


def test_preserves_quoted_paragraphs_and_duplicate_pages(spark):
    site_pages = [
        make_unmarked_page(n, "<p>A much quoted line.</p>" * (n < 5)) for n in range(10)
    ]
    pages = [("//a.example", page) for page in site_pages + site_pages[:1] * 20]
    pages += [("//mirror.example", f"<div>{make_article_text(0)}</div>")] * 9
    texts = extract_texts(spark, pages)
    assert (
        texts[0] == texts[29] == f"Story 0\n{make_article_text(0)}\nA much quoted line."
    )
    assert texts[30:] == [make_article_text(0)] * 9


def test_removes_boilerplate_repeated_inside_every_article(spark):
    template = (
        "<article><p>{}</p><section><p>Get our <b>app</b></p></section></article>"
    )
    texts = extract_texts(
        spark,
        [("//a.example", template.format(make_article_text(n))) for n in range(5)],
    )
    assert texts == [make_article_text(n) for n in range(5)]


def test_edge_case_rows(spark):
    paragraphs = [make_article_text(n) for n in range(3000)]
    rows = [
        (None, None, None),
        (1, "", ""),
        *[(2, "//a", "é🙂")] * 2,
        (3, "//a", "<p>".join(paragraphs)),
    ]
    pages_df = with_conflicting_columns(make_df(spark, PAGE_SCHEMA, rows)).selectExpr(
        "*", "'old' AS text"
    )
    texts = ["", "", "é🙂", "é🙂", "\n".join(paragraphs)]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert_same_rows(extract_main_text(pages_df), expected)


def test_empty_input(spark):
    assert extract_main_text(make_df(spark, PAGE_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a &amp;\n b&#33; &lt;p&gt;<p>un<b>cut</b><br>next",
            ["a & b! <p>", "uncut", "next"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- c -->text',
            ["text"],
        ),
        (
            "<header>h</header><nav>n</nav>text<aside>a</aside><footer>f</footer>",
            ["text"],
        ),
        (
            '<p class="cookie-notice">c</p><p id=ad_top>a</p><p class="lead shadow">text',
            ["text"],
        ),
        (
            "<article><header><h1>Top</h1></header>text<form>f</form></article>x",
            ["Top", "text"],
        ),
        (
            '<article>text</article><div id="comments"><article>a reply</article></div>',
            ["text"],
        ),
        (
            '<form><div class="sidebar-layout"><h1>Title</h1>text</div></form>',
            ["Title", "text"],
        ),
        (
            "<ul><li><a>Home</a><li><a>About</a></ul><p>See <a>this</a> page",
            ["See this page"],
        ),
        (
            "x<main><table><tr><td>a<td>b<tr><td>c</table><p hidden>h</main>",
            ["a", "b", "c"],
        ),
        ("<![if x]><![bad]>text</b></div><p>more<a href='cut", ["text", "more"]),
        ("<div>" * 5000 + "deep<script>s</script>", ["deep"]),
        (
            "<div class=a><h1>Top</h1><p>text</div><div class=b>reply</div>",
            ["Top", "text"],
        ),
        (
            "<div><h1>Top</h1><p>long text</div><div>more</div>",
            ["Top", "long text", "more"],
        ),
        ("<main><h1>Top</h1><article>text</article></main>", ["Top", "text"]),
        (
            "<div id=siteHeader>s</div><div class=post-header>Top</div>text",
            ["Top", "text"],
        ),
        ("1 < 2 &", ["1 < 2 &"]),
    ],
)
def test_extracts_text_blocks_from_markup(markup, blocks):
    assert PageOutline(markup).blocks == blocks
