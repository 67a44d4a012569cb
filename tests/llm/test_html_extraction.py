"""HTML extraction tests. The pages, including their notices and reader comments, are synthetic."""

import html
import random
import re

import pytest

from riskloom.llm import queries
from riskloom.llm.html_blocks import extract_text_blocks
from riskloom.llm.html_extraction import extract_main_text, train_block_tree
from riskloom.llm.tables import read_corpus_table
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support import assert_rows_equal, make_df

MENU = '<ul><li><a href="/">Home</a><li><a href="/n">All news</a><li><a href="/c">Contact</a></ul>'
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><p>{0}</p></header><nav>{menu}</nav><main><article>{body}"
    '<div class="ad-slot">{1}</div><section id="comments"><article><p>{2}</article></section>'
    "</article><p>{3}</p></main><aside><p>{4}</aside><footer>{0}</footer>",
    "classes": '<body class="has-sidebar"><div id="cookieBar">{0}</div><div id="top">{menu}</div>'
    '<div class="post tag-cookies">{body}</div><div class="sidebar"><p>{1}</p></div>'
    '<div class="comment"><p>{2}</p></div><form><label>{3}</label></form><div>{4}</div>',
    "whole-page form": "<form><div>{menu}</div><article>{body}</article><p>{0}</p></form>",
    "unmarked": "<div>{menu}</div><div>{body}</div><div>{menu}</div><div>© 2024 Some Press</div>",
    "meaningless names": '<div class="a1"><p>{0}</p></div><div class="b2">{menu}</div>'
    '<div class="c3">{body}</div><div class="d4"><h3>Replies</h3><div><b>Sam</b><p>{1}</p></div>'
    '<div><b>Kim</b><p>{2}</p></div></div><div class="e5"><p>{3}</p>{menu}</div><div>{4}</div>',
    "table": "<table><tr><td>{menu}</td><td>{body}</td><td><p>{0}</td></tr></table><p>{1}</p>",
}


def extract_texts(spark, pages, tree=None):
    pages_df = make_df(spark, "page_id long, html string", enumerate(pages))
    return [
        row.text
        for row in extract_main_text(pages_df, tree).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_pages(spark, layout):
    rng = random.Random(layout)
    pages = []
    articles = []
    for _ in range(100):
        lengths = [rng.randint(3, 10), 60, *rng.choices([1, 4, 15, 40, 200], k=4), 30]
        title, *paragraphs = (generate_text(rng, length) for length in lengths)
        body = f"<h1>{title}</h1>" + "".join(
            f"<p>{paragraph}" for paragraph in paragraphs
        )
        boilerplate = [generate_text(rng, rng.randint(2, 80)) for _ in range(5)]
        pages.append(LAYOUTS[layout].format(*boilerplate, menu=MENU, body=body))
        articles.append("\n".join([title, *paragraphs]))
    assert sum(map(str.__eq__, extract_texts(spark, pages), articles)) >= 98


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a&amp;b &lt;i&gt;\n &#x41;&nbsp;c<br>d", ["a&b <i> A c d"]),
        (
            "<P>un<B>bro</B>ken<p><b>open<div>next</div></i>end",
            ["unbroken", "open", "next", "end"],
        ),
        (
            '<script>x="</p><p>"</script><STYLE>p{}</style><!-- <p>no -->1 < 2',
            ["1 < 2"],
        ),
        (
            "<a title='a > b' href=/x/>link</a><svg/> on<p hidden>no<p>yes",
            ["link on", "yes"],
        ),
        ("<p>kept<script>never closed", ["kept"]),
        ('<p>kept<a href="cut', ["kept"]),
    ],
)
def test_extracts_blocks_from_malformed_and_edge_case_markup(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


def test_handles_edge_case_and_very_long_pages(spark):
    long_page = "<article>" + "<div><span>a line" * 40_000
    pages = [None, "", "<", "<nav>menu</nav>", "<a <a " * 50_000, long_page, long_page]
    assert (
        extract_texts(spark, pages)
        == ["", "", "<", "", ""] + ["\n".join(["a line"] * 40_000)] * 2
    )
    assert extract_texts(spark, []) == []


def test_other_columns_pass_through(spark):
    pages_df = make_df(
        spark, "url string, text string, html string", [(None, "old", "<article>new")]
    )
    result = extract_main_text(with_clashing_columns(pages_df))
    assert_rows_equal(result.select("url", "text", "score"), [(None, "new", "extra")])


def test_tree_learns_neighbour_features_from_custom_training_data(spark):
    link_block = {"words": 2, "link_words": 2}
    plain_block = {"words": 2, "link_words": 0}
    examples = [
        (plain_block, 0),
        (link_block, 0),
        (plain_block, 1),
        (plain_block, 0),
        (link_block, 0),
        (plain_block, 1),
    ]
    defaults = {"page": 1, "text": "", "tag": "p", "region": "unmarked", "flow": 0}
    training_rows = [
        {**defaults, **features, "is_main": label} for features, label in examples
    ]
    tree = train_block_tree(training_rows, variants=0)
    page = "<p>not this<p><a href=x>a link</a><p>but this<p>nor this"
    assert extract_texts(spark, [page], tree) == ["but this"]


def test_query_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (html.unescape(re.sub("<br?>", "", block)).split() for block in blocks)
        return "\n".join(" ".join(words) for words in lines if words)

    pages = read_corpus_table(spark, sample_dir, "pages").collect()
    expected = [
        (p.page_id, p.url, extract_article(p.html), len(extract_article(p.html)))
        for p in pages
    ]
    assert_rows_equal(queries.page_main_text(spark, sample_dir), expected)
