import re
from html import unescape

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from cardwarden.llm import jobs
from cardwarden.llm.html_blocks import read_blocks
from cardwarden.llm.site_templates import extract_main_text
from tests.llm.corpus import PAGES, generate_text, with_conflicting_columns
from tests.support import to_multiset, create_df

HTML_TO_TEXT_CASES = {
    "<p>a &amp;amp; b&#233;\n\t<b>c</b><i>d</i><br>e<p>f": "a &amp; bé cd e\n\nf",
    "<p>1 < 2 &lt;p&gt;": "1 < 2 <p>",
    "<title>t</title><script>a='</p><p>x'</SCRIPT ><style>p{}</style><!-- <p>c --><p>body": "body",
    "<p title=\"a>b\" data-x='>'>text</p></div></p><hr>after": "text\n\nafter",
    "<header><h1>Site</h1></header><nav>n</nav><p>text</p><aside>s</aside><footer>f": "text",
    '<div id="cookie-notice">c</div><div class="ad">a</div><div class="read">text</div>': "text",
    "<p>text<button>Go</button> more</p><form><label>Mail</label></form><p hidden>h": "text more",
    "<ul><li><a href=/>Home</a><li><a href=/b>B</a></ul><p>see <a href=/>it</a> now": "see it now",
    "<p>teaser</p><article><header><h1>T</h1></header><ul><li>a<li>b</ul></article>": "T\n\na\n\nb",
    "<main><p>text</p><div class=comments><article>a longer comment</article></div></main>": "text",
    '<form><div class="page has-sidebar"><main>all the text</main></div></form>': "all the text",
    f"<p>{generate_text(1, 40)}</p><article>Next</article>": f"{generate_text(1, 40)}\n\nNext",
    "<div>Buy</div><div><h1>T</h1><p>the story</div><div><p>first!</div>": "T\n\nthe story",
    "<div><h1>T</h1><p>lead</div><div><p>the story</div>": "T\n\nlead\n\nthe story",
    '<p>text<div class="userComments">first!</div>': "text",
    "<table><tr><td>a<td>b<tr><td>c</table><svg/><p>d": "a\n\nb\n\nc\n\nd",
    "<div>" * 20_000 + "deep": "deep",
    "<p>word</p>" * 30_000: "\n\n".join(["word"] * 30_000),
    "<nav>only a menu</nav>": "",
    "": "",
    None: "",
}


def make_non_semantic_page(site: str, article: str) -> str:
    """Build an HTML page with no semantic markup to identify its boilerplate."""
    return (
        f"<div><p>Welcome to {site}</p><p>Open daily</p></div><div><p>{article}</p>"
        f"<p>Thanks for reading {site}</p></div><table><tr><td>Imprint of {site}</table>"
    )


def extract_text_by_page_id(spark, rows: list[tuple]) -> dict[int, str]:
    return dict(
        extract_main_text(create_df(spark, PAGES, rows))
        .select("page_id", "text")
        .collect()
    )


@given(
    st.lists(
        st.sampled_from(["<p>", "</p>", "<li>", "</div>", "<div ", "<svg>", *'<>&="x'])
    )
)
def test_malformed_html_yields_non_empty_normalized_blocks(parts):
    assert all(
        text and text == " ".join(text.split())
        for text, *_ in read_blocks("".join(parts))
    )


def test_removes_boilerplate_identified_by_markup(compiled):
    rows = [(None, None, html) for html in HTML_TO_TEXT_CASES] * 2
    pages_df = with_conflicting_columns(create_df(compiled, PAGES, rows))
    assert to_multiset(extract_main_text(pages_df).select("text")) == to_multiset(
        zip([*HTML_TO_TEXT_CASES.values()] * 2)
    )


def test_removes_recurring_subtrees_per_host(wide):
    urls = ["http://A.example/", "https://user@a.example:8080/x?y"]
    rows = [
        (n, urls[n % 2], make_non_semantic_page("A", generate_text(n, 20)))
        for n in range(6)
    ]
    texts = extract_text_by_page_id(
        wide, [*rows, (6, "http://b.example/", make_non_semantic_page("A", "quoted"))]
    )
    assert texts.pop(6).count("\n\n") == 4
    assert texts == {n: generate_text(n, 20) for n in range(6)}


def test_preserves_duplicate_articles_and_shared_sentences(spark):
    articles = [generate_text(0, 20)] * 12 + [
        f"{generate_text(n, 20)}</p><p>Shared." for n in range(1, 6)
    ]
    articles += [generate_text(n, 20) for n in range(6, 10)]
    rows = [
        (n, f"http://a.example/{n}", make_non_semantic_page("A", article))
        for n, article in enumerate(articles)
    ]
    expected = {
        n: article.replace("</p><p>", "\n\n") for n, article in enumerate(articles)
    }
    assert extract_text_by_page_id(spark, rows) == expected


def test_removes_recurring_block_inside_articles(spark):
    promo = "<div><h3>Offer</h3><p>Half price this week</p></div>"
    rows = [
        (
            n,
            "http://a.example/",
            f"<article><p>{generate_text(n, 9)}</p>{promo * (n < 4)}</article>",
        )
        for n in range(12)
    ]
    assert extract_text_by_page_id(spark, rows) == {
        n: generate_text(n, 9) for n in range(12)
    }


def test_removes_template_from_each_layout_on_large_host(wide):
    promo = "<div><h3>Offer</h3><p>Half price</p></div>"
    notice = "<p>Prices may change.</p>"
    extras = [promo] * 400 + [notice] * 1_200 + ["<p>Shared.</p>"] * 200 + [""] * 200
    rows = [
        (n, f"http://a.example/{n}", f"<article><p>Story {n}</p>{extra}</article>")
        for n, extra in enumerate(extras)
    ]
    expected = {
        n: f"Story {n}" + "\n\nShared." * ("Shared" in e) for n, e in enumerate(extras)
    }
    assert extract_text_by_page_id(wide, rows) == expected


def test_preserves_common_headline_on_large_host(spark):
    titles = ["Weather"] * 1_000 + [f"Title {n}" for n in range(4_000)]
    rows = [
        (n, "http://a.example/", f"<h1>{t}</h1><p>Story {n}")
        for n, t in enumerate(titles)
    ]
    assert extract_text_by_page_id(spark, rows) == {
        n: f"{t}\n\nStory {n}" for n, t in enumerate(titles)
    }


def test_job_extracts_article_text(compiled, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        parts = re.split(
            "</?(?:p|h1)>", article.replace("<b>", "").replace("<br>", " ")
        )
        text = "\n\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(jobs.main_texts(compiled, sample_dir)) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert extract_text_by_page_id(spark, []) == {}
