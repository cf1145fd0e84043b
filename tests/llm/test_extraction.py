"""Test main-text extraction on synthetic sites, including pages with reader comments."""

import html
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, rows, read_table_rows
from tidepress.llm import extraction
from tidepress.llm.dom import parse
from tidepress.llm.extraction import extract_main_text, extract_articles
from tidepress.llm.queries import page_texts
from tidepress.llm.tree_matching import Wrapper
from tidepress.session import create_local_df

SEMANTIC_LAYOUTS = [
    "<header><h1>Site</h1>{menu}</header><main><article><header><h1>{title}</h1></header>{body}"
    "<aside>{advert}</aside><footer>{notice}</footer><section><article>{comment}</article>"
    "</section></article></main><form>{notice}<input></form><footer>{notice}</footer>",
    '<div class="page has-sidebar"><div id="topNav">{menu}</div><div class="post post-{n}">'
    '<h1>{title}</h1><div class="ad-slot">{advert}</div>{body}</div><div id="comments">'
    '<p>{comment}</div><div class="sidebar"><p>{notice}</div></div><div hidden>{advert}</div>',
]
COMMENT_TEMPLATE = "<div><b>reader{n}</b><p>{comment}</p></div>"
NON_SEMANTIC_LAYOUTS = [
    "<div>{menu}</div><div><p>{notice}</p></div><div><h1>{title}</h1>{body}</div>"
    "<div>{advert}</div><div><div><b>reader{n}</b><p>{comment}</p></div></div><div>{notice}</div>",
    '<div class="a"><h1>{title}</h1><div class="b">{body}<div class="c">{advert}</div>'
    '<p>Thank you for reading.</p></div><div class="d"><p>{comment}</div></div><p>{notice}',
    "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}<tr><td>{notice}</table>",
]


def generate_site(layout, num_pages):
    """Yield the HTML and expected article text for each page."""
    for n in range(num_pages):
        title = generate_text(f"title {n}", 5)
        paragraphs = [generate_text(f"body {n} {p}", 30) for p in range(2 + n % 4)]
        page = layout.format(
            n=n,
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            menu="<ul>"
            + "".join(f"<li><a href=/>{w}</a>" for w in generate_text(n, 6).split())
            + "</ul>",
            advert=generate_text(f"advert {n % 3}", 12),
            notice=generate_text("notice", 150),
            comment=generate_text(f"comment {n}", 20),
        )
        yield f"<title>{title}</title>{page}", " ".join([title, *paragraphs])


def run_extraction(spark, records, **options):
    pages_df = create_local_df(
        spark, "page_id bigint, url string, html string", records
    )
    return extract_main_text(
        with_conflicting_columns(pages_df).withColumn("text", F.lit(1)), **options
    )


def test_page_texts_returns_article_text(spark, sample_dir):
    expected = []
    for page_id, url, page in read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(rows(page_texts(spark, sample_dir)), expected)


@pytest.mark.parametrize("pages", [1, 2, 12])
@pytest.mark.parametrize("layout", SEMANTIC_LAYOUTS)
def test_removes_semantic_boilerplate_for_any_page_count(layout, pages):
    html_pages, articles = zip(*generate_site(layout, pages))
    assert extract_articles(html_pages) == list(articles)


@pytest.mark.parametrize("layout", NON_SEMANTIC_LAYOUTS)
def test_non_semantic_template_detection_requires_multiple_pages(layout):
    html_pages, articles = zip(*generate_site(layout, 12))
    assert extract_articles(html_pages) == list(articles)
    assert extract_articles(html_pages[:1]) != [articles[0]]


@pytest.mark.parametrize(
    "layout",
    [
        "<form><div>{menu}</div><div><h2>{title}</h2>{body}</div></form>",
        "<header>Site</header><main><header><h1>{title}</h1></header>{body}</main>",
        "<div><h1>{title}</h1>{body}</div><div><h3>Readers</h3>%s</div>"
        % (COMMENT_TEMPLATE * 12),
        "<article><h1>{title}</h1>{body}<div>%s</div></article>"
        % (COMMENT_TEMPLATE * 2),
    ],
    ids=["page in a form", "own header", "long discussion", "discussion within"],
)
@pytest.mark.parametrize("pages", [1, 12])
def test_identifies_article_from_dom_structure_alone(layout, pages):
    html_pages, articles = zip(*generate_site(layout, pages))
    assert extract_articles(html_pages) == list(articles)


def test_extracts_div_paragraphs():
    html_pages, articles = zip(
        *generate_site("<div>{menu}</div><div><h1>{title}</h1>{body}</div>", 5)
    )
    assert extract_articles(
        [page.replace("p>", "div>") for page in html_pages]
    ) == list(articles)


@pytest.mark.parametrize(
    "sizes", [(36, 32, 32), (32, 36, 32), (80, 10, 10), (10, 10, 80)]
)
@pytest.mark.parametrize("headline", ["h1", "h2"])
@pytest.mark.parametrize("gap", ["", "<div class=gap>{advert}</div>"])
def test_extracts_full_article_across_divs_with_different_classes(sizes, headline, gap):
    divs = gap.join(
        f"<div class={name}>%s</div>" for name in ("lead", "middle", "rest")
    )
    layout = f"<div>{{menu}}</div><div><{headline}>{{title}}</{headline}>{divs}{COMMENT_TEMPLATE}</div>"
    html_pages, articles = [], []
    for n, (page, _) in enumerate(
        generate_site(layout + "<div>{menu}</div><div>{notice}</div>", 12)
    ):
        sections = [
            [generate_text(f"{n} {i} {p}", size) for p in range(2)]
            for i, size in enumerate(sizes)
        ]
        html_pages.append(
            page % tuple("<p>" + "<p>".join(section) for section in sections)
        )
        articles.append(
            " ".join([generate_text(f"title {n}", 5), *map(" ".join, sections)])
        )
    assert extract_articles(html_pages) == articles


def test_duplicated_article_is_not_treated_as_boilerplate():
    [(page, article)] = generate_site(SEMANTIC_LAYOUTS[0], 1)
    near_duplicates = [
        page.replace("<aside>", f"<p>Update {n}</p><aside>") for n in range(9)
    ]
    updated_articles = [f"{article} Update {n}" for n in range(9)]
    assert (
        extract_articles([page] * 9 + near_duplicates)
        == [article] * 9 + updated_articles
    )
    headline = "<article><header><h1>"
    retitled_pages = [
        page.replace(headline, f"{headline}{prefix} ") for prefix in "abcdef"
    ]
    assert extract_articles(retitled_pages) == [
        f"{prefix} {article}" for prefix in "abcdef"
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b&nbsp;\n c<b>d</b>e<br>f<p>&#x41;&lt;p&gt;", "a&b cde f A<p>"),
        (
            "<p>a<script>'</p>'</script>b<!-- c --><style>d</style><span class=ad>e</span>",
            "ab",
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul>d<table><tr><td>e<td>f</table></article>",
            "a b c d e f",
        ),
        ("bare text", "bare text"),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_converts_html_to_text(page, text):
    assert extract_articles([page]) == [text]


def test_random_markup_never_raises():
    rng = random.Random(0)
    tags = "div p ul li td tr table article main h1 header form span a nav".split()
    tag_templates = ("<{}>", "</{}>", "<{} class=ad>", "<{} href>")
    fragments = [template.format(tag) for tag in tags for template in tag_templates]
    fragments += ["one", "two words", "&#", "<"] * 15
    for _ in range(150):
        pages = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(6)]
        assert len(extract_articles(pages)) == 6


def test_alignment_maximizes_matches_and_inserts_unmatched_nodes():
    wrapper = Wrapper()
    _, first = parse("<div><h2>a</h2><p>b</p></div><pre>c</pre>")
    _, second = parse(
        "<div><p>new</p></div><div><h2>a</h2><p>b</p></div><h3>d</h3><pre>c</pre>"
    )
    for page in (first, second):
        wrapper.align(page)
    text_by_slot = {leaf.slot: leaf.text for leaf in first.texts()}
    assert [text_by_slot.get(leaf.slot) for leaf in second.texts()] == [
        None,
        "a",
        "b",
        None,
        "c",
    ]


def test_handles_edge_case_rows(spark, any_size):
    long_text = generate_text(1, 200_000)
    cases = [(None, None, "<p>a", "a"), (1, "", None, ""), (2, "http://a/", "", "")]
    cases += [
        (3, "http://a/", f"<p>{long_text}", long_text),
        *[(4, "http://b/", "<p>same", "same")] * 6,
    ]
    actual = rows(run_extraction(spark, [case[:3] for case in cases]))
    assert_same_rows(actual, [(*case[:2], case[3]) for case in cases])
    assert rows(run_extraction(spark, [])) == []


@pytest.mark.parametrize(
    ("most_pages", "characters"), [(12, 1 << 24), (11, 1 << 24), (128, 1)]
)
def test_page_groups_are_large_enough_for_template_detection(
    monkeypatch, most_pages, characters
):
    monkeypatch.setattr(extraction, "_GROUP_CHARACTERS", characters)
    html_pages, articles = zip(*generate_site(NON_SEMANTIC_LAYOUTS[1], 25))
    pages = ({"piece": 0, "host": "a", "html": page} for page in html_pages)
    groups = [
        [page["html"] for page in group]
        for group in extraction._iter_page_groups(pages, most_pages)
    ]
    assert len(groups) > 1
    assert [text for group in groups for text in extract_articles(group)] == list(
        articles
    )


def test_splits_skewed_host_across_partitions(spark, as_if_large):
    html_pages, articles = zip(*generate_site(NON_SEMANTIC_LAYOUTS[0], 400))
    records = [
        (n, f"http://big.example/{n}", page) for n, page in enumerate(html_pages)
    ]
    actual = rows(
        run_extraction(spark, records, group_pages=25).select(
            "*", F.spark_partition_id()
        )
    )
    assert [row[2] for row in sorted(actual)] == list(articles)
    assert len({row[3] for row in actual}) >= 5
