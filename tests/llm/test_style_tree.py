"""Tests for main text extraction. All pages, adverts and comments are synthetic."""

import html
import re
from collections import Counter, defaultdict
from math import log

import pytest

from cashtide.llm.page_blocks import parse_page
from cashtide.llm.queries import page_main_text
from cashtide.llm.style_tree import (
    extract_main_text,
    parse_pages,
    build_site_style_tree,
)
from tests.llm.support import generate_text, with_extra_columns
from tests.support.compare import records, run_sql, collect_sorted_tuples
from tests.support.rows import make_df

PAGES = "page_id bigint, url string, html string"

LABELLED_PAGE = """<!DOCTYPE html><html><head><title>Tab</title><style>p {}</style>
<script>let s = "</p><p>script";</script></head><body class="has-sidebar">
<header><h1>Site name</h1><nav><ul><li><a href="/">Home<li><a href="/a">About</ul></nav></header>
<div id="cookieNotice">We use cookies.</div>
<div class="with-sidebar"><article><header><h1>Fish &amp; chips</h1></header>
<p>First   <b>bold<i> and
 unclosed<br>line<p>A <a href="/x">link</a>&nbsp;&#8364;5<span class="ad">Buy now</span>.</p>
<div class="ad-slot">Advert</div><p hidden>Hidden</p><!-- <p>comment</p> --><![odd]>
<ul><li>one<li>two</ul><table><tr><td>a<td>b</table>Loose text
<pre><span class="comment"># code</span></pre>
<form><p>Sign up</p><input><button>Go</button></form><footer>Filed under food</footer></article>
<section id="comments"><article><p>Nice post!</p></article></section>
<aside>Popular</aside><div class="x9">Unlabelled offer</div></div><footer>© Site</footer>"""


def extract_page_texts(spark, rows: list[tuple]) -> list[str]:
    texts_df = extract_main_text(make_df(spark, PAGES, rows)).select("page_id", "text")
    return [text for _, text in collect_sorted_tuples(texts_df)]


def make_unlabelled_page(title: str, paragraphs: list[str], variant: int = 0) -> str:
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div>Welcome to our site</div><div><div>Offer number {variant}</div>"
        f"<div><h2>{title}</h2>{body}</div></div><div><p>All rights reserved</p></div>"
    )


def test_entropy_removes_unlabelled_boilerplate(spark, tmp_path):
    articles = [
        (
            f"Title {n}",
            [generate_text(10 * n + m, 12) for m in range(1 + n % 4)]
            + ["A stock phrase"],
        )
        for n in range(40)
    ]
    rows = [
        (n, f"https://Site.example/{n}", make_unlabelled_page(*article, variant=n % 2))
        for n, article in enumerate(articles)
    ]
    rows.append((40, "https://other.example/", make_unlabelled_page("Alone", ["Text"])))
    make_df(spark, PAGES, rows).write.parquet(str(tmp_path / "pages.parquet"))
    *site_texts, other_text = (
        row[2] for row in collect_sorted_tuples(page_main_text(spark, str(tmp_path)))
    )
    assert site_texts == [
        "\n".join([title, *paragraphs]) for title, paragraphs in articles
    ]
    assert (
        other_text
        == "Welcome to our site\nOffer number 0\nAlone\nText\nAll rights reserved"
    )


def test_heavily_duplicated_page_keeps_main_text(spark):
    articles = [("Copied", ["Copied text"])] * 300 + [
        (f"T{n}", [generate_text(n, 9)]) for n in range(6)
    ]
    rows = [
        (n, "http://a.example", make_unlabelled_page(*article))
        for n, article in enumerate(articles)
    ]
    assert extract_page_texts(spark, rows) == [
        f"{title}\n{text}" for title, (text,) in articles
    ]


# Page templates for each site, paired with the expected main text (lines separated by "|").
PAGE_TEMPLATE = "<div>Welcome to our site</div>%s<div>All rights reserved</div>"
STORY = "<h1>{title}</h1><p>{one}</p><p>{two}</p>"
STORY_LINES = "{title}|{one}|{two}"
COMMENTS = (
    "<div><div>Posted by user{n} on Monday: thanks for a great post, reply</div></div>"
)
RECIPE = (
    "<h1>{title}</h1><h2>Ingredients</h2><ul><li>salt</ul><h2>Method</h2><p>{one}</p>"
)
SITES = [
    (
        f"<form>{PAGE_TEMPLATE % f'<div>{STORY}</div>'}<footer>{{three}}</footer></form>",
        STORY_LINES,
    ),
    (
        PAGE_TEMPLATE
        % f'<div class="content-sidebar-wrap"><article>{STORY}</article></div>',
        STORY_LINES,
    ),
    (
        PAGE_TEMPLATE % f'<article class="post comments-open">{STORY}</article>',
        STORY_LINES,
    ),
    (
        PAGE_TEMPLATE % '<div class="sidebar"><p>{one}</p><p>{two}</p></div>',
        "{one}|{two}",
    ),
    (
        PAGE_TEMPLATE
        % '<h1>{title}</h1><div class="share-body"><p>{one}<p>{two}</div>',
        STORY_LINES,
    ),
    (
        PAGE_TEMPLATE % f"<article>{RECIPE}</article>",
        "{title}|Ingredients|salt|Method|{one}",
    ),
    (PAGE_TEMPLATE % f"<div>{RECIPE}</div>", "{title}|Ingredients|salt|Method|{one}"),
    (
        PAGE_TEMPLATE % "<article><h1>{title}</h1><div><p>One body</p></div></article>",
        "{title}|One body",
    ),
    (PAGE_TEMPLATE % "<div><h1>{title}</h1><p>One body</p></div>", "{title}|One body"),
    (
        PAGE_TEMPLATE % f"<div><p>{{one}}</p><p>{{two}}</p></div>{COMMENTS}",
        "{one}|{two}",
    ),
    (PAGE_TEMPLATE % f"<div>{STORY}</div><div><p>{{three}}</p></div>", STORY_LINES),
    (
        PAGE_TEMPLATE % "<div><h1>{title}</h1></div><div>{one}</div><div>{two}</div>",
        STORY_LINES,
    ),
    (
        f"<table><tr><td>Our old menu<td>{STORY}<td><a>{{three}}</a></table>",
        STORY_LINES,
    ),
    (
        f"<div>{STORY}</div><div id=comments>{'<article>{three}</article>' * 30}</div>",
        STORY_LINES,
    ),
]


def test_site_statistics_override_labels_and_preserve_full_articles(spark):
    rows, expected = [], []
    for site, (template, lines) in enumerate(SITES):
        for n in range(40):
            fields = {
                name: generate_text(4 * n + m, 25)
                for m, name in enumerate(["one", "two", "three"])
            }
            fields |= {"title": generate_text(4 * n + 3, 4), "n": n}
            rows.append(
                (len(rows), f"http://site{site}.example/{n}", template.format(**fields))
            )
            expected.append(lines.replace("|", "\n").format(**fields))
    actual = extract_page_texts(spark, rows)
    assert {
        n // 40: actual[n] for n in range(len(rows)) if actual[n] != expected[n]
    } == {}


def test_page_without_article_does_not_fall_back_to_advert(spark):
    texts = ["", *(generate_text(n, 30) for n in range(8))]
    pages = [
        f'<p>{text}</p><div class="ad">{generate_text(9 + n, 9)}'
        for n, text in enumerate(texts)
    ]
    assert (
        extract_page_texts(
            spark, [(n, "a.example", page) for n, page in enumerate(pages)]
        )
        == texts
    )


def test_branch_at_threshold_is_not_pruned(spark):
    # Across three pages the importances are 1/4 and 3/4. Both branches carry equal
    # information, so the typical importance is 1/2.
    rows = [(n, "http://a.example", f"<div>the</div><div>{n}</div>") for n in range(3)]
    for threshold, prefix in ((0.5, "the\n"), (0.501, "")):
        texts_df = extract_main_text(make_df(spark, PAGES, rows), threshold).select(
            "text"
        )
        assert collect_sorted_tuples(texts_df) == [(f"{prefix}{n}",) for n in range(3)]


def reference_entropy(pages: list[set]) -> float:
    doc_freq = Counter(feature for page in pages for feature in page)
    if len(pages) == 1 or not doc_freq:
        return 1
    return (
        sum(n * (1 - log(n, len(pages))) for n in doc_freq.values()) / doc_freq.total()
    )


def test_style_tree_matches_in_memory_reference(spark):
    rows = [
        (
            n,
            f"site{n % 3}",
            make_unlabelled_page(f"Title {n}", [generate_text(n, 99)] * (n % 4), n % 5),
        )
        for n in range(60)
    ]
    words = defaultdict(lambda: defaultdict(set))
    styles = defaultdict(dict)
    for n, site, page in rows:
        elements, blocks = parse_page(page, site.encode())
        for element in elements:
            styles[element.key][n] = {element.style}
        for block in blocks:
            words[block.element.key][n].update(block.text.lower().split())
    tree = records(
        build_site_style_tree(parse_pages(make_df(spark, PAGES, rows + rows[:9])))
    )
    assert {
        row["node"]: (row["pages"], row["content"], row["presentation"]) for row in tree
    } == {
        node: pytest.approx(
            (
                len(page_styles),
                reference_entropy([words[node][n] for n in page_styles]),
                reference_entropy([*page_styles.values()]),
            )
        )
        for node, page_styles in styles.items()
    }


def test_single_page_site_falls_back_to_markup(spark):
    assert extract_page_texts(spark, [(1, "http://a.example", LABELLED_PAGE)])[0].split(
        "\n"
    ) == [
        "Fish & chips",
        "First bold and unclosed line",
        "A link €5.",
        *["one", "two", "a", "b", "Loose text", "# code"],
    ]


def test_edge_case_pages_each_produce_one_row(spark):
    paragraphs = [f"paragraph {n}" for n in range(30_000)]
    pages = [
        (None, None, "<p>no name", "no name"),
        (1, None, None, ""),
        (2, "not a url", "", ""),
        (3, "", "<nav>only a menu</nav>", ""),
        *[(4, "http://a.example", "twice < 3 &unknown;", "twice < 3 &unknown;")] * 2,
        (5, "http://b.example", "<p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
        (6, "http://c.example", "<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ]
    pages_df = with_extra_columns(
        make_df(spark, PAGES, [row[:3] for row in pages]), "id text layout"
    )
    assert collect_sorted_tuples(extract_main_text(pages_df)) == [
        (n, url, text) for n, url, _, text in pages
    ]
    assert extract_page_texts(spark, []) == []


def test_parses_page_truncated_at_any_offset():
    for end in range(len(LABELLED_PAGE)):
        _, blocks = parse_page(LABELLED_PAGE[:end], "a.example")
        assert not any(
            "script" in block.text or "class=" in block.text for block in blocks
        )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in run_sql(sample_dir, "FROM pages ORDER BY page_id"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(page_main_text(spark, sample_dir)) == expected
