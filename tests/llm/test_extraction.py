import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm.extraction import ParsedPage, extract_main_text
from matchlake.llm.queries import run_main_texts
from matchlake.llm.tables import read_corpus_table
from matchlake.llm.urls import extract_host, extract_section
from tests.llm.support import (
    create_df,
    sort_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def alone(markup):
    page = ParsedPage(markup)
    return page.text_at(page.vote()[0])


def extract_single_host_texts(spark, pages):
    rows = [
        (page_id, f"https://site.example/{page_id}", markup)
        for page_id, markup in enumerate(pages)
    ]
    return [
        row.text
        for row in extract_main_text(create_df(spark, rows, PAGES_SCHEMA))
        .orderBy("page_id")
        .collect()
    ]


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, markup in read_corpus_table(spark, medium_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_tuples(
        run_main_texts(spark, medium_dir), "page_id", "url", "text", "n_chars"
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("no  markup, 1 < 2", "no markup, 1 < 2"),
        ("<P>a &amp;\n b&#233;<br>c<b>d</b><p>&lt;i&gt;", "a & bé cd\n\n<i>"),
        (
            '<title>t</title><script>"</p>"</script><!-- <p>c --><p title="a>b">text<script>cut off',
            "text",
        ),
        ("<nav>menu</nav><article></article><footer>long legal words</footer>", ""),
        (
            "<article><header><h1>Title</h1>by someone</header><p>One<aside>no</aside><p>Two",
            "Title\n\nOne\n\nTwo",
        ),
        (
            "<header><h1>Site</h1></header><div><h1>Title</h1><div><p>Some words</div></div>",
            "Title\n\nSome words",
        ),
        (
            "<main><p>Short.</p><section id='comments'><article>A far longer comment</article></section>",
            "Short.",
        ),
        (
            "<article><p>a <span class=ad>buy</span>b<p hidden>c<p class='cookieNotice'>d<p class=lead>e",
            "a b\n\ne",
        ),
        (
            "<form><div class=sidebar-left><h1>Title</h1><p>Text<form>Sign up</form></div></form>",
            "Title\n\nText",
        ),
        (
            "<div><a>Home</a> <a>About us</a></div><div><ul><li>one item<li>another</div>",
            "one item\n\nanother",
        ),
        (
            "<article><b>bold<div>still</b> one</div><table><tr><td>x<td>y</table>",
            "bold\n\nstill one\n\nx\n\ny",
        ),
        (
            "<article class='post comments-open'><p>Text<div class=comment-list><p>A longer remark",
            "Text",
        ),
        (
            "<div class='page header-fixed'><div class=site-header><h1>Site</h1></div><p>One<p>Two",
            "One\n\nTwo",
        ),
        (
            "<article><p>A<section id=related-work><p>B</section><div class=related-posts><p>C",
            "A\n\nB",
        ),
        (
            "<article><h2 id=search>Search</h2><div class=share-twitter><a>Tweet</a></div><p>Text",
            "Search\n\nText",
        ),
        (
            "<article><h2 class=part-header>Part</h2><div class=ad-inline><p>Buy</div><p>Long text",
            "Part\n\nLong text",
        ),
        (
            "<div>Hi</div><div class='page sidebar-right'><article>The story</article></div>",
            "The story",
        ),
        (
            "<div class=modal><article><p>The only text</article></div><div class=cookie-bar>Agree",
            "The only text",
        ),
        (
            "<div class=cookie-bar><p>Agree</div><div id=comments><article>First!</article></div>",
            "",
        ),
    ],
)
def test_single_page_extraction(markup, text):
    assert alone(markup) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a </a> <li> <h1> <main> <nav> <tr> <td> < > = ' &# x".split()
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    text = alone("".join(fragments))
    assert text == text.strip()


def test_host_consensus_overrides_page_vote(spark, either_size):
    def build_page(page_id, article, comments):
        return f"<body><div class='k{page_id}'><p>{article}</div><div class=z><p>{comments}</div>"

    rows = [
        (n, f"https://www.Site.example/{n}", build_page(n, "A story. " * 30, "Nice."))
        for n in range(5)
    ]
    misleading_page = build_page(5, "Brief.", "Me too. " * 50)
    rows += [
        (5, "http://site.example:80/5", misleading_page),
        (6, "https://other.example/", misleading_page),
    ]
    rows += [
        (7, "https://site.example/7", "<body><article>Another template.</article>")
    ]
    result_df = extract_main_text(create_df(spark, rows, PAGES_SCHEMA))
    assert collect_sorted_tuples(
        result_df.filter("page_id > 4"), "page_id", "text", "by_consensus"
    ) == [
        (5, "Brief.", True),
        (6, ("Me too. " * 50).strip(), False),
        (7, "Another template.", False),
    ]


def test_consensus_considers_all_host_templates(spark):
    class_names = [name for name in "abcdefg" for _ in range(2)]
    pages = [
        f"<div class={name}>{'A story. ' * 30}</div><div class=z>Nice.</div>"
        for name in class_names
    ]
    misleading_page = f"<div class=g>Brief.</div><div class=z>{'Me too. ' * 50}</div>"
    assert extract_single_host_texts(spark, [*pages, misleading_page])[-1] == "Brief."


def test_long_paths_differing_only_in_prefix_do_not_collide(spark):
    def wrap_in_divs(class_name, text):
        return (
            f"<div class={class_name}>"
            + "<div class=a-rather-long-name>" * 20
            + text
            + "</div>" * 21
        )

    assert (
        extract_single_host_texts(
            spark,
            [wrap_in_divs("x", "The whole story.") + wrap_in_divs("y", "Nice.")] * 2,
        )
        == ["The whole story."] * 2
    )


def test_skips_empty_container_at_consensus_path(spark):
    pages = ["<div class=story>Text</div>"] * 2 + [
        "<div class=story> </div><article>Elsewhere</article>"
    ]
    assert extract_single_host_texts(spark, pages) == ["Text", "Text", "Elsewhere"]


def test_consensus_matches_reference_with_many_templates_and_ties(spark, either_size):
    rng, pages = random.Random(1), []
    for _ in range(150):
        sizes = dict(zip(rng.sample("abcdefgh", 3), (100, rng.randrange(9), 9)))
        pages.append(
            (
                f"//host{rng.randrange(8)}.example/",
                {name: name * size for name, size in sizes.items()},
            )
        )
    votes = Counter((url, next(iter(divs))) for url, divs in pages)
    expected = []
    for page_id, (url, divs) in enumerate(pages):
        candidates = [
            (-votes[url, name], name)
            for name, text in divs.items()
            if text and votes[url, name] >= 2
        ]
        name = min(candidates)[1] if candidates else next(iter(divs))
        expected.append((page_id, divs[name], f"div.{name}", bool(candidates)))
    markups = [
        "".join(f"<div class={name}>{text}</div>" for name, text in divs.items())
        for _, divs in pages
    ]
    result_df = extract_main_text(
        create_df(
            spark,
            [(n, pages[n][0], markup) for n, markup in enumerate(markups)],
            PAGES_SCHEMA,
        )
    )
    assert collect_sorted_tuples(
        result_df, "page_id", "text", "path", "by_consensus"
    ) == sort_rows(expected)


def test_edge_case_rows(spark):
    url = "https://site.example/"
    nested_html = "<article>" + "<div>word" * 50_000
    rows = [
        (1, url, None),
        (2, None, ""),
        (3, "no address", "<p>x"),
        (4, url, nested_html),
        *[(None, url, "<p>y")] * 2,
    ]
    actual = collect_sorted_tuples(
        extract_main_text(
            with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA))
        ),
        "page_id",
        "text",
    )
    assert actual == [
        (1, ""),
        (2, ""),
        (3, "x"),
        (4, "\n\n".join(["word"] * 50_000)),
        (None, "y"),
        (None, "y"),
    ]
    assert (
        collect_sorted_tuples(extract_main_text(create_df(spark, [], PAGES_SCHEMA)))
        == []
    )


def test_extracts_host_and_section_from_url(spark):
    urls = [
        "HTTPS://me@www.Site.example:8080/News/a/b?x=/y/",
        "//site.example/page",
        "site",
        None,
    ]
    result_df = create_df(spark, list(enumerate(urls))).select(
        "doc_id", extract_host("text"), extract_section("text")
    )
    assert collect_sorted_tuples(result_df) == [
        (0, "site.example", "news"),
        (1, "site.example", ""),
        (2, None, ""),
        (3, None, None),
    ]
