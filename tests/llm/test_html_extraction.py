"""HTML extraction tests. The pages, including reader comments and malformed markup, are synthetic."""

import html
import math
import re

import pyarrow as pa
import pytest

from coachyard.llm import queries, tables
from coachyard.llm.dom import ParsedPage
from coachyard.llm.html_extraction import (
    ELEMENT_SCHEMA,
    extract_main_text,
    build_site_style_trees,
)
from tests.llm.support import (
    PAGES_SCHEMA,
    generate_text,
    read_sample_table,
    table,
    with_clashing_columns,
)
from tests.support import sample_folder, collect_sorted

NAV_LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
TEMPLATES = {
    "semantic": f"""<header><h1>The Site</h1></header><nav><ul>{NAV_LINKS}</ul></nav><main><article>
        <header><h1>{{title}}</h1></header>{{body}}<div class="ad-slot">{{unique}}</div>
        <footer>Filed under buses</footer></article><section id="comments"><article>
        <p>{{unique}}</p></article></section></main><aside>{{unique}}</aside>
        <form><label>Your name</label><button>Send</button></form><footer>{{fixed}}</footer>""",
    "named": f"""<form><div class="page with-sidebar"><div id="cookieNotice">{{fixed}}</div>
        <div class="top-menu">{NAV_LINKS}</div><div class="story"><h1>{{title}}</h1>
        <div class="story-body">{{body}}</div></div><div class="comment"><p>{{unique}}</div>
        <div class="sidebar"><p>{{fixed}}</div><div style="display: none">{{unique}}</div>""",
    # Here the long boilerplate can only be distinguished from the article by comparing pages.
    "opaque": f"""<div class="a"><h1>The Site</h1><p>{{fixed}}</p></div><div class="b">{NAV_LINKS}</div>
        <div class="c"><div class="d"><h1>{{title}}</h1>{{body}}<div class="e">{{fixed}}</div>
        <p class="h">{{fixed}}</p></div><div class="f"><div class="g"><p>{{unique}}</p></div></div>
        </div><p>{{fixed}}</p>""",
    "tabular": f"""<table><tr><td>{{fixed}}<tr><td><ul>{NAV_LINKS}</ul><td><h1>{{title}}</h1>{{body}}
        <td><p>{{fixed}}<tr><td>{{fixed}}</table>""",
}


def run_extraction(spark, rows: list[tuple]) -> list[tuple]:
    pages = with_clashing_columns(spark.createDataFrame(table(PAGES_SCHEMA, rows)))
    return collect_sorted(extract_main_text(pages), "page_id", "text")


def generate_site(template_name: str, pages: int) -> tuple[list[tuple], list[tuple]]:
    rows, articles = [], []
    for n in range(pages):
        title, paragraphs = generate_text(n, 5), [
            generate_text(100 * n + k, 40) for k in range(2 + n % 3)
        ]
        body = "<h2>Introduction</h2>" + "".join(
            f"<p>{text}</p>" for text in paragraphs
        )
        template_values = dict(
            title=title,
            body=body,
            fixed=generate_text(9999, 300),
            unique=generate_text(5000 + n, 25),
        )
        rows.append(
            (
                n,
                f"https://{template_name}.example/{n}",
                TEMPLATES[template_name].format(**template_values),
            )
        )
        articles.append((n, "\n".join([title, "Introduction", *paragraphs])))
    return rows, articles


@pytest.mark.parametrize("name", TEMPLATES)
def test_extracts_only_article_text(spark, name):
    rows, articles = generate_site(name, pages=6)
    assert run_extraction(spark, rows) == articles


def test_preserves_short_article_blocks(spark):
    article_templates = [
        "<h1>{0}</h1><p>{1}</p><div class=story-body><p>{2}</div><p>{3}</p>",
        "<h1>{0}</h1>{1}<div itemprop=articleBody><p>{2}<p>{3}</div>",
        "<h1>{0}</h1><div class=one><p>{1}</div><div class=two><p>{2}<p>{3}</div>",
        "<div class=one><h1>{0}</h1><p>{1}</div><div class=two><p>{2}<p>{3}</div>",
        "<div class=one><h1>{0}</h1><p>{1}<p>{2}</div><div class=two><p>{3}</div>",
        "<div class=one><p>{0}<p>{1}</div><div class=two><p>{2}<p>{3}</div>",
    ]
    rows, articles = [], []
    for n, template in enumerate(article_templates * 3):
        texts = [
            generate_text(10 * n + k, num_words)
            for k, num_words in enumerate((5, 8, 200, 8))
        ]
        page = f"<div class=story>{template.format(*texts)}<p class=legal>{generate_text(9999, 20)}</div>"
        rows.append((n, f"https://site{n % len(article_templates)}.example/{n}", page))
        articles.append((n, "\n".join(texts)))
    assert run_extraction(spark, rows) == articles


def test_handles_layouts_exceeding_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    rows, articles = generate_site("opaque", pages=3)
    assert run_extraction(spark, rows) == articles


def test_single_page_falls_back_to_markup_and_hosts_are_isolated(spark):
    [semantic_row], [article] = generate_site("semantic", pages=1)
    other_host_rows = [
        (n + 1, f"http://host{n}.example", page)
        for n, _, page in generate_site("opaque", 2)[0]
    ]
    semantic_result, *other_results = run_extraction(
        spark, [semantic_row, *other_host_rows]
    )
    assert semantic_result == article
    assert all(generate_text(9999, 300) in text for _, text in other_results)


def test_computes_node_entropies(spark):
    def make_element(style: int, block: int) -> dict:
        blocks = [{"block": 0, "chars": 30}, {"block": block, "chars": 10}]
        return {"node": 1, "style": style, "link_chars": 2, "blocks": blocks}

    rows = [
        make_element(1, 1),
        make_element(1, 2),
        make_element(2, 3),
        make_element(3, 4),
    ]
    node = build_site_style_trees(
        spark.createDataFrame(pa.Table.from_pylist(rows, ELEMENT_SCHEMA))
    ).first()
    assert node.presentation == pytest.approx(
        -sum(p * math.log(p, 4) for p in (0.5, 0.25, 0.25))
    )
    assert node.content == pytest.approx(10 / 40)
    assert (node.styles, node.chars, node.link_chars) == (3, 40, 2)


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a &amp; b&nbsp;\n c &#233;&#x41; &lt;p&gt;", ["a & b c éA <p>"]),
        (
            "<P>w<b>hol</b>e<br>next<p>open<div>1 < 2</p></div>",
            ["whole", "next", "open", "1 < 2"],
        ),
        ('<script>x = "</p><p>"</script><!-- <p>no --><p title="a>b">yes<sty', ["yes"]),
        ("<p>cut <style>p {", ["cut"]),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", ["\ufffd A"]),
    ],
    ids=["references", "unclosed", "raw text", "cut off", "huge numbers"],
)
def test_parses_blocks_from_malformed_markup(markup, blocks):
    assert [text for _, text in ParsedPage(markup).blocks] == blocks


def test_edge_case_rows(spark):
    paragraphs = [generate_text(n, 20) for n in range(10_000)]
    duplicate_row = (4, "http://twice.example/", "<nav>menu</nav><p>said twice</p>")
    rows = [
        (None, "no host", "plain text"),
        (1, None, None),
        (2, "http://a.example/", ""),
        (
            3,
            "http://a.example/",
            "<nav>menu</nav><article></article><footer>legal</footer>",
        ),
        duplicate_row,
        duplicate_row,
        (5, "http://long.example/", "<article><p>" + "<p>".join(paragraphs)),
        (6, "http://deep.example/", "<div>" * 5000 + "far down"),
        (7, "http://tied.example/", "<div><p>one</p></div><div><p>two</p></div>"),
    ]
    assert run_extraction(spark, rows) == [
        (None, "plain text"),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "said twice"),
        (4, "said twice"),
        (5, "\n".join(paragraphs)),
        (6, "far down"),
        (7, "one\ntwo"),
    ]


def test_empty_input(spark):
    assert run_extraction(spark, []) == []


def test_extracts_sample_articles_with_and_without_semantic_markup(spark):
    def extract_article(page: str) -> str:
        article_html = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    pages = collect_sorted(read_sample_table("pages"))
    expected = [
        (n, url, extract_article(page), len(extract_article(page)))
        for n, url, page in pages
    ]
    assert (
        collect_sorted(queries.page_texts(spark, sample_folder("sf0.01"))) == expected
    )

    semantic_tag_pattern = re.compile(r"<(/?)(nav|article|footer|div)\b[^>]*>")
    non_semantic_pages = [
        (n, url, semantic_tag_pattern.sub(r"<\1div>", page)) for n, url, page in pages
    ]
    assert run_extraction(spark, non_semantic_pages) == [
        (n, text) for n, _, text, _ in expected
    ]
