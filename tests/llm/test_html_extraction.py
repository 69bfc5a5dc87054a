"""Tests for parsing malformed HTML and for main-text extraction accuracy on held-out pages."""

import re
from html import unescape
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallylake.llm import queries
from tallylake.llm.boosted_trees import fit_trees
from tallylake.llm.html_dom import parse_html
from tallylake.llm.html_extraction import (
    NUM_SYNTHETIC_PAGES,
    default_extractor,
    extract_main_text,
    train_extractor,
)
from tallylake.llm.html_layouts import generate_synthetic_pages
from tallylake.llm.tables import read_corpus_table
from tests.compare import collect_rows
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import create_df

# Hand-written page templates. {0} to {3} are placeholders for the main text, and {other} for boilerplate prose.
LAYOUTS = {
    "semantic": """<header><h1><a href="/">Site</a></h1></header><div id="cookieConsent"><p>{other}</p></div>
        <main><article><h1>{0}</h1><p>{1}</p><aside><p>{other}</p></aside><div class="ad">{other}</div><p>{2}<p>{3}
        </article><section id="comments"><article><p>{other} {other}</p></article></section></main>
        <footer>{other}</footer>""",
    "named boxes": """<div id="top" class="navbar"><a href="/a">One</a> <a href="/b">Two</a></div>
        <div class="wrapper with-sidebar"><div class="post"><h2>{0}</h2><div class="entry-content"><p>{1}</p>
        <ul><li>{2}<li>{3}</ul></div><div class="comments"><div class="comment"><p>{other} {other}</p></div></div></div>
        <div class="sidebar"><p>{other}</p></div></div><form><p>{other}</p><button>Send</button></form>""",
    "boxes for paragraphs": """<div id="header">Site</div><div class="cookie-notice">{other}</div>
        <div id="content"><h1>{0}</h1><div>{1}</div><div>{2}</div><div>{3}</div></div>
        <div id="comments"><p>{other}</p><p>{other}</p></div><div id="footer">Imprint</div>""",
    "a link as paragraph": """<nav><a href="/">Home</a></nav>
        <article><h1>{0}</h1><p>{1}</p><p><a href="/x">{2}</a></p><p class="lead">{3}</p></article>""",
    "nameless boxes": """<div><a href="/a">One</a> | <a href="/b">Two</a> | <a href="/c">Three</a></div>
        <div><h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p></div><div>&copy; Site <a href="/d">Imprint</a></div>""",
}


def blocks(html: str) -> list[str]:
    return [node.text for node in parse_html(html) if node.text]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a <b>b</b>c\n\t d<br>e<p>f", ["a bc d e", "f"]),
        ("<div>a<p>b</p>c<hr>d</div></div></p>e", ["a", "b", "c", "d", "e"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9; &copy &unknown; 1 < 2",
            ["<p> &amp; éé © &unknown; 1 < 2"],
        ),
        (
            '<script>"</p>"</script><STYLE>p{}</STYLE><title>t</title>a<!-- <p>b --><img alt="x>y">c',
            ["ac"],
        ),
        (
            "<p hidden>a<p>b <span style='display: none'>c <span>d</span> e</span>f<svg><text>g</text></svg>",
            ["b f"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul>",
            ["a", "b", "c", "d", "e"],
        ),
        ("a<script>never closed", ["a"]),
        ("a<!-- never closed", ["a"]),
        ("a <p class='cut", ["a"]),
        pytest.param(
            "&#" + "9" * 5000 + ";",
            ["\N{REPLACEMENT CHARACTER}"],
            id="overlong reference",
        ),
        pytest.param(
            "<div>" * 50_000 + "deep" + "</b>" * 50_000, ["deep"], id="deep nesting"
        ),
    ],
)
def test_parses_text_blocks(html, expected):
    assert blocks(html) == expected


def test_extracts_sample_articles_exactly(spark, sample_dir):
    def get_article_text(html):
        parts = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", " ", part)).split())
                    for part in parts
                ),
            )
        )

    pages = collect_rows(read_corpus_table(spark, sample_dir, "pages"))
    expected = {
        (page_id, url, get_article_text(html), len(get_article_text(html)))
        for page_id, url, html in pages
    }
    assert set(collect_rows(queries.page_texts(spark, sample_dir))) == expected


def test_keeps_main_text_and_removes_boilerplate_on_held_out_layouts(spark):
    held_out_df = generate_synthetic_pages(spark, NUM_SYNTHETIC_PAGES + 400).exceptAll(
        generate_synthetic_pages(spark, NUM_SYNTHETIC_PAGES)
    )
    rows = extract_main_text(
        held_out_df.withColumn("wanted", col("text")), default_extractor(spark)
    ).collect()
    correct_chars = sum(
        len(block)
        for row in rows
        for block in set(row.text.split("\n\n")) & set(row.wanted.split("\n\n"))
    )
    for column in ("text", "wanted"):
        assert correct_chars >= 0.96 * sum(
            len(row[column].replace("\n", "")) for row in rows
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_hand_written_layouts(spark, layout):
    rng = Random(1)
    main_blocks = [random_text(rng, count) for count in (5, 70, 1, 40)]
    page = LAYOUTS[layout].format(*main_blocks, other=random_text(rng, 60))
    assert default_extractor(spark).main_texts([page]) == ["\n\n".join(main_blocks)]


def test_handles_edge_case_pages(spark):
    paragraphs = [random_text(Random(seed), 20) for seed in range(20_000)]
    long_page = (
        f"<nav><a href=x>Home</a></nav><article><p>{'<p>'.join(paragraphs)}</article>"
    )
    expected = [
        (None, ""),
        ("", ""),
        ("<html></html>", ""),
        ("<nav><a href=x>Home</a></nav>", ""),
    ] * 2
    expected.append((long_page, "\n\n".join(paragraphs)))
    pages = with_conflicting_columns(
        create_df(spark, expected, "html string, wanted string"), "text"
    )
    extracted = extract_main_text(pages, default_extractor(spark))
    assert (
        extracted.filter("text = wanted").count() == len(expected)
        and extracted.columns == pages.columns
    )
    assert extract_main_text(pages.limit(0), default_extractor(spark)).collect() == []


def test_learns_site_specific_class_names_from_labelled_pages(spark):
    rng = Random(2)

    def make_page():
        main_text = random_text(rng, rng.randint(5, 50))
        boilerplate = random_text(rng, rng.randint(5, 50))
        divs = [
            f'<div class="lesestoff"><p>{main_text}</div>',
            f'<div class="beiwerk"><p>{boilerplate}</div>',
        ]
        return "".join(rng.sample(divs, 2)), main_text

    labelled = create_df(
        spark,
        [*(make_page() for _ in range(40)), (None, "x"), ("x", None)],
        "html string, text string",
    )
    held_out_pages, expected = zip(*(make_page() for _ in range(20)))
    assert train_extractor(labelled, trees=2, depth=2).main_texts(
        list(held_out_pages)
    ) == list(expected)
    with pytest.raises(ValueError, match="too few"):
        train_extractor(labelled.limit(0))


def test_exported_trees_reproduce_training_labels(spark):
    grid = [
        ([float(x), float(y)], float(x > 2 and y < 6))
        for x in range(10)
        for y in range(10)
    ]
    trees = fit_trees(
        create_df(spark, grid, "features array<double>, label double"), trees=3, depth=2
    )
    assert (trees.margins(np.array([point for point, _ in grid])) > 0).tolist() == [
        label == 1 for _, label in grid
    ]
