"""Tests for main text extraction on hand-written pages with synthetic content, unseen during training."""

from itertools import product
from random import Random

import numpy as np
import pytest

from quayside.llm.pages.dom import parse_pages
from quayside.llm.pages.extraction import (
    bootstrap_extractor,
    decode,
    extract_main_text,
    train_extractor,
)
from quayside.llm.pages.layouts import MAIN_ATTRIBUTE, generate_labelled_layouts
from tests.llm.support import prose, with_conflicting_columns

_random = Random(1)
TITLE, FIRST, SECOND, OTHER = (
    prose(_random, word_count) for word_count in (6, 70, 40, 30)
)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
MENU_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a></li>'
        for word in "home news sport about".split()
    )
    + "</ul>"
)

PAGES = {
    "landmarks": f"""<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <aside><p>{OTHER}</p></aside></main><footer><p>{OTHER}</p></footer>""",
    "names": f"""<div id="top-menu">{MENU_HTML}</div><div class="cookie-notice">{OTHER}<button>OK</button></div>
        <div class="wrap"><div class="postContent">{ARTICLE_HTML}</div><div class="sidebar"><p>{OTHER}</p></div></div>""",
    "no names": f"<div>{MENU_HTML}</div><div class='x7'><div class='k2'>{ARTICLE_HTML}</div></div><div>&copy; 2024 Site</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2><a href=/>Imprint</a></table>",
    "long comments": f"<article>{ARTICLE_HTML}</article><div id=comments>"
    + f"<div class=comment><p>{OTHER}</div>" * 12,
    "insets": f"""<article><h1>{TITLE}</h1><p>{FIRST}</p><div class="ad">{OTHER}</div><p>{SECOND}</p>
        <form><p>Get our letter.</p><input></form><section class="comments"><p>{OTHER}</p></section></article>""",
    "bare": ARTICLE_HTML,
    "one form": f"<form>{MENU_HTML}<div class=content>{ARTICLE_HTML}</div><div class=foot>{OTHER}</div></form>",
    "misleading names": f"<div class='layout sidebar-right'>{MENU_HTML}<article>{ARTICLE_HTML}</article><aside>{OTHER}</aside>",
    "glued names": f"{MENU_HTML}<div class=maincontent>{ARTICLE_HTML}<div class=usercomments><p>{OTHER}</p></div></div>",
}


def table(spark, html_pages):
    return spark.createDataFrame(
        list(enumerate(html_pages)), "page_id LONG, html STRING"
    ).coalesce(3)


def blocks(html):
    return [text for text in parse_pages([html]).text if text]


@pytest.fixture(scope="module")
def extractor(spark):
    rng = Random(2)
    return bootstrap_extractor(
        table(spark, [f"<p>{prose(rng, rng.randint(1, 90))}" for _ in range(100)])
    )


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(extractor, layout):
    assert extractor.main_texts([f"<html><body>{PAGES[layout]}</body></html>"]) == [
        f"{TITLE}\n{FIRST}\n{SECOND}"
    ]


def test_precision_and_recall_on_held_out_layouts(extractor):
    rng = Random(3)
    pages = generate_labelled_layouts(
        [prose(rng, rng.randint(1, 90), "fr") for _ in range(300)], 300, seed=9
    )
    correct_chars = extracted_chars = expected_chars = 0
    for page, text in zip(pages, extractor.main_texts(pages)):
        forest = parse_pages([page])
        main_blocks = {
            block
            for block, attributes in zip(forest.text, forest.attributes)
            if MAIN_ATTRIBUTE in attributes
        }
        lines = set(text.split("\n"))
        correct_chars += len("".join(main_blocks & lines))
        extracted_chars = extracted_chars + len("".join(lines))
        expected_chars = expected_chars + len("".join(main_blocks))
    assert (
        correct_chars / extracted_chars > 0.95 and correct_chars / expected_chars > 0.95
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#233;&#x41; &lt;i&gt; &am\n\t<b>c</b>d<br>e</p>",
            ["a &amp; b éA <i> &am cd e"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<P>one<p>two<ul><li>three<li>four</ul>five</p>six</div>",
            ["one", "two", "three", "four", "five", "six"],
        ),
        (
            "<p>a <button><div>no</div></button>b<svg/> c<noscript><p>no</noscript></p>",
            ["a b c"],
        ),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;<a href='cut off", ["\ufffd A"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(html, expected):
    assert blocks(html) == expected


def test_decode_finds_highest_scoring_consistent_mask():
    forest = parse_pages(["<div><p>a</p><p>b</p></div><div>c<p></p></div>"])
    rng = np.random.default_rng(4)
    nodes = range(len(forest.parent))

    def is_consistent(mask):
        parents = {forest.parent[node] for node in nodes[1:] if mask[node]}
        return parents == {
            node for node in nodes if mask[node] and not forest.text[node]
        }

    valid_masks = [
        mask
        for mask in product([False, True], repeat=len(nodes))
        if is_consistent(mask)
    ]
    for logits in rng.normal(size=(100, len(nodes))):
        assert tuple(decode(forest, logits)) == max(valid_masks, key=logits.dot)


def test_handles_null_empty_duplicate_long_and_deeply_nested_pages(spark, extractor):
    long_html = "<article>" + f"<p>{FIRST}</p>" * 5000
    nested_html = "<div>" * 20_000 + f"<article>{ARTICLE_HTML}"
    pages = with_conflicting_columns(
        table(
            spark,
            [None, "", f"<nav>{MENU_HTML}</nav>", long_html, long_html, nested_html],
        ),
        "text",
    )
    expected = [
        "",
        "",
        "",
        *["\n".join([FIRST] * 5000)] * 2,
        f"{TITLE}\n{FIRST}\n{SECOND}",
    ]
    assert [
        row.text for row in sorted(extract_main_text(pages, extractor).collect())
    ] == expected


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    assert (
        extract_main_text(empty_df, bootstrap_extractor(empty_df, layouts=20)).collect()
        == []
    )


def test_custom_labels_determine_main_text(spark):
    def make_page(label_attribute):
        return f"<div class='post'><p>{FIRST}</p></div><div class='answers'><p {label_attribute}>{SECOND}</p></div>"

    assert train_extractor(table(spark, [make_page(MAIN_ATTRIBUTE), None])).main_texts(
        [make_page("")]
    ) == [SECOND]
    with pytest.raises(ValueError, match=MAIN_ATTRIBUTE):
        train_extractor(table(spark, [make_page("")]))
