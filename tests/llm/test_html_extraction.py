"""Tests for HTML main-content extraction. All pages and reader comments are synthetic."""

import html
import re
import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlab.llm import queries
from rosterlab.llm.decision_tree import Split, fit_tree, predict
from rosterlab.llm.html_blocks import split_page
from rosterlab.llm.html_examples import generate_example_pages
from rosterlab.llm.html_extraction import (
    examples,
    extract_text,
    label_blocks,
    train_classifier,
)
from rosterlab.llm.html_tags import parse_attributes
from tests.llm.corpora import (
    documents,
    keeps_extra_columns,
    generate_prose,
    collect_dicts,
)
from tests.llm.labelled_pages import FURTHER_PAGES, LABELLED_PAGES

ONE = generate_prose(1, 60)
TWO = generate_prose(2, 35)
CHATTER = generate_prose(3, 150)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">All news</a></ul>'
ARTICLE_HTML = (
    f'<h1>The title</h1><p>{ONE}</p><p>Yes.</p><p>See <a href="/x">this</a>, {TWO}</p>'
)
ARTICLE_TEXT = f"The title\n\n{ONE}\n\nYes.\n\nSee this, {TWO}"
PARAGRAPHS = [generate_prose(4, 60), generate_prose(5, 40), generate_prose(6, 50)]
FULL_ARTICLE_TEXT = "\n\n".join(["The title", *PARAGRAPHS])


def parts(*templates):
    return "".join(
        template.format(text) for template, text in zip(templates * 3, PARAGRAPHS)
    )


PLAIN = parts("<p>{}</p>")
COMMENT = f"<p>{CHATTER}</p><p>{TWO}</p>"
NAMED_SECTIONS = [
    f'<section id="{name}"><p>{{}}</p></section>'
    for name in ("discussion", "related-work", "binary-search")
]
FULL_ARTICLES = [
    f"<h1>The title</h1>{parts('<section><p>{}</p></section>')}",
    f"<div>{MENU}</div><h1>The title</h1>{parts('<section>{}</section>')}{MENU}",
    f"<div><h1>The title</h1>{parts('<div>{}</div>')}</div>",
    f'<article class="post comments-open"><h2>The title</h2>{PLAIN}</article>',
    f'<div class="content-sidebar-wrap"><article><h2>The title</h2>{PLAIN}</article></div>',
    f'<div class="content-sidebar-wrap"><div><h2>The title</h2>{PLAIN}</div>{MENU}</div>',
    f"<article><h1>The title</h1>{parts(*NAMED_SECTIONS)}</article>",
    f"<article><h1>The title</h1>{PLAIN}<article>{COMMENT}</article></article>",
    f'<article><h1>The title</h1>{PLAIN}<ol class="commentlist"><li>{COMMENT}</ol></article>',
    f'<div><h1>The title</h1>{PLAIN}<div id="disqus_thread">{COMMENT}</div></div>',
]
SPLIT_ARTICLES = [
    '<div class="post-top"><h1>The title</h1><p>{}</div><div class="copy"><p>{}<p>{}</div>',
    '<div class="post-header"><h1>The title</h1><p>{}</div><div class="post-body"><p>{}<p>{}</div>',
    '<article><h1>The title</h1><p>{}</article><div class="entry-content"><p>{}<p>{}</div>',
    '<main><div class="lead"><h1>The title</h1><p>{}<p>{}</div><div><p>{}</div></main>',
    '<h1>The title</h1><div class="post-top"><p>{}<p>{}</div><div class="post-bottom"><p>{}</div>',
    "<div><div><h1>The title</h1></div><div><div>{}</div></div><div>{}</div><div>{}</div></div>",
    "<section><h1>The title</h1><p>{}<p>{}</section><section><p>{}</section>",
    "<table><tr><td><h1>The title</h1><tr><td>{}<tr><td>{}<tr><td>{}</table>",
    "<article><h1>The title</h1><article>{}</article><article>{}</article><p>{}</article>",
]
FULL_ARTICLES += [
    f"{MENU}{page.format(*PARAGRAPHS)}<footer>End</footer>" for page in SPLIT_ARTICLES
]
BOILERPLATE_SNIPPETS = [
    '<span class="advertisement">Buy a new one today</span><ins class="adsbygoogle">Or two</ins>',
    f"<cookie-banner>We use cookies, {TWO}</cookie-banner>",
    f"<comment-list>{COMMENT}</comment-list><site-footer>{TWO}</site-footer>",
    f'<div itemprop="comment">{COMMENT}</div>',
    f'<div aria-label="Advertisement"><p>{TWO}</div><section aria-label="Comments">{COMMENT}',
]
FULL_ARTICLES += [
    f"<main><h1>The title</h1>{PLAIN}{snippet}</main>"
    for snippet in BOILERPLATE_SNIPPETS
]

CHINESE = "河边的小镇今天早上开始修建一座新的桥梁。" * 4
THAI = "เมืองริมแม่น้ำเริ่มสร้างสะพานใหม่" * 5
TEXT_WITH_HEADINGS = f"The title\n\n{ONE}\n\nNext part\n\n{TWO}"

PAGES = {
    **dict.fromkeys(FULL_ARTICLES, FULL_ARTICLE_TEXT),
    **{
        f'{MENU}<div>{text}</div><div>{text}<a href="/x">{text[:2]}</a></div>{MENU}': (
            f"{text}\n\n{text}{text[:2]}"
        )
        for text in (CHINESE, THAI)
    },
    f"""<div><h1>The title</h1><p>{ONE}</p><section><header><h2>Next part</h2></header>
        <p>{TWO}</section></div><footer>End</footer>""": TEXT_WITH_HEADINGS,
    f"""<div><h1 class="page-header">The title</h1><p>{ONE}</p>
        <h2 class="section-header">Next part</h2><p>{TWO}</div><footer>End</footer>""": TEXT_WITH_HEADINGS,
    f"""<article><p>{ONE}<blockquote><p>{TWO}<footer>A poet</footer></blockquote>
        <footer>Filed under news</footer></article>""": f"{ONE}\n\n{TWO}\n\nA poet",
    f"""<article><div>{ONE} <relative-time>today</relative-time> x = 1
        <span class="comment"># one</span></div></article>""": f"{ONE} today x = 1 # one",
    f"""<header><h1>Site</h1><p>{TWO}!</p></header><nav>{MENU}</nav><main><article>{ARTICLE_HTML}
        <footer>Filed under news</footer></article>
        <section id="comments"><article><p>{CHATTER}</p></article></section></main>
        <aside><p>{CHATTER}</p></aside><footer>&copy; Site</footer>""": ARTICLE_TEXT,
    f"""<body class="has-sidebar"><div class="cookieBanner"><p>We use cookies, {TWO}</p></div>
        <div class="layout-with-sidebar"><div class="post">{ARTICLE_HTML}
        <div class="ad-slot">Buy</div></div><div id="sidebar">{MENU}</div></div>""": ARTICLE_TEXT,
    f"""<div>{MENU}</div><div>{ARTICLE_HTML}</div>
        <div><p>{TWO}?</p></div><div>Imprint and terms</div>""": ARTICLE_TEXT,
    f"<form><table><tr><td>{MENU}<td>{ARTICLE_HTML}</table></form>": ARTICLE_TEXT,
    f"""<article><header><h1>Head</h1></header><p>{ONE}<ul><li>first<li>second</ul>
        <form><label>Your mail</label><input></form><p hidden>unseen</p><blockquote>
        <p>{TWO}</blockquote></article>""": f"Head\n\n{ONE}\n\nfirst\n\nsecond\n\n{TWO}",
    """<title>T</title><style>p{}</style><script>x = "</p><p>no";</script><!-- <p>no</p> -->
        <article><P>a &amp;amp; &lt;b&gt;\n\t caf&eacute; &#233;&#xE9; un<b>bro</b>ken<br>next
        <p><i>open<p>1 < 2</i></div>""": "a &amp; <b> café éé unbroken next\n\nopen\n\n1 < 2",
    f"<article>{f'<p>{TWO}' * 5000}</article>": "\n\n".join([TWO] * 5000),
    f"{'<div><b>' * 20_000}<p>{ONE}": ONE,
    f"<article><p hidden>no<p>{ONE}<ul><li hidden><ul><li>no</ul><li>yes</ul>": f"{ONE}\n\nyes",
    f"""<article><p style="DISPLAY: None">no</p><p style="visibility:hidden">no</p>
        <span hidden><div>no</span><p style="backface-visibility:hidden">{ONE}""": ONE,
    f"""<article class="post tag-social category-search has-comments">{ARTICLE_HTML}</article>
        <div class="comments"><p>{CHATTER}</p></div>""": ARTICLE_TEXT,
    f'<form><nav>{MENU}</nav><div class="post"><h2>Head</h2><p>{ONE}</form>': f"Head\n\n{ONE}",
    f'<article>{ARTICLE_HTML}<p><a href="/the/download/was/cut': ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<!-- never closed <p>{CHATTER}</p>": ARTICLE_TEXT,
    f"<nav>{MENU}</nav><footer>Only this</footer>": "",
    ONE: ONE,
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_classifier(label_blocks(examples(spark)))


def test_extracts_text_from_varied_layouts_and_malformed_html(spark, tree):
    pages = [*PAGES, ONE]
    pages_df = documents(spark, [(None, "an older text")] * len(pages), html=pages)
    result = collect_dicts(extract_text(pages_df, tree))
    assert len(result) == len(pages) and keeps_extra_columns(result)
    for row in result:
        assert row["text"] == PAGES[row["html"]], row["html"][:100]
    assert extract_text(documents(spark, [], html=[]), tree).collect() == []


def test_extracts_text_from_non_utf8_page(spark, tree):
    pages_df = spark.createDataFrame(
        pa.table({"raw": [f"<p>{ONE} café".encode("latin-1")]})
    )
    extracted_df = extract_text(pages_df.selectExpr("string(raw) AS html"), tree)
    assert extracted_df.select("text").collect() == [(f"{ONE} caf\ufffd",)]


MARKUP_FRAGMENTS = "<p> </p> <div> </div> <a href> </a> <li> <svg> <td> <h1> <![ <! <? &# 9 x < > &".split()


@settings(max_examples=300, database=None)
@given(
    st.lists(st.sampled_from([*MARKUP_FRAGMENTS, " ", "9" * 5000]), max_size=20).map(
        "".join
    )
)
def test_blocks_are_non_empty_with_normalized_whitespace(page):
    assert all(
        block["text"] == " ".join(block["text"].split()) != ""
        for block in split_page(page)
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("""<p title="a > b" lang='>'>one<p class=it's>two""", ["one", "two"]),
        ("<script>if (a<b) '<!--'</SCRIPT >one<style></styles>no", ["one"]),
        ("<svg/>one <script src='x'/>two<textarea><p>no</textarea>", ["one two"]),
        ("<!-->a<!--->b<!-- > -- --!>c<![CDATA[no]]><?xml no?></ no>d", ["abcd"]),
        ("1 <2 & 3 < 4 &#0000000065;", ["1 <2 & 3 < 4 A"]),
    ],
)
def test_detects_markup_boundaries(page, texts):
    assert [block["text"] for block in split_page(page)] == texts


def test_parses_quoted_and_unquoted_attributes():
    attributes = parse_attributes(""" ID = "a b" class='c' id=d hidden href=/e/""")
    assert attributes == {"id": "a b", "class": "c", "hidden": "", "href": "/e/"}


@pytest.mark.parametrize(
    "unclosed", ["<a ", "<a b='>' ", '<a b="', "<!--", "</", "<?", "<title>"]
)
def test_parses_unclosed_markup_in_linear_time(unclosed):
    start = time.process_time()
    assert [block["text"] for block in split_page("one" + unclosed * 100_000)] == [
        "one"
    ]
    assert time.process_time() - start < 5


def test_accuracy_on_held_out_pages(spark, tree):
    pages, texts = zip(*generate_example_pages(150, seed=1))
    blocks_df = label_blocks(
        spark.createDataFrame(pa.table({"html": pages, "text": texts}))
    )
    assert (
        blocks_df.filter(predict(tree, blocks_df) == blocks_df.is_main).count()
        > 0.97 * blocks_df.count()
    )


def build_labelled_blocks(spark, pages_by_name):
    pages = list(pages_by_name.values())
    blocks_per_page = ([block["text"] for block in split_page(page)] for page in pages)
    texts = [
        "\n\n".join(text for text in blocks if text[0] == "+")
        for blocks in blocks_per_page
    ]
    return label_blocks(spark.createDataFrame(pa.table({"html": pages, "text": texts})))


def precision_and_recall(tree, blocks_df):
    predicted_main, is_main = np.array(
        blocks_df.select(predict(tree, blocks_df), "is_main").collect()
    ).T
    return is_main[predicted_main].mean(), predicted_main[is_main].mean()


@pytest.mark.parametrize("pages", [LABELLED_PAGES, FURTHER_PAGES])
def test_precision_and_recall_on_hand_labelled_pages(spark, tree, pages):
    assert min(precision_and_recall(tree, build_labelled_blocks(spark, pages))) >= 0.95


def test_classifier_relies_on_word_count_and_link_density_features(spark, tree):
    def list_features(node):
        is_leaf = isinstance(node, bool)
        return (
            []
            if is_leaf
            else [node.feature, *list_features(node.low), *list_features(node.high)]
        )

    labelled_df = build_labelled_blocks(spark, LABELLED_PAGES)
    text_features = [
        name
        for name in labelled_df.columns
        if name.endswith(("n_words", "link_density"))
    ]
    markup_only_tree = train_classifier(
        label_blocks(examples(spark)).drop(*text_features)
    )

    assert min(precision_and_recall(markup_only_tree, labelled_df)) < 0.93
    assert tree.feature in text_features and set(text_features) <= set(
        list_features(tree)
    )
    assert 2 * sum(name in text_features for name in list_features(tree)) > len(
        list_features(tree)
    )


def test_fit_tree_splits_on_informative_feature():
    feature_matrix = np.array([[5, 1], [4, 2], [5, 8], [4, 9]], float)
    labels = np.array([False, False, True, True])
    assert fit_tree("ab", feature_matrix, labels, 3, 1) == Split("b", 5.0, False, True)


def test_page_texts_query_matches_reference_on_sample_pages(spark, data_dir):
    def extract_article_text(page):
        inner_html = "".join(
            re.findall("<article>(.*)</article>", page or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    expected = [
        (row["page_id"], row["url"], text, len(text))
        for row in pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
        for text in [extract_article_text(row["html"])]
    ]
    assert sorted(map(tuple, queries.page_texts(spark, data_dir).collect())) == sorted(
        expected
    )
