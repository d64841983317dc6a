import itertools
import random
import re
from html import unescape

import numpy as np
import pytest

from tests.llm.support import index_by_key, prose, sample_data_dir, table
from thawline.llm import dom
from thawline.llm.extraction import decode, extract_main_text, train_extractor
from thawline.llm.layouts import generate_training_pages
from thawline.llm.queries import read_corpus_table

PAGES_SCHEMA = "page_id long, url string, html string"
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a><li><a href='/c'>Contact</a></ul>"
# Synthetic layouts held out from training. {0} is the title, {1} to {3} the article, {4} and {5} boilerplate text.
LAYOUTS = [
    "<header><h1>The Site</h1>{menu}</header><div class='cookie-banner'><p>{4}</p><button>OK</button></div><main>"
    "<article><header><h1>{0}</h1></header><p>{1}</p><div class='adSlot'>{5}</div><p>{2}<p>{3}</article>"
    "<section id=comments><article><p>{4}</p></article><article><p>{5}</p></article></section></main>"
    "<aside><p>{5}</p></aside><footer>{4}</footer>",
    "<div id='page' class='has-sidebar'><div id='top-menu'>{menu}</div><div class='post-content'><h1>{0}</h1><p>{1}</p>"
    "<ul><li>{2}</li></ul><p style='display: none'>{4}</p><blockquote>{3}</blockquote><form><p>{5}</p></form></div>"
    "<div class='sidebar'><h3>More</h3><p>{4}</p></div><div class='site-footer'>{5}</div></div>",
    "<div class='x1'>{menu}</div><div class='x2'><div class='x3'><h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p></div>"
    "<div class='x4'>{menu}</div></div><div class='x5'>All rights reserved. <a href='/t'>Terms</a></div>",
    "<table><tr><td>{menu}</td><td><h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p></td></tr></table>",
]


@pytest.fixture(scope="module")
def forest(spark):
    return train_extractor(
        generate_training_pages(
            read_corpus_table(spark, sample_data_dir("sf0.001"), "pages")
        )
    )


def test_parse_decodes_entities_and_splits_text_into_blocks():
    html = """<!DOCTYPE html><title>no</title><script>var t = "</p>";</script><!-- <p>no</p> --><svg/>
        <P title="a > b">Fish &amp;amp; <b>chi</b>ps&nbsp;&#233;\n 1 < 2<br>next</i></div><li>a<li>b<a href="cut"""
    assert dom.parse([html]).texts == ["Fish &amp; chips é 1 < 2", "next", "a", "b"]


def test_decode_returns_highest_scoring_consistent_labels():
    parent = np.array([0, 0, 1, 1, 3, 0, 5, 5])
    depth = np.array([0, 1, 2, 2, 3, 1, 2, 2])
    consistent_labels = [
        np.array(labels)
        for labels in itertools.product([False, True], repeat=len(parent))
        if all(
            labels[parent_idx]
            == any(labels[i] for i in range(1, len(parent)) if parent[i] == parent_idx)
            for parent_idx in parent
        )
    ]
    for log_odds in np.random.default_rng(16).normal(size=(200, len(parent))):
        assert (
            decode(parent, depth, log_odds).tolist()
            == max(consistent_labels, key=log_odds.dot).tolist()
        )


def test_extracts_article_text_from_unseen_sample_pages(spark, forest):
    pages_df = read_corpus_table(spark, sample_data_dir("sf0.1"), "pages")
    actual = index_by_key(extract_main_text(pages_df, forest), "page_id")
    is_correct = []
    for page in pages_df.collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        is_correct.append(
            actual[page.page_id].text
            == "\n".join(" ".join(unescape(b).split()) for b in blocks if b.strip())
        )
    assert np.mean(is_correct) >= 0.995


def test_handles_edge_case_pages(spark, forest):
    paragraphs = [prose(random.Random(seed), 60) for seed in range(3000)]
    htmls = [
        None,
        "",
        "<",
        "<script>never closed",
        "<div>" * 5000,
        f"<article><p>{'<p>'.join(paragraphs)}",
    ]
    rows = [(page_id, None, html) for page_id, html in enumerate(htmls)]
    actual = index_by_key(
        extract_main_text(
            table(spark, [*rows, rows[-1], (None, "no id", "")], PAGES_SCHEMA), forest
        ),
        "page_id",
    )
    assert sorted(actual) == list(range(6))
    assert [actual[page_id].text for page_id in (0, 1, 3, 4, 5)] == [
        "",
        "",
        "",
        "",
        "\n".join(paragraphs),
    ]


def test_empty_input_generates_training_pages_but_extracts_no_text(spark, forest):
    assert (
        generate_training_pages(table(spark, [], PAGES_SCHEMA), n_layouts=3).count()
        == 3
    )
    assert extract_main_text(table(spark, [], PAGES_SCHEMA), forest).collect() == []
