"""Headlines beside the text's container, repeated rows and badly nested pages. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from runalerts.llm import tag_paths

STORY = "<p>The river rose, slowly, all night.</p><p>By noon, the bridge was gone.</p>"
SAID = "The river rose, slowly, all night.\n\nBy noon, the bridge was gone."


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_a_headline_beside_the_text_is_kept(tag):
    around = "<div class='ad'><h1>Buy, now.</h1></div><nav><h1>Site</h1></nav>"
    after = "<div class='comments'><h1>Said</h1><div><p>I saw it, too.</p></div></div>"
    page = f"<body>{around}<{tag}><h1>Flood</h1><div>{STORY}</div>{after}</{tag}></body>"
    assert tag_paths.main_text(page) == f"Flood\n\n{SAID}"


def test_text_between_the_article_and_its_container_is_kept():
    page = f"<main><h1>Flood</h1><article><h2>A night</h2><p>In short, it rained.</p><div><section>{STORY}</section></div></article></main>"
    assert tag_paths.main_text(page) == f"Flood\n\nA night\n\nIn short, it rained.\n\n{SAID}"


def test_repeated_rows_and_odd_pages(spark):
    pages = [f"<article>{STORY}</article>"] * 3 + [None, "", "<p>", "</p></div>", "<a href='/'>Home</a>"]
    got = spark.createDataFrame([(p, "x") for p in pages], "html string, text string").select(tag_paths.extract(F.col("html")).alias("t"))
    assert [r.t for r in got.collect()] == [SAID] * 3 + [""] * 5


def test_thousands_of_unclosed_tags_take_seconds():
    begun = time.process_time()
    text = tag_paths.main_text("<div class='x'>Some text, here.</i>" * 60_000)
    assert time.process_time() - begun < 20 and text.count("Some text") == 60_000
