"""Page rules on small pages written for the tests."""

import datetime

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlens.functions.html import flatten_batches
from ledgerlens.operators.articles import (content_root, extract_articles, page_elements,
                                           summarize)
from ledgerlens.operators.extract import extract_items
from ledgerlens.operators.gazetteer import match_gazetteer


def _pages(spark, *html):
    return spark.createDataFrame(list(enumerate(html)), "capture_id bigint, html string")


def _elements(spark, html):
    return page_elements(_pages(spark, html), id_col="capture_id")


PARAGRAPH = "The council met on Monday and agreed on a new plan for the harbour. "


def test_article_without_head_tags_or_body_tag_keeps_its_text(spark):
    html = f"<p>{PARAGRAPH * 2}</p><p>It starts in <b>May</b>.</p>"
    row = extract_articles(_pages(spark, html)).first()
    assert row["title"] == "" and row["authors"] == ""
    assert row["body"] == f"{PARAGRAPH * 2}".strip() + "\n\nIt starts in May."
    assert row["summary"].startswith("The council met")


def test_article_metadata_body_and_summary(spark):
    html = ("<html><head><meta property='og:title' content='Harbour plan'>"
            "<meta name='author' content='Ada Moor'>"
            "<meta property='article:published_time' content='2025-03-07T10:00:00'></head>"
            f"<body><nav><a href='/'>Home</a></nav><article><p>{PARAGRAPH}</p>"
            "<p><a href='/more'>Related: another long story to read</a></p></article></body>")
    row = extract_articles(_pages(spark, html)).first()
    assert (row["title"], row["authors"]) == ("Harbour plan", "Ada Moor")
    assert row["publish_date"] == datetime.datetime(2025, 3, 7, 10)
    assert row["body"] == PARAGRAPH.strip() == row["summary"]


def test_link_far_above_its_text_counts(spark):
    deep = "<b>" * 1100 + PARAGRAPH + "</b>" * 1100
    row = extract_articles(_pages(spark, f"<body><p><a href='/x'>{deep}</a></p></body>")).first()
    assert row["body"] == ""


def test_body_is_implied(spark):
    elements = _elements(spark, "<title>T</title><div>text</div>")
    tags = [r["tag"] for r in elements.orderBy("pos").collect()]
    assert tags == ["#document", "title", "#text", "body", "div", "#text"]
    assert content_root(elements).first()["root_pos"] == 3


def test_items_of_an_inner_list_stay_inside_their_outer_item(spark):
    html = "<body><ul><li>a<ul><li>b<li>c</ul></li><li>d</ul></body>"
    rows = _elements(spark, html).filter(F.col("tag") == "li").orderBy("pos")
    assert [r["text"] for r in rows.collect()] == ["abc", "b", "c", "d"]


def test_category_inside_the_headline(spark):
    def item(category, headline, source):
        return (f"<h3 class='header-anchor-post'><strong>{category}</strong> {headline}</h3>"
                "<p>What Happened:&nbsp;Fees rose for all small boats.</p>"
                "<p>Why It Matters: Owners had planned without them.</p>"
                f"<code>Source: {source}&nbsp;(paywall)</code>")

    html = ("<body><article><h1 class='post-title'>Day 1</h1>"
            + item("💡 In Science News", "Harbour fees go up again", "Tide https://w.example/1")
            + item("📊 In Money News", "Banks close their last branches", "https://w.example/2")
            + "</article></body>")
    rows = extract_items(_elements(spark, html)).orderBy("item_pos").collect()
    assert [r["item_section_type"] for r in rows] == ["💡 In Science News", "📊 In Money News"]
    assert [r["item_section"] for r in rows] == ["Harbour fees go up again",
                                                 "Banks close their last branches"]
    assert {r["item_what_happened"] for r in rows} == {"Fees rose for all small boats."}
    assert {r["item_why_it_matters"] for r in rows} == {"Owners had planned without them."}
    assert [r["source_url"] for r in rows] == ["https://w.example/1", "https://w.example/2"]


def test_name_offsets_count_an_emoji_once(spark):
    story = spark.createDataFrame(
        [(1, "🔥 Acme and Zoë 🛡️ Acme", None, None, None, None)],
        "id bigint, item_what_happened string, item_section string, item_why_it_matters string, "
        "title string, body string")
    names = spark.createDataFrame([("Acme", "ORG"), ("Zoë", "PERSON")], "name string, label string")
    found = match_gazetteer(story, names).orderBy("start").collect()
    text = "🔥 Acme and Zoë 🛡️ Acme"
    assert [(r["start"], r["text"]) for r in found] == [
        (2, "Acme"), (text.index("Zoë"), "Zoë"), (text.rindex("Acme"), "Acme")]


def test_articles_are_never_gathered_for_a_join(spark):
    pages = _pages(spark, "<h1>Harbour</h1><p>The harbour opened. Ships came.</p>")
    found = extract_articles(pages)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_summary_keeps_the_best_sentences_in_text_order(spark):
    rows = spark.createDataFrame(
        [(1, "Harbour", "The sky. Ships left. A harbour for ships. It is.\n\nShips, ships! Rain."),
         (2, None, "It is. It was."), (3, "Harbour", None)], "page_id long, title string, body string")
    found = {r["page_id"]: r["summary"] for r in summarize(rows, n=2).collect()}
    assert found == {1: "A harbour for ships. Ships, ships!", 2: None, 3: None}


def test_long_pages_leave_in_small_batches():
    page = "<body>" + "<i>word</i>" * 9_000 + "</body>"
    pages = pa.record_batch({"page_id": [1, 2], "html": [page, None]})
    sizes = [b.num_rows for b in flatten_batches(iter([pages]))]
    assert sum(sizes) == 18_003 and max(sizes) <= 4_000
