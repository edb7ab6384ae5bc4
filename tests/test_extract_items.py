"""Item extraction from hand-written post pages (all text made up for the tests)."""

from ledgerlens.operators.articles import page_elements
from ledgerlens.operators.extract import extract_items

HEAD = ('<html><head><meta name="author" content="Sam Rivera"></head><body><article>'
        '<h1 class="post-title">Daily Brief: Day 7</h1><time>Mar 7, 2025</time>')
TAIL = "</article></body></html>"
MARKETS = "<h3><strong>🔥 In Markets News</strong></h3>"
COURTS = "<h3><strong>⚖️ In Courts News</strong></h3>"


def items(spark, *bodies):
    pages = spark.createDataFrame([(i + 1, HEAD + b + TAIL) for i, b in enumerate(bodies)],
                                  "page_id long, html string")
    rows = extract_items(page_elements(pages)).orderBy("page_id", "item_pos").collect()
    return [r.asDict() for r in rows]


def test_worked_post(spark):
    body = (MARKETS
            + '<h3 class="header-anchor-post">Harbor authority raises docking fees</h3>'
            + "<p><strong>What Happened:</strong><span>Fees rose by a tenth.</span>"
            + "<span>Ignored.</span></p>"
            + "<p>Why It Matters: Shipping will cost more.</p>"
            + '<pre><code>Source: <a href="https://wire.example.com/1">Example Wire</a></code></pre>'
            + '<h3 class="header-anchor-post">A long headline with no passages</h3>')
    (row,) = items(spark, body)
    assert {k: v for k, v in row.items() if k not in ("page_id", "item_pos")} == {
        "post_name": "Daily Brief: Day 7", "post_author": "Sam Rivera",
        "post_date": "Mar 7, 2025", "item_section_type": "🔥 In Markets News",
        "item_section": "Harbor authority raises docking fees",
        "item_what_happened": "Fees rose by a tenth.",
        "item_why_it_matters": "Shipping will cost more.",
        "source_name": "Example Wire", "source_url": "https://wire.example.com/1"}


def test_headline_of_exactly_twenty_characters_is_not_an_item(spark):
    body = (MARKETS + '<h3 class="header-anchor-post">Exactly twenty chars</h3>'
            + "<p>What Happened: Something long enough happened.</p>")
    assert items(spark, body) == []


def test_items_after_a_repeated_header_are_dropped(spark):
    item = ('<h3 class="header-anchor-post">{}</h3>'
            "<p>What Happened: A passage that is long enough.</p>")
    body = (MARKETS + item.format("First headline that is long")
            + COURTS + item.format("Second headline that is long")
            + MARKETS + item.format("Third headline that is long, lost")
            + "<h3><strong>📊 In Polling News</strong></h3>"
            + item.format("Fourth headline that is long"))
    got = [(r["item_section_type"], r["item_section"]) for r in items(spark, body)]
    assert got == [("🔥 In Markets News", "First headline that is long"),
                   ("⚖️ In Courts News", "Second headline that is long"),
                   ("📊 In Polling News", "Fourth headline that is long")]


def test_marker_headline_does_not_stop_the_previous_item(spark):
    body = (MARKETS
            + '<h3 class="header-anchor-post">First headline that is long</h3>'
            + "<p>What Happened: A passage that is long enough.</p>"
            + '<pre><code>Source: <a href="https://a.example/1">A</a></code></pre>'
            + '<h3 class="header-anchor-post">Second 🚨 headline, long one</h3>'
            + "<p>What Happened: Another passage long enough.</p>"
            + '<pre><code>Source: <a href="https://b.example/2">B</a></code></pre>')
    got = [(r["item_section"], r["source_name"], r["source_url"]) for r in items(spark, body)]
    assert got == [("First headline that is long", "B", "https://b.example/2"),
                   ("Second 🚨 headline, long one", "B", "https://b.example/2")]


def test_first_paragraph_source_wins_and_last_pre_source_wins(spark):
    p_sources = (MARKETS + '<h3 class="header-anchor-post">Paragraph sourced headline</h3>'
                 + "<p>What Happened: A passage that is long enough.</p>"
                 + '<p>Source: <a href="https://p.example/1">P1</a></p>'
                 + '<p>Source: <a href="https://p.example/2">P2</a></p>')
    pre_sources = (MARKETS + '<h3 class="header-anchor-post">Preformatted sourced headline</h3>'
                   + "<p>What Happened: A passage that is long enough.</p>"
                   + '<pre><code>Source: <a href="https://q.example/1">Q1</a></code></pre>'
                   + "<pre><code>Source: Q2 https://q.example/2</code></pre>")
    got = [(r["source_name"], r["source_url"]) for r in items(spark, p_sources, pre_sources)]
    assert got == [("P1", "https://p.example/1"), ("Q2", "https://q.example/2")]


def test_spanless_passage_of_ten_characters_is_not_taken(spark):
    body = (MARKETS + '<h3 class="header-anchor-post">Headline with a short passage</h3>'
            + "<p>What Happened: 0123456789</p>"
            + "<p>Why It Matters: This one is long enough.</p>")
    (row,) = items(spark, body)
    assert row["item_what_happened"] == "" and row["item_why_it_matters"] == "This one is long enough."


def test_page_without_headers_uses_headline_categories(spark):
    body = ('<h3 class="header-anchor-post"><strong>💡 Science</strong>'
            "Telescope finds a new comet</h3>"
            "<p>What Happened: <span>A comet was seen.</span></p>"
            '<p>Source: <a href="https://sky.example/1">Sky Wire</a></p>'
            '<h3 class="header-anchor-post">A second item without a category</h3>'
            "<p>Why It Matters: <b>no span here</b></p>")
    got = [(r["item_section_type"], r["item_section"], r["item_what_happened"],
             r["item_why_it_matters"], r["source_name"]) for r in items(spark, body)]
    assert got == [("💡 Science", "Telescope finds a new comet", "A comet was seen.", "",
                    "Sky Wire"),
                   ("", "A second item without a category", "", "no span here", "")]


def test_post_date_falls_back_to_dated_elements(spark):
    from ledgerlens.operators.extract import post_date

    pages = spark.createDataFrame([
        (1, '<div class="post-date"> 2025-03-07 </div><time>Mar 9, 2025</time>'),
        (2, '<div class="post-date">yesterday</div><span class="pub-date">x</span>'
            '<time> 12 June 2024 </time>'),
        (3, "<p>Posted 7  Mar 2025, updated Mar 8, 2025</p>"),
        (4, '<div class="post-date">soon</div>'),
    ], "page_id long, html string")
    got = {r["page_id"]: r["post_date"] for r in post_date(page_elements(pages)).collect()}
    assert got == {1: "Mar 9, 2025", 2: "12 June 2024", 3: "Mar 8, 2025", 4: None}
