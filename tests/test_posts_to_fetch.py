"""Planning the next crawl from archive pages (pages and stories are made up for the test)."""

from pyspark.sql import functions as F

from ledgerlens.operators.articles import page_elements
from ledgerlens.operators.extract import SERIES, posts_to_fetch

FIRST = f"""<body><a href="/p/one">{SERIES}: Day 1</a><a href="/p/one">{SERIES.upper()}: DAY 1</a>
<article><a href="two">{SERIES}: Day 2</a></article><a href="/archive/no">{SERIES}: Day 9</a>
<a href="/p/other">Something else</a><a href="">{SERIES}: Day 3</a></body>"""
SECOND = f"""<body><a href="https://n.example/archive/three">{SERIES}: <b>Day 3</b></a>
<a href="https://n.example/x">{SERIES}: Day 4</a></body>"""


def test_states_and_counts(spark):
    attempts = spark.createDataFrame([
        (1, "https://n.example/archive", FIRST, None), (2, "https://n.example/older", SECOND, None),
        (3, "https://n.example/p/one", "<p>", None), (4, "https://n.example/two", None, "timeout"),
    ], "capture_id bigint, url string, html string, error string")
    story = spark.createDataFrame([(f"{SERIES}: Day 1",), (f"{SERIES}: day 1",), (None,)],
                                  "post_name string")
    archives = page_elements(attempts.filter(F.col("capture_id") <= 2), id_col="capture_id")
    found = posts_to_fetch(archives, attempts, story).collect()
    assert sorted(map(tuple, found)) == [
        ("https://n.example/archive/three", 1, "untried", None, 0),
        ("https://n.example/p/one", 1, "captured", None, 2),
        ("https://n.example/two", 1, "failed", "timeout", 0)]
