"""Column expressions and small helpers on rows the tests build."""

# Names, bylines, URLs and texts in the rows built here are made up for the tests.

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import parse_post_date, strip_ws, url_host
from ledgerlens.operators.articles import parse_iso_timestamp
from ledgerlens.operators.extract import absolute_url
from ledgerlens.sources.exports import camel_case, export_name


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_post_date_formats(spark):
    got = _one(spark, parse_post_date,
               ["Mar 7, 2025", "7 Mar 2025", "Mar  11, 2026", " Jan 13, 2025 ", "Feb 30, 2025",
                "mar 7, 2025", "March 7, 2025", "", None, "Mar 7,2025"])
    mid = dt.datetime
    assert got == [mid(2025, 3, 7), mid(2025, 3, 7), mid(2026, 3, 11), mid(2025, 1, 13), None,
                   None, None, None, None, None]


def test_iso_timestamps(spark):
    got = _one(spark, parse_iso_timestamp,
               ["2026-05-26T06:35:26Z", "2026-05-26", "2026-05-26T06:35:26.25", "yesterday",
                "2026-02-30", None])
    assert got == [dt.datetime(2026, 5, 26, 6, 35, 26), dt.datetime(2026, 5, 26),
                   dt.datetime(2026, 5, 26, 6, 35, 26, 250000), None, None, None]


def test_strip_and_host(spark):
    assert _one(spark, strip_ws, ["\n a b ", "   ", None]) == ["a b", "", None]
    assert _one(spark, url_host, ["https://Wire.example/a?b#c", "http://x.example", "no-scheme",
                                  "https://h.example#frag"]) == [
        "wire.example", "x.example", None, "h.example"]


def test_absolute_urls(spark):
    df = spark.createDataFrame(
        [("https://n.example/archive?page=1", "/p/day-1"),
         ("https://n.example/archive?page=1", "https://other.example/p/x"),
         ("https://n.example/a/b", "c"),
         ("https://n.example/a/b", "//cdn.example/x"),
         ("https://n.example/a/b", "?page=2")], "base string, href string")
    got = [r[0] for r in df.select(absolute_url(F.col("base"), F.col("href"))).collect()]
    assert got == ["https://n.example/p/day-1", "https://other.example/p/x",
                   "https://n.example/a/c", "https://cdn.example/x", "https://n.example/a/b?page=2"]


def test_export_names():
    assert camel_case("item_what_happened") == "itemWhatHappened"
    assert camel_case("id") == "id"
    assert export_name("story_view") == "story"
    assert export_name("entities") == "entities"
