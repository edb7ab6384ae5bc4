"""Rules checked on generated inputs against plain-Python versions of the same rules.

Each example is a list of values, checked in one Spark job.
"""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions import parse_post_date
from ledgerlens.operators.entities import STOP_WORDS, valid_name
from ledgerlens.operators.explore import window_distance
from ledgerlens.operators.extract import filter_post_titles

SETTINGS = settings(max_examples=6, deadline=None)
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", expr(F.col("v"))).orderBy("i").collect()]


title_parts = st.sampled_from(["Morning Ledger", "morning ledger", ":", " ", "Day", "day", "7",
                               "12", "Recap", "recording", "Weekly", "\t", "x"])


@SETTINGS
@given(st.lists(st.lists(title_parts, max_size=6).map("".join), min_size=1, max_size=20))
def test_daily_title_filter(spark, titles):
    def python(t):
        if "recording" in t.lower() or "recap" in t.lower():
            return False
        return t.strip() == "Morning Ledger" or re.match(
            r"Morning Ledger:\s*Day\s+\d", t, re.IGNORECASE) is not None

    links = spark.createDataFrame([(t, "u", "r") for t in titles],
                                  "title string, url string, relative_url string")
    kept = sorted(r["title"] for r in filter_post_titles(links).collect())
    assert kept == sorted(t for t in titles if python(t))


date_parts = st.sampled_from(MONTHS + ["mar", "March", " ", "  ", ",", "7", "31", "30", "2025",
                                       "2024", "02"])


@SETTINGS
@given(st.lists(st.lists(date_parts, max_size=6).map("".join), min_size=1, max_size=20))
def test_post_date_parsing(spark, values):
    def python(v):
        norm = " ".join(v.split())
        for pattern, fmt in [(r"(%s) \d{1,2}, \d{4}" % "|".join(MONTHS), "%b %d, %Y"),
                             (r"\d{1,2} (%s) \d{4}" % "|".join(MONTHS), "%d %b %Y")]:
            if re.fullmatch(pattern, norm):
                try:
                    return dt.datetime.strptime(norm, fmt)
                except ValueError:
                    return None
        return None

    got = _column(spark, values, parse_post_date)
    assert got == [python(v) for v in values]


name_chars = st.sampled_from(list("AaÉéZz9 .-") + ["May", "The", "Monday"])


@SETTINGS
@given(st.lists(st.lists(name_chars, max_size=5).map("".join), min_size=1, max_size=20))
def test_name_filter(spark, names):
    def python(n):
        return len(n) >= 3 and n[0].isupper() and n.lower() not in STOP_WORDS

    got = _column(spark, names, valid_name)
    assert got == [python(n) for n in names]


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@SETTINGS
@given(st.lists(st.tuples(st.text("abcé", min_size=1, max_size=6),
                          st.text("abcé", min_size=1, max_size=10)), min_size=1, max_size=20))
def test_window_distance(spark, pairs):
    df = spark.createDataFrame([(i, q, n) for i, (q, n) in enumerate(pairs)],
                               "i int, q string, n string")
    got = [r[0] for r in df.orderBy("i").select(window_distance(F.col("q"), F.col("n"))).collect()]
    want = [min(_lev(q, n[i:i + len(q)]) for i in range(max(1, len(n) - len(q) + 1)))
            for q, n in pairs]
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(1, 5), st.integers(0, 200)),
                min_size=1, max_size=60, unique_by=lambda t: (t[0], t[2])))
def test_ordered_list_from_pieces(spark, rows):
    from ledgerlens.operators.ranking import ordered_list

    df = spark.createDataFrame(rows, "g int, score int, id int")
    neg = -F.col("score")
    got = {r["g"]: list(r["values"]) for r in ordered_list(
        df, ["g"], [neg, F.col("id")], F.col("id"), [neg, F.floor(F.col("id") / 7)]).collect()}
    want = {}
    for g, score, i in sorted(rows, key=lambda t: (t[0], -t[1], t[2])):
        want.setdefault(g, []).append(i)
    assert got == want
