"""Hand-worked cases for merging, enrichment patches, entity scoring, bylines and facets."""

# Names, bylines, URLs and texts in the rows built here are made up for the tests.

import datetime as dt
import itertools
from urllib.parse import urljoin

from pyspark.sql import functions as F

from ledgerlens.operators import entities, explore
from ledgerlens.operators.articles import parse_iso_timestamp
from ledgerlens.operators.explore import Selection
from ledgerlens.operators.extract import absolute_url
from ledgerlens.operators.ids import assign_ids
from ledgerlens.schemas import STAGED_ITEMS, STORIES, STORY_COLUMNS


def story_rows(spark, rows):
    full = []
    for r in rows:
        d = dict.fromkeys(STORY_COLUMNS)
        d.update(r)
        full.append(tuple(d[c] for c in STORY_COLUMNS))
    return spark.createDataFrame(full, STORIES)


def staged_rows(spark, rows):
    cols = [f.name for f in STAGED_ITEMS.fields]
    full = []
    for r in rows:
        d = dict.fromkeys(cols)
        d.update({"batch_id": 1, "staged_at": dt.datetime(2025, 1, 1)})
        d.update(r)
        full.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(full, STAGED_ITEMS)


# ------------------------------------------------------------------ ids

def test_assign_ids_dense_ordered_and_partition_independent(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    a = assign_ids(df.repartition(7), ["k"], start=5, partitions=3)
    b = assign_ids(df.repartition(2), ["k"], start=5, partitions=11)
    rows_a = sorted((r["id"], r["k"]) for r in a.collect())
    rows_b = sorted((r["id"], r["k"]) for r in b.collect())
    assert rows_a == rows_b == [(i + 5, i) for i in range(1000)]


def test_assign_ids_ties_take_consecutive_ids(spark):
    df = spark.createDataFrame([(1, "x")] * 50 + [(0, "y")] * 3 + [(2, "z")], "k int, v string")
    rows = sorted((r["id"], r["k"]) for r in assign_ids(df, ["k"], partitions=4).collect())
    assert [i for i, _ in rows] == list(range(1, 55))
    assert [k for _, k in rows] == [0] * 3 + [1] * 50 + [2]


# ------------------------------------------------------------------ merge

def _target(spark):
    return story_rows(spark, [{"id": 7, "post_name": "A", "item_what_happened": "x",
                               "title": "T", "source_name": "S"}])


# ------------------------------------------------------------------ enrichment


# ------------------------------------------------------------------ entities

def test_entity_scoring_case(spark):
    rows = ([(1, "item_what_happened", i * 10, "Acme", "ORG") for i in range(5)]
            + [(1, "title", 0, "Acme", "ORG"), (1, "body", 0, "Jordan", "PERSON"),
               (1, "body", 20, "Jordan", "GPE"), (2, "item_section", 0, "Jordan", "GPE")])
    mentions = spark.createDataFrame(rows, "story_id long, field string, start int, "
                                           "text string, label string")
    story = story_rows(spark, [
        {"id": 1, "item_what_happened": "w", "title": "t", "body": "b"},
        {"id": 2, "item_section": "s"}])
    scored = entities.scored_mentions(story, mentions)
    ent = entities.build_entities(scored)
    bridge = entities.link_story_entities(scored, ent)
    got = sorted((r["story_id"], r["entity_id"], r["name"], r["type"], r["score"])
                 for r in bridge.collect())
    assert got == [(1, 1, "Acme", "organization", 14.0), (1, 2, "Jordan", "person", 4.0),
                   (2, 3, "Jordan", "location", 3.0)]


def test_name_filter(spark):
    names = ["Monday", "U.S.", "Émile", "May", "The", "US", "iPhone", "2025"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    kept = [r["n"] for r in df.filter(entities.valid_name(F.col("n"))).collect()]
    assert sorted(kept) == sorted(["Monday", "U.S.", "Émile"])


# ------------------------------------------------------------------ bylines


# ------------------------------------------------------------------ facets

def _facet_stories(spark):
    rows = [("P", "a", "Courts"), ("P", "", "Courts"), ("Q", "a", "Courts"),
            ("P", "b", "Markets"), ("Q", "b", "Labor")]
    return spark.createDataFrame([(i, p, a, c, 1) for i, (p, a, c) in enumerate(rows)],
                                 "id long, source_name string, authors string, "
                                 "item_section_type string, weight long")


def test_facets_ignore_their_own_filter(spark):
    stories = _facet_stories(spark)
    sel = Selection(publications=("P",), category="Courts")
    assert explore.filtered_count(stories, sel).first()["story_count"] == 2
    got = {(r["facet"], r["value"]): r["count"]
           for r in explore.facet_counts(stories, sel).collect()}
    assert got == {("publication", "P"): 2, ("publication", "Q"): 1, ("author", "a"): 1,
                   ("category", "Courts"): 2, ("category", "Markets"): 1}
    sections = {r["item_section_type"]: (r["count"], r["disabled"])
                for r in explore.section_counts(stories, sel,
                                                ["Courts", "Markets", "Labor", "Security"])
                .collect()}
    assert sections == {"Courts": (2, False), "Markets": (1, False), "Labor": (0, True),
                        "Security": (0, True)}


def test_nest_groups_three_levels(spark):
    df = spark.createDataFrame(
        [(1, "A", "x", "p"), (2, "A", "x", "q"), (3, "A", None, "p"), (4, "B", "y", None),
         (5, "A", "x", "p")], "id long, a string, b string, c string")
    rows = {r["a"]: r["groups"] for r in explore.nest_groups(df, ["a", "b", "c"]).collect()}
    as_lists = {k: [(g["b"], [(h["c"], list(h["story_ids"])) for h in g["groups"]]) for g in v]
                for k, v in rows.items()}
    assert as_lists == {"A": [(None, [("p", [3])]), ("x", [("p", [1, 5]), ("q", [2])])],
                        "B": [("y", [(None, [4])])]}


def test_iso_times(spark):
    times = {"2025-03-07T10:00": "2025-03-07 10:00:00", "2025-03-07": "2025-03-07 00:00:00",
             "2025-03-07T10:00:05.5+02:00": "2025-03-07 10:00:05.500000",
             "2025-03-07T10:00:00Z": "2025-03-07 10:00:00", "2025-03-07T25:00": None, "soon": None}
    df = spark.createDataFrame([(t,) for t in times], "t string")
    found = {r["t"]: r["at"] and str(r["at"]) for r in
             df.select("t", parse_iso_timestamp(F.col("t")).alias("at")).collect()}
    assert found == times


def test_links_equal_urljoin(spark):
    """Links made of all short runs of path segments, against pages at several depths."""
    parts = ["p", "..", ".", "one"]
    paths = ["/".join(c) for n in (1, 2, 3, 4) for c in itertools.product(parts, repeat=n)]
    hrefs = [x + p + y for p in paths for x in ("", "/") for y in ("", "/")] + [
        "?q=1", "#top", "p?a=/../b#c", "//other.example/x", "mailto:a@b.example", "https://o.example/../a"]
    bases = ["https://n.example", "https://n.example/", "https://n.example/a/b/c?x=/y/z#f"]
    df = spark.createDataFrame([(b, h) for b in bases for h in hrefs], "base string, href string")
    rows = df.withColumn("url", absolute_url(F.col("base"), F.col("href"))).collect()
    assert [r for r in rows if r["url"] != urljoin(r["base"], r["href"])] == []
