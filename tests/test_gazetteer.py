"""Dictionary matching against a direct left-to-right scan of each text."""

# Names, bylines, URLs and texts in the rows built here are made up for the tests.

import collections
import os

import pytest

from ledgerlens.operators import gazetteer
from ledgerlens.operators.entities import FIELDS
from ledgerlens.operators.gazetteer import match_gazetteer
from ledgerlens.tables import load


def _alnum(ch: str) -> bool:
    return ch.isalpha() or ch.isnumeric()


def scan(texts, labels):
    by_first = collections.defaultdict(list)
    for n in labels:
        by_first[n[0]].append(n)
    out = []
    for story_id, field, t in texts:
        i = 0
        while i < len(t):
            best = None
            if i == 0 or not _alnum(t[i - 1]):
                for n in by_first.get(t[i], ()):
                    j = i + len(n)
                    if t.startswith(n, i) and (j == len(t) or not _alnum(t[j])):
                        if best is None or len(n) > len(best):
                            best = n
            if best:
                out.append((story_id, field, i, best, labels[best]))
                i += len(best)
            else:
                i += 1
    return sorted(out)


@pytest.fixture(params=["tree", "join"])
def way(request, monkeypatch):
    """Both ways to match: a short list's tree, and the join for long lists."""
    if request.param == "join":
        monkeypatch.setattr(gazetteer, "TREE_NAMES", 0)


def test_longest_leftmost_non_overlapping(spark, way):
    story = spark.createDataFrame(
        [(1, "Acme Group met Acme.", "Acme Groupie", None, "", "x"),
         (2, "New York Times and New York", None, None, "(Émile)", "A-Acme")],
        "id long, item_what_happened string, item_section string, "
        "item_why_it_matters string, title string, body string")
    gaz = spark.createDataFrame(
        [("Acme", "ORG"), ("Acme Group", "ORG"), ("Acme Group", "EVENT"),
         ("New York", "GPE"), ("New York Times", "ORG"), ("York Times and", "ORG"),
         ("Émile", "PERSON")], "name string, label string")
    got = sorted(tuple(r) for r in match_gazetteer(story, gaz).collect())
    assert got == [
        (1, "item_section", 0, "Acme", "ORG"),
        (1, "item_what_happened", 0, "Acme Group", "EVENT"),
        (1, "item_what_happened", 15, "Acme", "ORG"),
        (2, "body", 2, "Acme", "ORG"),
        (2, "item_what_happened", 0, "New York Times", "ORG"),
        (2, "item_what_happened", 19, "New York", "GPE"),
        (2, "title", 1, "Émile", "PERSON"),
    ]


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_matches_direct_scan(spark, sub, way):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sub)
    story, gaz = load(spark, folder, "stories"), load(spark, folder, "gazetteer")
    labels = {}
    for r in gaz.collect():
        if r["name"]:
            labels[r["name"]] = min(labels.get(r["name"], r["label"]), r["label"])
    texts = [(r["id"], f, r[f]) for r in story.select("id", *FIELDS).collect()
             for f in FIELDS if r[f]]
    got = sorted(tuple(r) for r in match_gazetteer(story, gaz).collect())
    assert got == scan(texts, labels)


def test_texts_are_not_shuffled(spark, small_folder):
    story, listed = load(spark, small_folder, "stories"), load(spark, small_folder, "gazetteer")
    plan = match_gazetteer(story, listed)._jdf.queryExecution().executedPlan().toString()
    texts = plan.split("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in texts and "Exchange" not in texts and "Window" not in plan
    assert match_gazetteer(story, listed.limit(0)).count() == 0


def test_odd_names(spark):
    """Names that regular expressions could misread, and marks that a text already holds."""
    names = ["a.b", "C++", "(x)", "$1", "Q\\E", "\ue000x", "a", "a b"]
    text = "a.b axb C++ C++x (x) $1 Q\\E \ue000x \ue001 a b\ue001a 🔥 a"
    story = spark.createDataFrame([(1, text)], "id long, title string")
    listed = spark.createDataFrame([(n, "ORG") for n in names], "name string, label string")
    found = sorted(tuple(r) for r in match_gazetteer(story, listed, ["title"]).collect())
    assert found == scan([(1, "title", text)], dict.fromkeys(names, "ORG"))
