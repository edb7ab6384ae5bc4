"""Exact and near duplicates and benchmark overlaps against direct comparisons."""

import collections
import hashlib
import itertools
import math
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import decontaminate, jaccard_join
from ledgerlens.llm.block_naming import exact_duplicates
from ledgerlens.llm.decontaminate import CONTEXT, REACH, _context, _joined, benchmark_overlaps
from ledgerlens.llm.jaccard_join import connected, near_duplicates, runs_needed

LOWER = {c: c + 32 for c in range(65, 91)}


def test_exact_duplicates(odd_docs, no_docs):
    groups = collections.defaultdict(list)
    for r in odd_docs.collect():
        groups[(r["text"] or "").translate(LOWER)].append(r["doc_id"])
    for size in (7, 8192):  # many levels of naming, and one
        found = exact_duplicates(odd_docs.filter("length(text) < 100000 or text is null"), block_bytes=size) \
            if size == 7 else exact_duplicates(odd_docs)
        rows = found.collect()
        assert len(rows) == odd_docs.count() - (3 if size == 7 else 0)
        for text, ids in groups.items():
            digest = hashlib.sha256(text.encode()).hexdigest()
            same = [r for r in rows if r["text_sha256"] == digest]
            if size == 7 and len(text) >= 100_000:
                continue
            assert sorted((r["doc_id"] or 0) for r in same) == sorted((i or 0) for i in ids)
            assert {r["group_size"] for r in same} == {len(ids)}
            assert {r["keep_id"] for r in same} == {max(ids, key=lambda i: i or 0)}
            assert sum(r["kept"] for r in same) == 1
    assert exact_duplicates(no_docs).count() == 0


def _shingles(text):
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(spark, odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    docs = [(r["doc_id"], _shingles(r["text"])) for r in odd_docs.collect()]
    expected = collections.Counter()
    for k, (i, a) in enumerate(docs):
        links = sum(1 for m, (_, b) in enumerate(docs) if m != k and a and
                    len(a & b) >= 0.8 * len(a | b))
        expected[(i, links)] += 1
    assert collections.Counter((r["doc_id"], r["links"]) for r in rows) == expected
    classes = {r["doc_id"]: r["class_id"] for r in rows if r["doc_id"] not in (None, 8)}
    assert classes[6] == classes[11] == classes[5] == 5 and classes[2] == 1 and classes[3] == 3
    assert near_duplicates(no_docs).count() == 0


def test_large_family_of_near_copies(spark):
    """Six hundred variants of one text: more than a bucket holds, all linked."""
    base = [f"w{i}" for i in range(200)]
    docs = spark.createDataFrame(
        [(i, " ".join(base[:i % 190] + [f"new{i}"] + base[i % 190 + 1:])) for i in range(600)],
        "doc_id bigint, text string")
    rows = near_duplicates(docs).collect()
    assert {(r["class_id"], r["class_size"], r["links"]) for r in rows} == {(0, 600, 599)}


def test_near_copies_are_not_multiplied_by_splits(spark, monkeypatch):
    compared = []

    def count_rows(rows, tile, deal=jaccard_join._tile_pairs):
        compared.append((tile, rows.count()))
        return deal(rows, tile)

    monkeypatch.setattr(jaccard_join, "_tile_pairs", count_rows)
    common = " ".join(f"w{i}" for i in range(300))
    texts = [(i, f"{common} end{i}") for i in range(400)]
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {(r["class_id"], r["links"]) for r in found.collect()} == {(0, 399)}
    runs = runs_needed(0.8, 0.9999)
    assert sum(n for tile, n in compared if tile == jaccard_join.SKETCHES) <= 400 * runs


def test_connected_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "a int, b int")
    found = {r["node"]: r["root"] for r in connected(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 100: 90}


def test_runs_reach_the_recall():
    assert runs_needed(0.8, 0.9999) == 7 and runs_needed(0.95, 0.9999) < 7


def test_benchmark_overlaps(spark, odd_docs, no_docs):
    passage = [f"term{i}" for i in range(40)]
    changed = [w if i % 9 else "other" for i, w in enumerate(passage)]
    benchmark = spark.createDataFrame(
        [(1, " ".join(passage)), (2, "Short item of just nine words, no more here."), (3, None),
         (4, "too short"), (1, " ".join(passage))], "item_id int, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame([
        (21, "Before it. " + " ".join(passage).upper() + " after"),
        (22, "x y z " + " ".join(changed)),
        (23, " ".join(passage[:8]) + " then something else entirely, which nobody has copied"),
        (24, "so: short ITEM of just nine words no more here!"),
        (25, " ".join(reversed(passage)))], "doc_id bigint, text string"))
    rows = {(r["doc_id"], r["item_id"]): r["agreeing"] for r in
            benchmark_overlaps(docs, benchmark).collect()}
    assert set(rows) == {(21, 1), (22, 1), (24, 2)}
    assert rows[21, 1] == 16 and 13 <= rows[22, 1] < 16
    assert benchmark_overlaps(no_docs, benchmark).count() == 0
    assert benchmark_overlaps(docs, benchmark.limit(0)).count() == 0
    assert benchmark_overlaps(docs.filter(F.col("doc_id") < 20), benchmark).count() == 0


def test_every_accepted_substitution_is_found(spark):
    """All placements of as many replaced words as an item's length allows, for short items too."""
    items, docs = [], []
    for length in range(5, 17):
        words = [f"w{length}x{i}" for i in range(length)]
        items.append((length, " ".join(words)))
        replaced = 0 if length < 8 else length - math.ceil(13 * length / 16)
        for places in itertools.combinations(range(length), replaced):
            docs.append((length, "before it " + " ".join(
                f"new{i}" if i in places else w for i, w in enumerate(words)) + " after it"))
        if length < 8:  # one word differs: not the same item
            docs.append((-length, " ".join([*words[:-1], "other"])))
    table = spark.createDataFrame([(i, *d) for i, d in enumerate(docs)],
                                  "doc_id int, length int, text string").repartition(4).cache()
    found = benchmark_overlaps(table, spark.createDataFrame(items, "item_id int, text string"))
    expected = {(i, length) for i, (length, _) in enumerate(docs) if length > 0}
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected


def test_large_benchmark_needs_no_table(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "LARGEST_TABLE", 0)
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, text), (2, "nothing of the kind is in this text")],
                                 "doc_id int, text string")
    benchmark = spark.createDataFrame([(7, text)], "item_id int, text string")
    assert [r["doc_id"] for r in benchmark_overlaps(docs, benchmark).collect()] == [1]


def test_joined_texts_keep_their_own_context():
    """Texts hashed together look as if each stood alone, empty ones too."""
    texts = [np.arange(1, n + 1, dtype=np.uint64) for n in (0, 3, 0, 40, 1)]
    words, starts, ends = _joined(texts)
    for text, start, end in zip(texts, starts, ends):
        assert (words[start:end] == text).all()
        alone = np.concatenate([np.zeros(REACH), text, np.zeros(CONTEXT)])
        for at in range(len(text)):
            assert (_context(words, np.array([start + at]))[0] == alone[at:at + CONTEXT]).all()


def test_overlap_across_two_documents_does_not_count(spark):
    passage = " ".join(f"word{i}" for i in range(12))
    first, second = passage[:passage.index(" word6")], passage[passage.index("word6"):]
    docs = spark.createDataFrame([(1, first), (2, second), (3, None), (4, f"so {passage}")],
                                 "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(7, passage)], "item_id long, text string")
    found = benchmark_overlaps(docs, benchmark).collect()
    assert [tuple(r) for r in found] == [(4, 7, 1, 12)]
