"""Spelling variants against all pairs of words."""

import collections
import re
import zlib

import numpy as np

from ledgerlens.llm import spelling_variants as sv

LOWER = {c: c + 32 for c in range(65, 91)}


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def _expected(counts, ratio=5):
    forms, out = {}, {}
    for w, n in counts.items():
        near = [v for v in counts if _near(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= ratio * n else None
        out[w] = len(near)
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (counts[w], out[w], forms[w], counts.get(forms[w]), root)
    return out


def _found(frame):
    return {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"])
            for r in frame.collect()}


def _made_words(size, seed):
    """Made-up words of few letters, many of them one edit apart."""
    draw = np.random.default_rng(seed)
    letters = list("aabbcdeéøÀ")
    words = {"".join(draw.choice(letters, draw.integers(5, 9))) for _ in range(size)}
    for w in list(words)[:size // 2]:
        at = draw.integers(len(w))
        words.add(w[:at] + draw.choice(["", "x", "é" + w[at]]) + w[at + 1:])
    return {w: int(5 ** draw.uniform(1, 5)) for w in words}


def test_variants_equal_all_pairs(spark, monkeypatch):
    counts = _made_words(900, 3) | {"q" * 300: 50, "q" * 301: 9, "q" * 299: 5}
    frame = spark.createDataFrame([(w, n, 0) for w, n in counts.items()],
                                  "word string, n long, length int")  # a clashing name
    expected = _expected(counts)
    assert any(v[4] not in (w, v[2]) for w, v in expected.items())  # chains of forms occur
    for box in (sv.BOX, 40):  # one box for each length, and many
        monkeypatch.setattr(sv, "BOX", box)
        assert _found(sv.spelling_variants(frame)) == expected


def test_odd_words(spark):
    frame = spark.createDataFrame([("letter", 50), ("leter", 10), (None, 9), ("lettar", None),
                                   ("", 70)], "word string, n int")
    assert _found(sv.spelling_variants(frame)) == {
        "letter": (50, 1, None, None, "letter"), "leter": (10, 1, "letter", 50, "letter")}
    assert sv.spelling_variants(frame.limit(0)).count() == 0


def test_counts_of_damaged_words(spark, odd_docs, no_docs, sample):
    for docs, every in ((sample[0], 7), (odd_docs, None)):
        counts = collections.Counter()
        for r in docs.collect():
            for w in re.findall("[A-Za-zÀ-ÿ]+", r["text"] or ""):
                w = w.translate(LOWER)
                h = zlib.crc32(f"{r['doc_id']}:{w}".encode())
                if every and h % every == 0:
                    w = w[:h % len(w)] + w[h % len(w) + 1:]
                counts[w] += 1
        found = sv.count_words(docs, damaged_every=every).collect()
        assert {r["word"]: r["n"] for r in found} == {
            w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    assert sv.count_words(no_docs, damaged_every=3).count() == 0
