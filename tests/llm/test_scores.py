"""Classifiers by held-out accuracy; the language model against direct counts."""

import collections
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import interpolated_lm, quality_cnn, toxicity
from ledgerlens.llm.labelled import fold
from ledgerlens.llm.text_blocks import WordHashes

NO_LABELS = "doc_id bigint, quality int, toxic int"


def _auc(scores, labels):
    ranks = np.argsort(np.argsort(scores))
    good = labels == 1
    return (ranks[good].sum() - good.sum() * (good.sum() - 1) / 2) / (good.sum() * (~good).sum())


@pytest.mark.parametrize("label,fit,score,least", [
    ("quality", quality_cnn.fit_quality, quality_cnn.quality_score, 0.9),
    ("toxic", toxicity.fit_toxicity, toxicity.toxicity_score, 0.7)])
def test_held_out_accuracy(spark, sample, odd_docs, label, fit, score, least):
    """A quarter of the labels is held out."""
    docs, labels = sample
    held = fold("doc_id", 4) == 2
    model = fit(docs, labels.filter(~held))
    rows = (docs.join(labels.filter(held), "doc_id").filter(F.col(label).isNotNull())
            .select(label, score(F.col("text"), model).alias("score")).toPandas())
    assert _auc(rows["score"].to_numpy(), rows[label].to_numpy()) >= least
    odd = odd_docs.select(score(F.col("text"), model).alias("score")).toPandas()["score"]
    assert len(odd) == odd_docs.count() and odd.between(0, 1).all()


@pytest.mark.parametrize("fit,score", [(quality_cnn.fit_quality, quality_cnn.quality_score),
                                       (toxicity.fit_toxicity, toxicity.toxicity_score)])
def test_without_labels(spark, odd_docs, fit, score):
    model = fit(odd_docs, spark.createDataFrame([], NO_LABELS))
    rows = odd_docs.select(score(F.col("text"), model).alias("score")).toPandas()["score"]
    assert rows.between(0, 1).all() and rows.nunique() == 1


def test_corpus_keeps_no_text_that_counts_as_toxic(spark, sample):
    docs, labels = sample
    model = toxicity.fit_toxicity(docs, labels)
    scores = docs.select(toxicity.toxicity_score(F.col("text"), model).alias("score")).toPandas()
    kept = corpus_pipeline.remove_toxic(spark, docs, f"{os.environ['TEST_DATA_DIR']}/sf0.01")
    assert scores["score"].between(0.3, 0.5).any()
    assert kept.count() == (scores["score"] < 0.3).sum()


def test_rare_insults_mark_toxic_texts_beside_a_common_one():
    """Made-up texts: one insult is in most toxic texts, each of 150 others in a few."""
    random = np.random.default_rng(3)
    words = [bytes(random.integers(97, 123, 7).astype(np.uint8)) for _ in range(450)]
    common, rare, plain = words[0], words[1:151], words[151:]

    def text(*insults):
        return b" ".join([*random.choice(plain, 20), *insults, *random.choice(plain, 20)])

    toxic = [text(*([common] if i % 10 else []), *random.choice(plain, 3), rare[i % 150])
             for i in range(6000)]
    strings = b"|".join(toxicity.marking_strings(toxic, [text() for _ in range(6000)]))
    assert all(insult in strings for insult in [common, *rare])
    assert sum(word in strings for word in plain) < 3


def test_language_model(spark, odd_docs, no_docs):
    learn = F.col("doc_id") % 3 != 0
    rows = interpolated_lm.score_texts(odd_docs, learn).collect()
    counts, texts = collections.Counter(), collections.defaultdict(list)
    for r in odd_docs.collect():
        tokens = (r["text"] or "").encode().lower().split() + [b""]
        texts[r["doc_id"]].append(tokens)
        if r["doc_id"] is not None and r["doc_id"] % 3:
            counts.update(tokens)
    total, kinds = sum(counts.values()), len(counts)
    assert len(rows) == odd_docs.count()
    for r in rows:
        base = [sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens)
                for tokens in texts[r["doc_id"]] if len(tokens) == r["n_tokens"]]
        assert any(math.isclose(r["base_score"], b, rel_tol=1e-9) for b in base)
        assert r["train_tokens"] == total and r["n_known"] <= r["n_tokens"] and r["score"] < 0
    assert interpolated_lm.score_texts(no_docs, learn).count() == 0


def test_language_model_beats_word_frequencies_on_held_out_texts(sample):
    scored = interpolated_lm.score_texts(sample[0], fold("doc_id", 7) != 2).filter("not learned")
    total = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]


def test_packed_numbers_round_trip():
    random = np.random.default_rng(1)
    arrays = [random.integers(0, 2**63, 50).astype("<u8"), random.integers(0, 2**31, 500).astype(
        "<u4"), np.zeros(0, "<i8"), random.integers(0, 2, 7).astype("u1")]
    back = interpolated_lm._unpack(interpolated_lm._pack(*arrays), "<u8", "<u4", "<i8", "u1")
    assert all((a == b).all() and a.dtype == b.dtype for a, b in zip(arrays, back, strict=True))


def test_contexts_are_whole_words(spark):
    """Made-up words; the first two agree in the last 16 bits of their hashes."""
    seen = {}
    for i in range(100_000):
        first, second = seen.setdefault(WordHashes()[b"w%d" % i] & 0xFFFF, i), i
        if first != second:
            break
    a, b = f"w{first}", f"w{second}"
    texts = [f"{a} left", f"{b} right"] * 50 + [f"{a} right", f"{b} left"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    scores = {r["doc_id"]: r["score"] for r in interpolated_lm.score_texts(
        docs, F.col("doc_id") < 100).collect()}
    assert scores[0] > scores[100] + 0.5 and scores[1] > scores[101] + 0.5


def test_a_repeated_pair_is_dealt_once_by_each_block(spark):
    """Made-up texts that repeat one pair of words."""
    docs = spark.createDataFrame([(i, "again and " * 20_000) for i in range(8)],
                                 "row bigint, text string").repartition(4)
    rows = docs.select("row", F.col("row").alias("id"), F.lit(True).alias("learn"), "text")
    blocks = interpolated_lm._blocks(rows).collect()
    for row in blocks:
        block = interpolated_lm._Block(row["packed"])
        assert len(block.keys) == 3 + 4  # words with the end, and pairs of them
        assert block.learned().max() // 2 == 20_000 * len(row["ids"])
    assert sum(r["learned"] for r in blocks) == 8 * 40_001
