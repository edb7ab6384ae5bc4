"""A recognizer that labels every word of a text as part of a name or not.

Tags say where a name begins (``B-ORG``), goes on (``I-ORG``) or that a word is in none (``O``), so
names may hold lower-case words, as in "Bank of England". Spark ML fits a logistic regression over
a word's spelling and its neighbours'. A text's tags are then chosen together, by the Viterbi
algorithm: the most probable ones of which each name goes on as it began.

Applying the model is a map over texts. Its code travels with the tasks, so executors need not
have this package installed.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTSIDE = "O"
WORD = re.compile(r"[^\W_]+|[^\w\s]|_")
NEIGHBOURS = range(-3, 4)  # places, relative to a word, whose words describe it
BUCKETS = 1 << 15  # for hashed features
WORDS_KEPT = 1 << 16  # whose scores a task remembers
SURELY = 0.999  # a word this likely outside of names separates them
NAMES = "array<struct<start: int, length: int, label: string>>"


def features(word: str | None) -> list[str]:
    """What a word looks like; None stands for the places beyond a text."""
    if word is None:
        return ["edge"]
    shape = re.sub(r"(.)\1+", r"\1+", "".join(
        "9" if c.isnumeric() else "A" if c.isupper() else "a" if c.isalpha() else c for c in word))
    return ["word " + word.lower(), "shape " + shape, "begin " + word[:3], "end " + word[-2:],
            "end " + word[-3:]]


def buckets(word: str | None, place: int) -> list[int]:
    return [zlib.crc32(f"{place} {f}".encode()) % BUCKETS for f in features(word)]


def tags_of(text: str, names: list) -> tuple[list[str], list[str]]:
    """The words of a text and their tags; names with a missing field don't count."""
    words, tags = [], []
    spans = [(n["start"], n["start"] + n["length"], n["label"]) for n in (() if names is None else names)
             if None not in (n["start"], n["length"], n["label"])]
    for m in WORD.finditer(text):
        tag = OUTSIDE
        for start, end, label in spans:
            if start <= m.start() < end:
                tag = ("B-" if m.start() == start else "I-") + label
        words.append(m.group())
        tags.append(tag)
    return words, tags


def may_follow(before: str, tag: str) -> bool:
    """A name goes on only after a word of its own kind."""
    return not tag.startswith("I-") or before[1:] == tag[1:]


@dataclass
class NameTagger:
    """A trained model: what each feature adds to each tag's score."""

    tags: list[str]
    weights: np.ndarray  # (features, tags)
    constant: np.ndarray
    known: dict = field(default_factory=dict)  # words seen so far -> row in ``scores``

    def __post_init__(self) -> None:
        self.follow = np.array([[0 if may_follow(a, b) else -np.inf for b in self.tags]
                                for a in self.tags])
        self.scores = np.zeros((0, len(NEIGHBOURS), len(self.tags)), np.float32)

    def _rows_of(self, words: list[str | None]) -> np.ndarray:
        """Each word's row in ``scores``: what it adds, by place, to the tags around it."""
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
            self.scores = self.scores[:0]
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.scores = np.concatenate([self.scores, np.stack([np.stack(
                [self.weights[buckets(w, place)].sum(0) for place in NEIGHBOURS]) for w in new])])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, count=len(words))

    def _log_chances(self, rows: np.ndarray) -> np.ndarray:
        """(words, tags): log probability of each word's tags, judged alone.

        The first and last words only describe their neighbours.
        """
        count = len(rows) - len(NEIGHBOURS) + 1
        total = self.constant + sum(self.scores[rows[k:k + count], k]
                                    for k in range(len(NEIGHBOURS)))
        total -= total.max(1, keepdims=True)
        return total - np.log(np.exp(total).sum(1, keepdims=True))

    def _best_paths(self, chances: np.ndarray) -> np.ndarray:
        """(runs, words): the most probable tags of runs of equally many words, each between
        words outside of names. ``chances`` has (runs, words, tags)."""
        outside, each = self.tags.index(OUTSIDE), np.arange(len(chances))
        best, back = self.follow[outside] + chances[:, 0], []
        for k in range(1, chances.shape[1]):
            reached = best[:, :, None] + self.follow
            back.append(reached.argmax(1))
            best = reached.max(1) + chances[:, k]
        path = [(best + self.follow[:, outside]).argmax(1)]
        for step in reversed(back):
            path.append(step[each, path[-1]])
        return np.stack(path[::-1], 1)

    def find_all(self, texts: list[str | None]) -> list[list[tuple[int, int, str]]]:
        """(start, length, label) of each name in each text, in order, never overlapping."""
        found: list[list] = [[] for _ in texts]
        edge = [None] * NEIGHBOURS[-1]
        words, begins = list(edge), []
        for text in texts:
            begins.append(len(words) - len(edge))
            words += WORD.findall(text or "") + edge
        if len(words) <= 2 * len(edge):
            return found
        chances = self._log_chances(self._rows_of(words))
        outside = self.tags.index(OUTSIDE)
        unsure = chances[:, outside] < np.log(SURELY)
        unsure &= np.fromiter((w is not None for w in words[len(edge):-len(edge)]), bool,
                              count=len(chances))
        borders = np.flatnonzero(np.diff(unsure.astype(np.int8), prepend=0, append=0))
        starts, sizes = borders[::2], borders[1::2] - borders[::2]
        tags = np.full(len(chances), outside)
        for size in np.unique(sizes):
            places = starts[sizes == size][:, None] + np.arange(size)
            tags[places] = self._best_paths(chances[places])
        named = np.flatnonzero(tags != outside)
        owners = np.searchsorted(begins, named, side="right") - 1
        current, spans = -1, []
        for at, owner in zip(named.tolist(), owners.tolist()):
            if owner != current:
                current, spans = owner, [m.span() for m in WORD.finditer(texts[owner])]
            start, end = spans[at - begins[owner]]
            kind, _, label = self.tags[tags[at]].partition("-")
            if kind == "B":
                found[owner].append([start, end, label])
            else:
                found[owner][-1][1] = end
        return [[(a, b - a, label) for a, b, label in names] for names in found]

    def find(self, text: str | None) -> list[tuple[int, int, str]]:
        """The names in one text."""
        return self.find_all([text])[0]


def slices(texts: list[str | None], chars: int = 200_000) -> Iterator[slice]:
    """Runs of texts that together hold about ``chars`` characters."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text or "") + 1
        if size >= chars or end == len(texts):
            yield slice(start, end)
            start, size = end, 0


def train_tagger(annotated: DataFrame, max_iter: int = 12, ridge: float = 1e-5) -> NameTagger:
    """Learn from texts with their ``names``; rows with a null text teach nothing."""
    spark = annotated.sparkSession

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[tuple, list[str]] = {}  # few: annotated texts repeat most of their words
        numbers = list(map(str, range(BUCKETS)))

        def names_of(word: str | None, place: int) -> list[str]:
            if (word, place) not in known:
                known[word, place] = [numbers[b] for b in buckets(word, place)]
            return known[word, place]

        for batch in batches:
            # A word is described by many strings, so few texts are turned into rows at a time.
            for part in slices(batch["text"].tolist(), 20_000):
                if len(known) > WORDS_KEPT:
                    known.clear()
                rows = []
                for text, names in zip(batch["text"][part], batch["names"][part]):
                    words, tags = tags_of(text, names)
                    padded = [None] * 3 + words + [None] * 3
                    rows += [([b for p in NEIGHBOURS for b in names_of(padded[i + 3 + p], p)], tag)
                             for i, tag in enumerate(tags)]
                yield pd.DataFrame(rows, columns=["buckets", "tag"])

    seen = annotated.filter("text is not null").select("text", "names").mapInPandas(
        tokens, "buckets array<string>, tag string").persist()
    tags = sorted({OUTSIDE, *(r["tag"] for r in seen.select("tag").distinct().collect())})
    number = F.create_map(*[F.lit(x) for i, t in enumerate(tags) for x in (t, float(i))])
    counter = CountVectorizerModel.from_vocabulary(
        list(map(str, range(BUCKETS))), inputCol="buckets", outputCol="features")
    rows = counter.transform(seen.withColumn("y", number[F.col("tag")]))
    model = LogisticRegression(labelCol="y", family="multinomial", maxIter=max_iter,
                               regParam=ridge, standardization=False).fit(rows)
    seen.unpersist()
    return NameTagger(tags, model.coefficientMatrix.toArray().T.astype(np.float32),
                      model.interceptVector.toArray())


def tag_names(texts: DataFrame, tagger: NameTagger, text_col: str = "text") -> DataFrame:
    """``texts`` with ``found``, the names in each text; null texts have none."""
    model = (tagger.tags, tagger.weights, tagger.constant)
    shared = texts.sparkSession.sparkContext.broadcast(model)  # of fixed size

    @F.pandas_udf(NAMES)
    def find(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        here = NameTagger(*shared.value)  # keeps the words it has seen
        for column in columns:
            texts = column.tolist()
            yield pd.Series([[dict(zip(("start", "length", "label"), n)) for n in names]
                             for part in slices(texts) for names in here.find_all(texts[part])],
                            dtype=object)

    return texts.withColumn("found", find(F.col(text_col)))


def recognize_names(corpus: DataFrame, tagger: NameTagger) -> DataFrame:
    """(story_id, field, start, text, label) of the names in a corpus of story fields."""
    tagged = tag_names(corpus, tagger).select("story_id", "field", "text",
                                              F.explode("found").alias("n"))
    return tagged.select("story_id", "field", "n.start", F.substring(
        F.col("text"), F.col("n.start") + 1, F.col("n.length")).alias("text"), "n.label")


def tagger_accuracy(tagged: DataFrame) -> DataFrame:
    """(label, lower_case, annotated, found, correct): ``found`` names against ``names``.

    ``lower_case`` tells names that hold a word with a lower-case first letter. A found name is
    correct if its place, length and label are annotated.
    """
    def spans(column: str) -> DataFrame:
        name = F.col("name")
        shown = F.substring(F.col("text"), name["start"] + 1, name["length"])
        return tagged.select("text_id", "text", F.explode(column).alias("name")).filter(
            name["start"].isNotNull() & name["length"].isNotNull() & name["label"].isNotNull()
        ).select("text_id", "name", name["label"].alias("label"),
                 shown.rlike(r"(^| )\p{Ll}").alias("lower_case")).distinct()

    both = spans("names").withColumn("a", F.lit(1)).join(
        spans("found").withColumn("f", F.lit(1)), ["text_id", "name", "label", "lower_case"], "full")
    counts = both.groupBy("label", "lower_case").agg(
        F.count("a").alias("annotated"), F.count("f").alias("found"),
        F.count(F.col("a") + F.col("f")).alias("correct"))
    labels = tagged.sparkSession.createDataFrame(
        [(label, lower) for label in ("PERSON", "ORG", "GPE", "PRODUCT", "EVENT")
         for lower in (False, True)], "label string, lower_case boolean")
    return labels.join(counts, ["label", "lower_case"], "left").fillna(0)


def tagger_table(spark: SparkSession, tagger: NameTagger) -> DataFrame:
    """The model as one row, to be saved."""
    return spark.createDataFrame([(tagger.tags, tagger.weights.tobytes(), tagger.constant.tobytes())],
                                 "tags array<string>, weights binary, constant binary")


def load_tagger(table: DataFrame) -> NameTagger:
    """The model that :func:`tagger_table` made a row of."""
    row = table.first()
    return NameTagger(list(row["tags"]),
                      np.frombuffer(row["weights"], np.float32).reshape(-1, len(row["tags"])),
                      np.frombuffer(row["constant"]))
