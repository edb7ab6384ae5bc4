"""Spelling variants of frequent words, found with k-d trees over letter counts.

One inserted, deleted or replaced letter changes a word's letter counts by at most two in sum
(L1 distance), so a word's variants lie in a small ball around its count vector. For each word
length a k-d tree splits the vectors at letter counts. A search goes down every branch that the
ball reaches, and words in the leaves it comes to are compared letter by letter.

The upper levels of the trees deal the words out to tasks: each word is stored in one box and
looked up in the few boxes that its ball reaches. Inside a box, the tree is built as the search
goes down, for all looked-up words at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.block_naming import lower_ascii
from ledgerlens.session import checkpointed

WORD = r"[A-Za-zÀ-ÿ]+"
BOX = 20_000  # words in a box
SAMPLED = 200_000  # words, at most, from which the upper levels of the trees are fitted
LEAF = 24
DIMENSIONS = 32  # a-z; accented letters share the rest, which can only bring words nearer


def count_words(docs: DataFrame, least_length: int = 6, least_count: int = 5,
                damaged_every: int | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """(word, n): how often each run of letters occurs, A-Z in lower case.

    With ``damaged_every`` k, one letter is missing from every run whose checksum with the
    document's id is a multiple of k, as if mistyped. Words shorter or rarer than the limits
    don't count.
    """
    runs = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.explode(
        F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(WORD), F.lit(0))).alias("word"))
    runs = runs.filter(F.length("word") >= least_length)
    if damaged_every:
        check = F.crc32(F.concat("id", F.lit(":"), "word").cast("binary"))
        place = F.pmod(F.col("check"), F.length("word")).cast("int")
        rest = F.concat(F.substring(F.col("word"), F.lit(1), place),
                        F.substring(F.col("word"), place + 2, F.length("word")))
        runs = runs.withColumn("check", check).select(F.when(
            F.col("check") % damaged_every == 0, rest).otherwise(F.col("word")).alias("word"))
        runs = runs.filter(F.length("word") >= least_length)
    return runs.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count)


def letters(words: list[str], length: int) -> np.ndarray:
    """Words of one length as rows of letter codes; every letter has a one-byte code."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each row holds each letter, in ``DIMENSIONS`` columns."""
    column = np.where(codes < 128, codes - 97, 26 + codes % (DIMENSIONS - 26)).astype(np.int64)
    flat = np.bincount((column + np.arange(len(codes))[:, None] * DIMENSIONS).ravel(),
                       minlength=len(codes) * DIMENSIONS)
    return np.minimum(flat, 120).astype(np.int8).reshape(len(codes), DIMENSIONS)


def best_split(counts: np.ndarray) -> tuple[int, int] | None:
    """(letter, most): the split at a count that comes nearest to halves; None if all are equal."""
    best = None
    for letter in range(counts.shape[1]):
        below = np.cumsum(np.bincount(counts[:, letter]))[:-1]
        if len(below):
            most = int(np.abs(2 * below - len(counts)).argmin())
            uneven = abs(2 * int(below[most]) - len(counts))
            if 0 < below[most] < len(counts) and (best is None or uneven < best[0]):
                best = uneven, letter, most
    return best and best[1:]


@dataclass
class Ball:
    """Looked-up words on their way down a tree.

    ``more`` and ``less`` are how far a variant's counts may still lie above and below the
    word's: an edit adds one letter, removes one, or does both.
    """

    row: np.ndarray
    more: np.ndarray
    less: np.ndarray

    def sides(self, counts: np.ndarray, letter: int, most: int) -> tuple[Ball, Ball]:
        """The words whose balls reach counts up to ``most``, and those that reach above it."""
        at = counts[self.row, letter].astype(np.int16)
        over, under = np.maximum(at - most, 0), np.maximum(most + 1 - at, 0)
        return self._left(self.more, self.less - over), self._left(self.more - under, self.less)

    def _left(self, more: np.ndarray, less: np.ndarray) -> Ball:
        in_reach = (more >= 0) & (less >= 0)
        return Ball(self.row[in_reach], more[in_reach], less[in_reach])

    @classmethod
    def around(cls, rows: int, longer: int) -> Ball:
        """For variants that are ``longer`` letters longer (-1, 0 or 1)."""
        return cls(np.arange(rows), np.full(rows, int(longer >= 0), np.int16),
                   np.full(rows, int(longer <= 0), np.int16))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` and ``b`` differ by exactly one edit; ``b`` may be one letter longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    same = np.pad(a == b[:, :-1], ((0, 0), (0, 1)))
    shifted = np.pad(a == b[:, 1:], ((0, 0), (1, 0)))
    before = same.argmin(1)  # letters that agree from the front
    after = shifted[:, ::-1].argmin(1)  # and from the back
    return before + after >= a.shape[1]


def search(stored: np.ndarray, wanted: np.ndarray, found: Callable) -> None:
    """Call ``found(wanted rows, stored rows)`` for all words one edit apart.

    Both are letter codes of words of one length each, at most one letter apart in length.
    """
    longer = stored.shape[1] - wanted.shape[1]
    tree, balls = letter_counts(stored), letter_counts(wanted)
    stack = [(np.arange(len(stored)), Ball.around(len(wanted), longer))]
    while stack:
        rows, ball = stack.pop()
        if not len(ball.row):
            continue
        split = best_split(tree[rows]) if len(rows) > LEAF else None
        if split:
            low = tree[rows, split[0]] <= split[1]
            near, far = ball.sides(balls, *split)
            stack += [(rows[low], near), (rows[~low], far)]
            continue
        step = max(1, (1 << 16) // len(rows))
        for start in range(0, len(ball.row), step):
            part = ball.row[start:start + step]
            apart = np.abs(balls[part][:, None] - tree[rows]).sum(2, dtype=np.int16)
            w, s = np.nonzero(apart <= 2)
            w, s = part[w], rows[s]
            a, b = (wanted[w], stored[s]) if longer >= 0 else (stored[s], wanted[w])
            edited = one_edit(a, b)
            if edited.any():
                found(w[edited], s[edited])


@dataclass
class Box:
    """The upper levels of one length's tree: a split with two parts, or a numbered box."""

    number: int = 0
    split: tuple[int, int] | None = None
    parts: tuple[Box, Box] | None = None

    @classmethod
    def over(cls, counts: np.ndarray, words: float, numbers: Iterator[int]) -> Box:
        """Boxes for about ``words`` words that are spread like the sampled ``counts``."""
        split = best_split(counts) if words > BOX and len(counts) > 1 else None
        if not split:
            return cls(next(numbers))
        low = counts[:, split[0]] <= split[1]
        return cls(split=split, parts=tuple(
            cls.over(counts[side], words * side.mean(), numbers) for side in (low, ~low)))

    def reached(self, counts: np.ndarray, ball: Ball) -> Iterator[tuple[int, np.ndarray]]:
        """(box, rows) of all balls that reach the box."""
        if self.parts is None:
            yield self.number, ball.row
        else:
            for part, side in zip(self.parts, ball.sides(counts, *self.split)):
                yield from part.reached(counts, side)


def _fit_boxes(words: DataFrame) -> dict[int, Box]:
    """A tree of boxes for each word length, fitted on at most ``SAMPLED`` words or so."""
    sizes = {r["length"]: r["count"] for r in words.groupBy("length").count().collect()}
    total = max(1, sum(sizes.values()))
    large = [length for length, n in sizes.items() if n > BOX]
    sample = words.filter(F.col("length").isin(large)).sample(
        min(1.0, SAMPLED / total), seed=1).select("word", "length").toPandas()
    boxes, numbers = {}, iter(range(1 << 62))
    for length, n in sorted(sizes.items()):
        seen = sample["word"][sample["length"] == length].tolist()
        boxes[length] = Box.over(letter_counts(letters(seen, length)), n, numbers)
    return boxes


def _dealt(words: DataFrame, boxes: dict[int, Box]) -> DataFrame:
    """(box, word, n, stored): each word once where it is stored, and where it is looked up."""
    trees = words.sparkSession.sparkContext.broadcast(boxes)  # a node for every BOX words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            for length, same in rows.groupby("length"):
                counts = letter_counts(letters(same["word"].tolist(), length))
                still = Ball(np.arange(len(same)), *np.zeros((2, len(same)), np.int16))
                places = [(b, r, True) for b, r in trees.value[length].reached(counts, still)]
                for longer in (-1, 0, 1):
                    if length + longer in trees.value:
                        ball = Ball.around(len(same), longer)
                        places += [(b, r, False) for b, r in
                                   trees.value[length + longer].reached(counts, ball)]
                at = np.concatenate([r for _, r, _ in places])
                yield pa.RecordBatch.from_pandas(pd.DataFrame({
                    "box": np.repeat([b for b, _, _ in places], [len(r) for _, r, _ in places]),
                    "word": same["word"].to_numpy()[at], "n": same["n"].to_numpy()[at],
                    "stored": np.repeat([s for *_, s in places], [len(r) for _, r, _ in places]),
                }), preserve_index=False)

    return words.mapInArrow(run, "box bigint, word string, n bigint, stored boolean")


def _variants_in_box(rows: pd.DataFrame) -> pd.DataFrame:
    """(word, near, form_n, form): variants of the looked-up words among a box's stored ones."""
    inside = rows[rows["stored"]].sort_values("word", ignore_index=True)
    out = [pd.DataFrame({"word": [], "near": [], "form_n": [], "form": []})]
    if len(inside):
        length = len(inside["word"][0])
        stored, n = letters(inside["word"].tolist(), length), inside["n"].to_numpy()
        # Words by falling frequency, then in code-point order: the best form comes first.
        rank = np.empty(len(n), np.int64)
        rank[np.lexsort((np.arange(len(n)), -n))] = np.arange(len(n))
        best_first = np.argsort(rank)
        outside = rows[~rows["stored"]]
        for size, same in outside.groupby(outside["word"].str.len()):
            near = np.zeros(len(same), np.int64)
            best = np.full(len(same), len(n))

            def found(w: np.ndarray, s: np.ndarray) -> None:
                np.add.at(near, w, 1)
                np.minimum.at(best, w, rank[s])

            search(stored, letters(same["word"].tolist(), size), found)
            hit = np.flatnonzero(near)
            form = best_first[best[hit]]
            out.append(pd.DataFrame({"word": same["word"].to_numpy()[hit], "near": near[hit],
                                     "form_n": n[form], "form": inside["word"].to_numpy()[form]}))
    return pd.concat(out)


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where each word's forms lead. Paths double their length in every step."""
    paths = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = checkpointed(paths.join(onward, "root", "left"))
        if longer.filter("next is not null").isEmpty():
            return paths
        paths = longer.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """(word, n, n_near, form, form_n, root): the more frequent spelling of each word.

    ``words`` has distinct words of the letters a-z and U+00C0 to U+00FF with their counts
    ``n``; rows with a null in either are left out, other columns are ignored. Words are near
    if one inserted, deleted or replaced letter turns one into the other; ``n_near`` counts
    them. ``form`` is the most frequent near word (of equal ones the first in code-point
    order), if it occurs at least ``ratio`` (2 or more) times as often. ``root`` is where
    forms lead, the word itself if it has none. An empty table gives no rows.
    """
    words = checkpointed(words.select("word", F.col("n").cast("long").alias("n"))
                         .filter("n is not null and word <> ''")
                         .withColumn("length", F.length("word")))
    parts = _dealt(words, _fit_boxes(words)).groupBy("box").applyInPandas(
        _variants_in_box, "word string, near bigint, form_n bigint, form string")
    top = parts.withColumn("order", -F.col("form_n")).groupBy("word").agg(F.sum("near").alias("n_near"),
                                    F.min(F.struct("order", "form", "form_n")).alias("best"))
    frequent = F.col("best.form_n") >= ratio * F.col("n")
    named = checkpointed(words.select("word", "n").join(top, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"),
        F.when(frequent, F.col("best.form_n")).alias("form_n")))
    roots = _roots(named.filter("form is not null"))
    return named.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
