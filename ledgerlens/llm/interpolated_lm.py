"""A word model by deleted interpolation, trained on and applied to a whole corpus.

The probability of a word mixes three estimates: how often it follows this context, how often
it occurs at all, and a uniform share. How far each is trusted depends on how frequent the
context is; the mixture weights of each frequency class are learned by expectation-maximisation
on counts from which the occurrence at hand was deleted, so that it is predicted, not recalled.

The context is the previous word. Words and pairs of words are counted by their 64-bit hashes,
first within each block of texts; the blocks' counts are dealt by hash to many tasks, summed
there, and the totals go back to the blocks that hold the word or pair. However frequent a pair
is, a task gets it once from each block, and no table has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text_blocks import LOWER_ASCII, WordHashes, mix, text_bytes, text_slices
from ledgerlens.session import checkpointed

PART_TOKENS = 2_000_000
CLASSES, STEPS = 48, 64  # context-frequency classes; half-powers of two in the histogram
END = b""  # the token after a text's last word, and the context of its first


def _tokens(texts: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a block of texts, and the number of tokens in each text."""
    words: list[bytes] = []
    counts = []
    for text in texts:
        found = text.translate(LOWER_ASCII).split()  # splits at ASCII white space
        found.append(END)
        counts.append(len(found))
        words += found
    return hashes.of(words), np.array(counts, np.int64)


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays of numbers as compressed byte planes."""
    import zstandard

    planes = [a.view(np.uint8).reshape(len(a), a.itemsize).T.tobytes() for a in arrays]
    head = np.array([len(a) for a in arrays], "<i8").tobytes()
    return zstandard.ZstdCompressor(level=1).compress(b"".join([head, *planes]))


def _unpack(blob: bytes, *kinds: str) -> list[np.ndarray]:
    import zstandard

    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8)
    at, result = 8 * len(kinds), []
    for length, kind in zip(data[:at].view("<i8").tolist(), kinds):
        width = np.dtype(kind).itemsize
        plane = data[at:at + length * width].reshape(width, length)
        result.append(np.ascontiguousarray(plane.T).view(kind).ravel())
        at += length * width
    return result


def _blocks(rows: DataFrame) -> DataFrame:
    """Texts as packed word hashes, many in a row; ``learned`` counts the tokens to learn from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for block in text_slices(batch, "text", 8 << 20):
                words, counts = _tokens(text_bytes(block.column("text")), hashes)
                distinct, codes, times = np.unique(words, return_inverse=True, return_counts=True)
                order = np.argsort(-times, kind="stable")  # small codes for frequent words
                distinct, codes = distinct[order], np.argsort(order)[codes]
                learn = block.column("learn").to_numpy(zero_copy_only=False).astype(bool)
                ids = pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()),
                                               block.column("id"))
                yield pa.RecordBatch.from_arrays(
                    [block.column("row").slice(0, 1), ids, pa.array([int(counts.sum())]),
                     pa.array([int(counts[learn].sum())]),
                     pa.array([_pack(np.diff(distinct, prepend=np.uint64(0)), codes.astype("<u4"),
                                     counts.astype("<i8"), learn.astype("u1"))], pa.binary())],
                    ["block", "ids", "tokens", "learned", "packed"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"block bigint, ids array<{kind}>, tokens bigint, learned bigint, "
                                "packed binary")


def _before(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The word before each token; before a text's first word stands END, as after its last."""
    before = np.append(codes[-1:], codes[:-1])
    before[np.cumsum(counts) - counts] = codes[-1]
    return before


class _Block:
    """The tokens of a block; ``keys`` are the hashes of its words and pairs, each once."""

    def __init__(self, packed: bytes) -> None:
        steps, self.codes, self.counts, self.text_learn = _unpack(packed, "<u8", "<u4", "<i8", "u1")
        self.distinct = np.cumsum(steps, dtype=np.uint64)
        self.learn = np.repeat(self.text_learn, self.counts)
        pairs = mix(mix(self.distinct)[_before(self.codes, self.counts)] + self.distinct[self.codes])
        self.keys, at = np.unique(np.concatenate([self.distinct, pairs]), return_inverse=True)
        self.word_at, self.pair_at = at[:len(self.distinct)], at[len(self.distinct):]

    def learned(self) -> np.ndarray:
        """For each key, twice its count in the texts to learn from, and one more for a word."""
        counts = np.bincount(self.pair_at, self.learn, len(self.keys)).astype("<u4")
        counts[self.word_at] = np.bincount(self.codes, self.learn, len(self.distinct))
        counts *= 2
        counts[self.word_at] += 1
        return counts

    def with_totals(self, totals: np.ndarray) -> bytes:
        """The packed tokens with each key's count over all blocks in place of its hash."""
        return _pack(self.codes, self.counts, self.text_learn, totals[self.word_at],
                     totals[self.pair_at])


class _Counted:
    """The tokens of a block with the total counts of words, contexts and pairs."""

    def __init__(self, packed: bytes) -> None:
        codes, self.counts, learn, words, self.pair = _unpack(
            packed, "<u4", "<i8", "u1", "<i8", "<i8")
        self.text_learn = learn.astype(bool)
        self.learn = np.repeat(self.text_learn, self.counts)
        self.word, self.context = words[codes], words[_before(codes, self.counts)]

    def estimates(self, deleted: int, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Context class, share after the context and share overall, less ``deleted``."""
        context = self.context - deleted
        level = np.ceil(np.log2(np.maximum(context, 0) + 1)).astype(np.int64)
        after = np.maximum(self.pair - deleted, 0) / np.maximum(context, 1)
        return np.minimum(level, CLASSES - 1), after, (self.word - deleted) / max(1, tokens - deleted)


def _grouped(batches: Iterator[pa.RecordBatch], key: str, *columns: str) -> Iterator[list[tuple]]:
    """Rows of a sorted partition with the same key, as (key, *columns); lists stay Arrow arrays."""
    def values(column: pa.Array) -> list:
        if pa.types.is_list(column.type):
            return [x.values for x in column]
        return column.to_pylist()

    rows = (row for batch in batches for row in zip(*(values(batch.column(c))
                                                      for c in (key, *columns))))
    for _, group in groupby(rows, lambda row: row[0]):
        yield list(group)


def _totals(blocks: DataFrame, parts: int) -> DataFrame:
    """(block, part, kinds, packed): the total counts of a block's keys, cut into ranges.

    ``kinds`` adds up to the number of distinct words in the texts to learn from.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(p << 64) // parts for p in range(parts)], np.uint64)
        for batch in batches:
            for first, packed in zip(*(batch.column(c).to_pylist() for c in ("block", "packed"))):
                block = _Block(packed)
                counts = block.learned()
                cuts = np.append(np.searchsorted(block.keys, edges), len(block.keys))
                asked = [(part, _pack(np.diff(block.keys[a:b], prepend=np.uint64(0)), counts[a:b]))
                         for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p for p, _ in asked], pa.int32()),
                     pa.array([first] * len(asked), pa.int64()),
                     pa.array([b for _, b in asked], pa.binary())], ["part", "block", "packed"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _grouped(batches, "part", "block", "packed"):
            asked = [_unpack(packed, "<u8", "<u4") for _, _, packed in rows]
            keys, at = np.unique(np.concatenate([np.cumsum(steps, dtype=np.uint64)
                                                 for steps, _ in asked]), return_inverse=True)
            counts = np.concatenate([c for _, c in asked])
            totals = np.bincount(at, counts >> 1, len(keys)).astype("<i8")
            is_word = np.zeros(len(keys), bool)
            is_word[at[counts & 1 == 1]] = True
            ends = np.cumsum([len(k) for k, _ in asked])
            packed = [_pack(totals[a]) for a in np.split(at, ends[:-1])]
            kinds = [int((is_word & (totals > 0)).sum())] + [0] * (len(rows) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for _, b, _ in rows], pa.int64()),
                 pa.array([p for p, _, _ in rows], pa.int32()), pa.array(kinds, pa.int64()),
                 pa.array(packed, pa.binary())], ["block", "part", "kinds", "packed"])

    asked = blocks.select("block", "packed").mapInArrow(ask, "part int, block bigint, packed binary")
    return asked.repartition(max(parts, 8), "part").sortWithinPartitions("part").mapInArrow(
        answer, "block bigint, part int, kinds bigint, packed binary")


def _with_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block of a sorted partition with the totals that follow it."""
    for (_, ids, _, packed), *totals in _grouped(batches, "block", "ids", "kinds", "packed"):
        counts = np.concatenate([_unpack(t[3], "<i8")[0] for t in totals])
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
             pa.array([sum(t[2] for t in totals)], pa.int64()),
             pa.array([_Block(packed).with_totals(counts)], pa.binary())], ["ids", "kinds", "packed"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, _Counted]]:
    for batch in batches:
        for ids, packed in zip(batch.column("ids"), batch.column("packed")):
            yield ids.values, _Counted(packed.as_py())


def _half_powers(share: np.ndarray) -> np.ndarray:
    """Step of a probability: 0 for none, else 1 + half-powers of two below one."""
    steps = np.round(-2 * np.log2(np.maximum(share, 1e-30))).astype(np.int64) + 1
    return np.where(share > 0, np.minimum(steps, STEPS - 1), 0)


def mixture_weights(cells: np.ndarray, counts: np.ndarray, uniform: float,
                    rounds: int = 60) -> np.ndarray:
    """Weights (class, estimate) by expectation-maximisation on a histogram.

    A cell numbers a context class and the steps of both estimates.
    """
    level, after, overall = np.unravel_index(cells, (CLASSES, STEPS, STEPS))
    chance = np.stack([np.where(s > 0, 2.0 ** (-(s - 1) / 2), 0) for s in (after, overall)]
                      + [np.full(len(cells), uniform)], axis=1)
    weights = np.full((CLASSES, 3), 1 / 3)
    for _ in range(rounds):
        share = weights[level] * chance
        share *= (counts / share.sum(1))[:, None]
        total = np.stack([np.bincount(level, share[:, k], CLASSES) for k in range(3)], axis=1)
        weights = (total + 0.1) / (total + 0.1).sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, learn, id_col: str = "doc_id", text_col: str = "text"
                ) -> DataFrame:
    """(id, learned, n_tokens, n_known, train_tokens, base_score, score) for every text.

    The model learns from rows where the condition ``learn`` holds. ``score`` is the base-10
    logarithm of the text's probability, ``base_score`` that under add-one word frequencies,
    ``n_known`` the tokens seen in training. Tokens are lower-cased (A-Z) words between ASCII
    white space and one end; a null text has just the end. Repeated rows count and score one
    by one. An empty table gives no rows.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(learn, F.lit(False)).alias("learn"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blocks = checkpointed(_blocks(rows))
    every, tokens = blocks.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "learned")]
                               ).first()
    parts = int(every // PART_TOKENS) + 1
    kind = rows.schema["id"].dataType.simpleString()
    counted = checkpointed(
        blocks.select("block", "ids", "packed")
        .unionByName(_totals(blocks, parts), allowMissingColumns=True)
        .repartition(max(parts, 8), "block").sortWithinPartitions("block", "part")  # nulls first
        .mapInArrow(_with_totals, f"ids array<{kind}>, kinds bigint, packed binary"))
    kinds = counted.agg(F.coalesce(F.sum("kinds"), F.lit(0))).first()[0]
    packed = counted.select("ids", "packed")
    uniform = 1 / (kinds + 1)

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in _counted(batches):
            level, after, overall = (e[block.learn] for e in block.estimates(1, tokens))
            cells, counts = np.unique(np.ravel_multi_index(
                (level, _half_powers(after), _half_powers(overall)), (CLASSES, STEPS, STEPS)),
                return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts)], ["cell", "n"])

    cells = packed.mapInArrow(histogram, "cell bigint, n bigint").groupBy("cell").agg(
        F.sum("n").alias("n")).toArrow()  # at most CLASSES * STEPS * STEPS rows
    weights = mixture_weights(cells.column("cell").to_numpy().astype(np.int64),
                              cells.column("n").to_numpy().astype(float), uniform)
    floor = float(np.log10(tokens + kinds + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _counted(batches):
            level, after, overall = block.estimates(0, tokens)
            share = weights[level]
            chance = share[:, 0] * after + share[:, 1] * overall + share[:, 2] * uniform
            starts = np.cumsum(block.counts) - block.counts
            known, base, model = (np.add.reduceat(x, starts) for x in (
                (block.word > 0).astype(np.int64), np.log10(block.word + 1), np.log10(chance)))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(block.text_learn), pa.array(block.counts), pa.array(known),
                 pa.array(base - block.counts * floor), pa.array(model)],
                ["id", "learned", "n_tokens", "n_known", "base_score", "score"])

    scored = packed.mapInArrow(score, f"id {kind}, learned boolean, n_tokens bigint, "
                                      "n_known bigint, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "learned", "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
