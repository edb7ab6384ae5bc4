"""Benchmark passages in training documents, found with spaced seeds.

A seed is a mask over consecutive words: some places count, the others are ignored. Benchmark
and documents are hashed under the same masks at every word position, so a seed still meets
its counterpart when ignored words were replaced. Around each meeting the words are compared
one by one; a document is contaminated when enough of them agree within a window.

Benchmark seeds are summarised in a bit table sized by their number. Tasks use it to drop the
document positions that cannot match anything; what is left meets the benchmark in an ordinary
join. For a benchmark too large for such a table, all positions go to the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text_blocks import WORDS_ONLY, WordHashes, mix, text_bytes, text_slices
from ledgerlens.session import checkpointed

# Places that count. Whichever words an accepted overlap has replaced, one mask misses them all
# at some position: the first two hold for one replaced word in eight, the last one for two in
# the middle of eleven to fourteen.
MASKS = ("11111", "11100111", "11100000111")
WINDOW, AGREE = 16, 13  # words compared together, and how many must be equal
SHORT, LEAST = 8, 5  # items below SHORT words must be equal as a whole, below LEAST they don't count
REACH = WINDOW - LEAST  # words looked at on either side of a seed
CONTEXT = max(map(len, MASKS)) + 2 * REACH
LARGEST_TABLE = 1 << 28  # bits


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the counted words under a mask, at every position where it fits."""
    count = max(0, len(words) - len(mask) + 1)
    total = np.full(count, int(mask, 2), np.uint64)
    with np.errstate(over="ignore"):
        for k, counted in enumerate(mask):
            if counted == "1":
                total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:k + count]
    return mix(total)


def _bit_table(items: DataFrame) -> np.ndarray | None:
    """A Bloom filter of the seeds with two bits each, as 64-bit words; None if it got too large.

    At most an eighth of the bits are set.
    """
    bits = 1 << max(20, (16 * items.count()).bit_length())
    if bits > LARGEST_TABLE:
        return None
    cell = F.explode(F.array(F.shiftrightunsigned("seed", 32), F.col("seed"))).alias("cell")
    words = items.select(cell).select((F.col("cell").bitwiseAND(bits - 1)).alias("cell")).groupBy(
        F.shiftright("cell", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("set")).toArrow()
    table = np.zeros(bits // 64, np.uint64)
    table[words.column("word").to_numpy()] = words.column("set").to_numpy().view(np.uint64)
    return table


def _may_hold(table: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Which of the seeds the table may hold."""
    held = np.ones(len(seeds), bool)
    for shift in (0, 32):
        cell = (seeds >> np.uint64(shift)) & np.uint64(64 * len(table) - 1)
        bit = table[cell >> np.uint64(6)] >> (cell & np.uint64(63))
        held &= (bit & np.uint64(1)).astype(bool)
    return held


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts in one array, and where each text starts and ends there.

    Zeros follow each text, so no word's context reaches into another text.
    """
    sizes = np.array([len(words) for words in texts])
    starts = np.cumsum(sizes + CONTEXT) - sizes - CONTEXT
    joined = np.zeros(sizes.sum() + CONTEXT * len(texts), np.uint64)
    for start, words in zip(starts, texts):
        joined[start:start + len(words)] = words
    return joined, starts, starts + sizes


def _context(words: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The words around each position, one row each; 0 beyond the text."""
    padded = np.concatenate([np.zeros(REACH, np.uint64), words, np.zeros(CONTEXT, np.uint64)])
    return padded[positions[:, None] + np.arange(CONTEXT)]


def _seeds(rows: DataFrame, table: np.ndarray | None) -> DataFrame:
    """(id, seed, at, around): hashes at all positions, or only at those set in ``table``."""
    shared = None if table is None else rows.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 18):
                words, starts, ends = _joined(
                    [hashes.of(text.translate(WORDS_ONLY).split())
                     for text in text_bytes(part.column("text"))])
                owners, seeds, places = [], [], []
                for mask in MASKS:
                    found = seed_hashes(words, mask)
                    at = (np.arange(len(found)) if shared is None else
                          np.flatnonzero(_may_hold(shared.value, found)))
                    row = np.searchsorted(starts, at, side="right") - 1
                    inside = at + len(mask) <= ends[row]
                    owners.append(row[inside])
                    places.append(at[inside])
                    seeds.append(found[at[inside]])
                row, at = np.concatenate(owners), np.concatenate(places)
                if len(at):
                    flat = _context(words, at).view(np.int64).ravel()
                    offsets = np.arange(0, len(flat) + 1, CONTEXT, dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array(row)),
                         pa.array(np.concatenate(seeds).view(np.int64)),
                         pa.array((at - starts[row]).astype(np.int32)),
                         pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                        ["id", "seed", "at", "around"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, seed bigint, at int, around array<bigint>")


def _agreement(pairs: DataFrame, id_kind: str, item_kind: str) -> DataFrame:
    """Keep pairs whose words agree often enough in some window."""
    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy().reshape(-1, CONTEXT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ours, theirs = matrix(batch.column("around")), matrix(batch.column("item_around"))
            equal = (ours == theirs) & (ours != 0)
            sums = np.pad(np.cumsum(equal, axis=1), ((0, 0), (1, 0)))
            best = (sums[:, WINDOW:] - sums[:, :-WINDOW]).max(1)
            # An item shorter than the window has to agree in the same proportion.
            length = np.minimum((theirs != 0).sum(1), WINDOW)
            good = np.where(length < SHORT, best == length, best * WINDOW >= AGREE * length)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).filter(pa.array(good)) for c in ("id", "item_id", "at")),
                 pa.array(best[good].astype(np.int32))], ["id", "item_id", "at", "agreeing"])

    return pairs.mapInArrow(run, f"id {id_kind}, item_id {item_kind}, at int, agreeing int")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """(id, item_id, first_word, agreeing): contaminated documents and the items they repeat.

    An overlap is a window of 16 words, aligned without gaps, of which at least 13 are equal
    (for shorter items the same share of all words). Case and ASCII punctuation don't count.
    ``first_word`` is the position of the first seed found, ``agreeing`` the most equal words
    in one window. Items of five to seven words must occur as they are; shorter ones say too
    little and are ignored. Clean documents and null texts give no rows; repeated rows give one.
    """
    items = checkpointed(_seeds(benchmark.select(
        F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).distinct(), None))
    found = _seeds(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                   _bit_table(items))
    pairs = found.join(items.select(F.col("id").alias("item_id"), "seed",
                                    F.col("around").alias("item_around")), "seed")
    kinds = [pairs.schema[c].dataType.simpleString() for c in ("id", "item_id")]
    return _agreement(pairs, *kinds).groupBy("id", "item_id").agg(
        F.min("at").alias("first_word"), F.max("agreeing").alias("agreeing")
    ).withColumnRenamed("id", id_col)
