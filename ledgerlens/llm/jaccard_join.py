"""Near duplicates by word shingles: a similarity join along chosen paths.

A document is the set of its five-word runs. Sets are split recursively: a run of the join
picks a random order of hashes, and the token (shingle) that comes first in a set sends it to
a bucket with all sets that share it. A bucket that is still large is split again on further
sampled tokens, two at a time, so that similar sets seldom part for good. Small buckets are
compared all against all by their sketches. Several runs, each with other tokens, bring the
share of similar pairs that meet to the target.

The sketch comparison only proposes families of possibly similar documents. Within a family
all sets are then compared exactly, tile by tile, so a link is counted once and no pair is
ever written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text_blocks import (WORDS_ONLY, WordHashes, mix, shingle_hashes, text_bytes,
                                        text_slices)
from ledgerlens.session import checkpointed

SHINGLE = 5
SKETCH = 128  # sampled tokens in a document's sketch, one byte of each
MARGIN = 0.16  # a sketch's estimate may fall short of the similarity by this (over 4 sigma)
BUCKET = 256  # sets compared all against all
TILE = 512  # sets of one side of an exact comparison between parts of a large family
SKETCHES = 8192  # sketches of one side of a comparison between parts of a large bucket
ALIKE = 0.75  # a bucket of which a split leaves this share together isn't worth splitting
DEPTH = 3  # splits before a bucket that is still large is compared in tiles


def runs_needed(threshold: float, recall: float) -> int:
    """Runs until a pair at the threshold has met with probability ``recall``.

    A run keeps a pair at its first split with probability ``threshold``; of later splits,
    on two tokens each, it survives any number with the fixed point of q = 1 - (1 - tq)^2.
    """
    later = max(0.0, (2 * threshold - 1) / threshold ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold * min(1.0, later)))


def _sets(texts: pa.Array, hashes: WordHashes) -> list[np.ndarray]:
    """The sorted set of shingle hashes of each text."""
    words = (hashes.of(t.translate(WORDS_ONLY).split()) for t in text_bytes(texts))
    return [np.unique(shingle_hashes(w, min(SHINGLE, max(1, len(w))))) for w in words]


def _keys(sets: list[np.ndarray]) -> pa.Array:
    """A 128-bit name for each set."""
    import xxhash

    return pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())


def _sketch(tokens: np.ndarray) -> bytes:
    """One byte of the least token under each of ``SKETCH`` hash functions."""
    low = (tokens >> np.uint64(32)).astype(np.uint32)
    factor = np.arange(SKETCH, dtype=np.uint32) * np.uint32(0x9E3779B2) + np.uint32(1)
    bias = (factor >> np.uint32(7)) * np.uint32(0x85EBCA6B)
    least = np.full(SKETCH, 2**32 - 1, np.uint32)
    for i in range(0, len(low), 512):
        part = low[i:i + 512, None] * factor + bias
        part ^= part >> np.uint32(15)
        part *= np.uint32(0x2C1B3C6D)
        np.minimum(least, part.min(0), out=least)
    return (least ^ (least >> np.uint32(11))).astype(np.uint8).tobytes()


def _signatures(rows: DataFrame, runs: int) -> DataFrame:
    """(id, size, key, roots, sketch): what the join needs to know of each text's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = _sets(part.column("text"), hashes)
                roots = [[int(mix(s + np.uint64(2 * r + 1)).min().view(np.int64))
                          for r in range(runs)] if len(s) else [] for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(s) for s in sets], pa.int32()),
                     _keys(sets), pa.array(roots, pa.list_(pa.int64())),
                     pa.array([_sketch(s) for s in sets], pa.binary())],
                    ["id", "size", "key", "roots", "sketch"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"id {kind}, size int, key binary, roots array<bigint>, sketch binary")


def _token_sets(rows: DataFrame) -> DataFrame:
    """(key, tokens): the set of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = _sets(part.column("text"), hashes)
                offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                tokens = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [_keys(sets), pa.ListArray.from_arrays(pa.array(offsets), tokens)],
                    ["key", "tokens"])

    return rows.mapInArrow(run, "key binary, tokens array<bigint>")


def _components(count: int, similar) -> np.ndarray:
    """Smallest member of each item's component; ``similar(i, others)`` marks i's partners.

    Items found once aren't compared with each other again, so a group of items that are
    mostly alike takes few comparisons.
    """
    label, left = np.arange(count), np.arange(count)
    while len(left):
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            near = similar(queue.pop(), left)
            label[left[near]] = root
            queue.extend(left[near])
            left = left[~near]
    return label


def _by_group(rows: pd.DataFrame, keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each key: many small groups share a task call."""
    rows = rows.sort_values([*keys, "node"], ignore_index=True)
    values = rows[keys].to_numpy()
    cuts = np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(rows)]):
        if end - start > 1:
            yield rows.iloc[start:end]


def _compare_sketches(groups: DataFrame, least: float) -> DataFrame:
    """(a, b): links that join the possibly similar sets of each bucket, at most one a set."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = [], []
        for group in _by_group(rows, ["path", "low", "high"]):
            node = group["node"].to_numpy()
            sketch = np.frombuffer(b"".join(group["sketch"]), np.uint8).reshape(-1, SKETCH)
            label = _components(
                len(node), lambda i, others: (sketch[others] == sketch[i]).mean(1) >= least)
            linked = label != np.arange(len(node))
            low.append(node[label[linked]])
            high.append(node[linked])
        return pd.DataFrame({"a": np.concatenate([*low, np.zeros(0, np.int64)]),
                             "b": np.concatenate([*high, np.zeros(0, np.int64)])})

    return _in_bins(groups, ["path", "low", "high"], 20_000).applyInPandas(
        links, "a bigint, b bigint")


def _in_bins(groups: DataFrame, keys: list[str], rows: int):
    """Whole groups dealt into bins of about ``rows`` rows."""
    bins = groups.count() // rows + 1
    return groups.groupBy(F.pmod(F.xxhash64(*keys), F.lit(bins)).alias("bin"))


def _tile_pairs(rows: DataFrame, tile: int) -> DataFrame:
    """Deal groups of ``n`` rows into tiles, one copy of a row for each pair its tile is in.

    Every two rows of a group meet in exactly one pair (low, high), or in all pairs of a tile
    with others if they share it; those count only where low = high.
    """
    tiles = F.ceil(F.col("n") / tile).cast("int")
    dealt = rows.withColumn("tile", F.pmod(F.xxhash64("node"), tiles).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    return dealt.withColumn("low", F.least("tile", "other")).withColumn(
        "high", F.greatest("tile", "other")).drop("other")


def _parts(level: DataFrame) -> DataFrame:
    """Each bucket split along two sampled tokens: its rows twice, with the ``part`` they go to."""
    choice = F.explode(F.array(*[F.pmod(F.xxhash64("path", F.lit(k)), F.lit(SKETCH))
                                 for k in (1, 2)])).alias("place")
    return level.select("node", "sketch", "path", "n", choice).withColumn(
        "part", F.xxhash64("path", "place", F.substring(
            F.col("sketch"), (F.col("place") + 1).cast("int"), F.lit(1))))


def _candidate_links(sets: DataFrame, least: float) -> DataFrame:
    """Split sets along sampled tokens until the buckets are small, then compare sketches.

    A bucket that holds mostly similar sets stays large however it is split, and each split
    would double its rows. Since similar sets take few comparisons, it is compared at once, in
    pairs of tiles, as are buckets that are still large after ``DEPTH`` splits.
    """
    level = sets.select("node", "sketch", F.posexplode("roots").alias("run", "root")).select(
        "node", "sketch", F.xxhash64("run", "root").alias("path"))
    found = []
    for depth in range(DEPTH + 1):
        sizes = level.groupBy("path").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        level = checkpointed(level.join(sizes, "path"))
        large = level.filter(F.col("n") > BUCKET)
        if depth == DEPTH or large.isEmpty():
            found.append(checkpointed(_compare_sketches(_tile_pairs(level, SKETCHES), least)))
            break
        alike = checkpointed(
            _parts(large).groupBy("path", "n", "part").agg(F.count(F.lit(1)).alias("together"))
            .filter(F.col("together") >= ALIKE * F.col("n")).select("path").distinct())
        ready = level.filter(F.col("n") <= BUCKET).unionByName(large.join(alike, "path", "left_semi"))
        found.append(checkpointed(_compare_sketches(_tile_pairs(ready, SKETCHES), least)))
        level = _parts(large.join(alike, "path", "left_anti")).select(
            "node", "sketch", F.col("part").alias("path"))
    return reduce(DataFrame.unionByName, found).distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, root): each linked node with the smallest node of its component.

    Alternates two moves until nothing changes (Kiveris et al., 2014): every node hands its
    larger neighbours to the smallest node it knows, then its smaller ones. Distances shrink
    quickly, and only one star around each component's smallest node stays as it is.
    """
    edges = checkpointed(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                         .filter("a <> b").distinct())
    while True:
        least = (edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                 .groupBy("a").agg(F.min("b").alias("near")))
        large = checkpointed(edges.join(least, "a").select(
            F.least("a", "near").alias("a"), "b").distinct())
        low = large.groupBy("b").agg(F.min("a").alias("root"))
        small = large.join(low, "b")
        following = checkpointed(
            low.select(F.col("root").alias("a"), "b").unionByName(
                small.filter("a <> root").select(F.col("root").alias("a"), F.col("a").alias("b")))
            .distinct())
        if following.count() == edges.count() and following.exceptAll(edges).isEmpty():
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
        edges = following


def _similar(group: pd.DataFrame, threshold: float) -> np.ndarray:
    """Which sets of a group are similar: all intersections by products of incidence tables."""
    size = group["tokens"].map(len).to_numpy()
    owner = np.repeat(np.arange(len(group)), size)
    _, token, seen = np.unique(np.concatenate(group["tokens"].to_list()),
                               return_inverse=True, return_counts=True)
    common = seen > 1
    owner, token = owner[common[token]], (np.cumsum(common) - 1)[token[common[token]]]
    shared = np.zeros((len(group), len(group)), np.float32)
    for start in range(0, int(common.sum()), 4096):
        part = (token >= start) & (token < start + 4096)
        table = np.zeros((len(group), min(4096, int(common.sum()) - start)), np.float32)
        table[owner[part], token[part] - start] = 1
        shared += table @ table.T
    similar = shared >= threshold * (size[:, None] + size - shared) - 1e-3
    np.fill_diagonal(similar, False)
    return similar


def _exact_links(members: DataFrame, threshold: float) -> DataFrame:
    """(node, links, root): every set's similar partners, for each pair of its family's tiles.

    ``members`` has (family, node, copies, tokens). ``links`` counts the documents behind the
    partners; ``root`` is the smallest node that similar sets of the pair lead to.
    """
    sizes = members.groupBy("family").agg(F.count(F.lit(1)).alias("n"))
    pairs = _tile_pairs(members.join(sizes, "family"), TILE)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"node": [], "links": [], "root": []}, dtype="int64")]
        for group in _by_group(rows, ["family", "low", "high"]):
            similar = _similar(group, threshold)
            if group["low"].iloc[0] != group["high"].iloc[0]:
                tile = group["tile"].to_numpy()
                similar &= tile[:, None] != tile
            node = group["node"].to_numpy()
            label = _components(len(node), lambda i, others: similar[i, others])
            parts.append(pd.DataFrame({"node": node, "links": similar @ group["copies"].to_numpy(),
                                       "root": node[label]}))
        return pd.concat(parts)

    return _in_bins(pairs, ["family", "low", "high"], 4000).applyInPandas(
        compare, "node bigint, links bigint, root bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """(id, class_id, class_size, links, kept): one row per document.

    Documents whose sets of five-word runs have a Jaccard similarity of at least ``threshold``
    are linked; ``links`` counts a document's partners, ``class_id`` is the smallest id among
    all that are linked directly or through others, and ``kept`` marks the row that has it.
    Case and ASCII punctuation don't count. A text of fewer than five words is one run; texts
    without words, null ones included, link to nothing. Rows with repeated or null ids count
    one by one; a null id comes last.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = checkpointed(_signatures(rows, runs_needed(threshold, recall)).withColumn(
        "row", F.monotonically_increasing_id()))
    # Documents with equal sets count as one node from here on.
    nodes = checkpointed(signed.filter("size > 0").groupBy("key").agg(
        F.min("row").alias("node"), F.count(F.lit(1)).alias("copies"),
        F.min_by(F.struct("id", "roots", "sketch"), "row").alias("of"))
        .select("key", "node", "copies", "of.*"))
    families = connected(_candidate_links(nodes, threshold - MARGIN))
    heads = families.select(F.col("root").alias("node"), "root").distinct()
    members = checkpointed(families.unionByName(heads).withColumnRenamed("root", "family").join(
        nodes.select("node", "key", "id", "copies"), "node"))
    wanted = members.select(F.col("id").alias("wanted")).distinct()
    sets = _token_sets(rows.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi"))
    exact = checkpointed(_exact_links(
        members.join(sets.dropDuplicates(["key"]), "key"), threshold))
    classes = connected(exact.select(F.col("root").alias("a"), F.col("node").alias("b")))
    partners = exact.groupBy("node").agg(F.sum("links").alias("partners"))
    about = nodes.select("key", "node", "copies").join(classes, "node", "left").join(
        partners, "node", "left")
    placed = checkpointed(signed.select("row", "id", "size", "key").join(about, "key", "left")
                          .select("row", "id", F.coalesce("root", "node", "row").alias("root"),
                                  F.coalesce(F.col("copies") - 1 + F.coalesce(
                                      "partners", F.lit(0)), F.lit(0)).alias("links")))
    # Stored, so that the join can split the rows of a very large class.
    groups = checkpointed(placed.groupBy("root").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"),
        F.count(F.lit(1)).alias("class_size")))
    return placed.join(groups, "root").select(
        F.col("id").alias(id_col), F.col("first.id").alias("class_id"), "class_size", "links",
        (F.col("row") == F.col("first.row")).alias("kept"))
