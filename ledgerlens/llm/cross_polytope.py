"""Near-duplicate embeddings, found by cross-polytope hashing.

A vector is rotated at random, by three rounds of random signs and a fast Hadamard transform,
and hashed to the axis it then lies nearest to: one of the corners of a cross-polytope. Several
such hashes name a bucket of one table. Each vector also goes to the buckets that it would have
fallen into had one hash taken its second choice (multiprobe), so few tables suffice.

Vectors of a bucket are compared exactly. Two vectors that meet in several buckets count in the
first of them only, so links are counted where they are found and no pair is written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.jaccard_join import connected
from ledgerlens.llm.text_blocks import mix
from ledgerlens.session import checkpointed

TILE = 4096  # vectors of one side of a comparison between parts of a large bucket
BIN = 20_000  # rows of whole buckets that share a task call
CROWD = 4096  # vectors that would share a bucket of one hash before another hash is added


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two.

    The rows lie side by side in memory meanwhile, so that each step adds up long runs.
    """
    rows, width = x.shape
    x = np.ascontiguousarray(x.T)
    half = 1
    while half < width:
        x = x.reshape(width // (2 * half), 2, half * rows)
        x = np.stack([x[:, 0] + x[:, 1], x[:, 0] - x[:, 1]], 1)
        half *= 2
    return x.reshape(width, rows).T / math.sqrt(width)


@dataclass(frozen=True)
class Tables:
    """Hash functions for vectors of one width: ``tables`` times ``hashes`` rotations."""

    tables: int
    hashes: int
    seed: int = 0

    def codes(self, unit: np.ndarray) -> np.ndarray:
        """The buckets of each row: (rows, tables, 1 + hashes), the first choice first."""
        width = 1 << max(1, (unit.shape[1] - 1).bit_length())
        padded = np.zeros((len(unit), width))
        padded[:, :unit.shape[1]] = unit
        signs = np.random.default_rng(self.seed).choice(
            [-1.0, 1.0], (self.tables, self.hashes, 3, width))
        out = np.empty((len(unit), self.tables, 1 + self.hashes), np.uint64)
        for table in range(self.tables):
            chosen = []
            for three in signs[table]:
                turned = padded
                for sign in three:
                    turned = hadamard(turned * sign)
                two = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
                size = np.take_along_axis(turned, two, 1)
                order = np.argsort(-np.abs(size), axis=1)
                two, size = (np.take_along_axis(a, order, 1) for a in (two, size))
                chosen.append((2 * two + (size < 0)).astype(np.uint64))
            for probe in range(1 + self.hashes):
                code = np.full(len(unit), table, np.uint64)
                for k, corners in enumerate(chosen):
                    code = mix(code * np.uint64(0x10001) + corners[:, int(probe == k + 1)])
                out[:, table, probe] = code
        return out


def fit_tables(vectors: int, width: int, threshold: float, recall: float) -> Tables:
    """Enough tables that pairs just at the threshold meet with probability ``recall``.

    The chance to meet in one table is measured on made-up pairs at that similarity.
    """
    corners = 2 << max(1, (width - 1).bit_length())
    hashes = max(1, math.ceil(math.log(max(1, vectors) / CROWD, corners)))
    draw = np.random.default_rng(1)
    a, b = (draw.normal(size=(500, width)) for _ in range(2))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    b = threshold * a + math.sqrt(1 - threshold ** 2) * b
    trial = Tables(8, hashes)
    met = (trial.codes(a)[..., None] == trial.codes(b)[:, :, None]).any((2, 3)).mean()
    met = min(max(met, 0.01), 0.99)
    return Tables(math.ceil(math.log(1 - recall) / math.log(1 - met)), hashes)


def _unit_vectors(rows: DataFrame) -> DataFrame:
    """(row, id, label, width, unit): every vector scaled to length one.

    ``unit`` is null where a vector can't link: null, zero or not finite, or without a label.
    """
    def unit(vector: pa.ListScalar) -> bytes | None:
        x = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)  # nulls become NaN
        if not x.any() or not np.isfinite(x).all():
            return None
        x = x / np.abs(x).max()
        return (x / np.linalg.norm(x) + 0.0).tobytes()  # no negative zeros

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [unit(v) if v.is_valid and label.is_valid else None
                     for v, label in zip(batch.column("vector"), batch.column("label"))]
            width = pa.array([u and len(u) // 8 for u in units], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), width, pa.array(units, pa.binary())],
                ["id", "label", "width", "unit"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(
        run, f"id {kinds['id']}, label {kinds['label']}, width int, unit binary").withColumn(
        "row", F.monotonically_increasing_id())


def _hashed(nodes: DataFrame, tables: dict[int, Tables]) -> DataFrame:
    """``nodes`` with the buckets of each vector."""
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                part = batch.take(pa.array(np.flatnonzero(widths == width)))
                unit = np.frombuffer(b"".join(part.column("unit").to_pylist())).reshape(-1, width)
                codes = tables[int(width)].codes(unit).view(np.int64).reshape(len(unit), -1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(codes), pa.list_(pa.int64()))],
                    [*part.schema.names, "codes"])

    return nodes.mapInArrow(run, ", ".join([*fields, "codes array<bigint>"]))


def _in_tiles(nodes: DataFrame) -> DataFrame:
    """A row for each bucket of a vector that holds others too.

    Buckets of more than ``TILE`` vectors are dealt into tiles; every two tiles of a bucket
    meet once, and so do the vectors of one tile.
    """
    bucket = ["label", "width", "code"]
    spread = nodes.withColumn("code", F.explode(F.array_distinct("codes")))
    sizes = spread.groupBy(*bucket).agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
    tiles = F.ceil(F.col("held") / TILE).cast("int")
    dealt = spread.join(sizes, bucket).withColumn(
        "tile", F.pmod(F.xxhash64("node"), tiles).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    return dealt.select("node", "copies", "unit", "codes", "tile", "code", F.xxhash64(
        *bucket, F.least("tile", "other"), F.greatest("tile", "other")).alias("place"),
        (F.col("tile") == F.col("other")).alias("alone"))


def _first_meeting(a: np.ndarray, b: np.ndarray, code: int) -> np.ndarray:
    """Which pairs have ``code`` as the first of the codes of ``a`` that ``b`` has too."""
    common = (a[:, :, None] == b[:, None, :]).any(2)
    return a[np.arange(len(a)), common.argmax(1)] == code


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of each pair; ``root`` leads from an item to its component's least."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def _links_in_bucket(group: dict[str, np.ndarray], threshold: float
                     ) -> tuple[np.ndarray, np.ndarray]:
    """(links, root): for each vector its partners' copies, and the least node of its component.

    ``group`` has the columns of the bucket's rows, by ascending node.
    """
    node, copies, tile, code = group["node"], group["copies"], group["tile"], group["code"][0]
    unit = np.frombuffer(b"".join(group["unit"])).reshape(len(node), -1)
    codes = np.sort(np.stack(group["codes"]), 1)
    across = not group["alone"].all()
    links, root = np.zeros(len(node), np.int64), np.arange(len(node))
    step = max(1, (1 << 20) // len(node))
    for start in range(0, len(node), step):
        near = unit[start:start + step] @ unit.T >= threshold
        a, b = np.nonzero(near)
        a += start
        pair = (a < b) & ((tile[a] != tile[b]) | (not across))
        a, b = a[pair], b[pair]
        for at in range(0, len(a), 1 << 16):
            i, j = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
            first = _first_meeting(codes[i], codes[j], code)
            i, j = i[first], j[first]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            merge(root, i, j)
    return links, node[root]


def _found_links(nodes: DataFrame, threshold: float) -> DataFrame:
    """(node, links, root) of each vector that has partners, in each bucket where it met them."""
    tiled = checkpointed(_in_tiles(nodes))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "code", "node"])
        starts = np.flatnonzero(~rows.duplicated(["place", "code"]))
        columns = {name: rows[name].to_numpy() for name in rows}
        parts = []
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            group = {name: values[start:end] for name, values in columns.items()}
            links, root = _links_in_bucket(group, threshold)
            hit = links > 0
            parts.append(np.stack([group["node"][hit], links[hit], root[hit]], 1))
        return pd.DataFrame(np.concatenate(parts), columns=["node", "links", "root"])

    bins = tiled.count() // BIN + 1
    return tiled.groupBy(F.pmod("place", F.lit(bins)).alias("bin")).applyInPandas(
        compare, "node bigint, links bigint, root bigint")


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", threshold: float = 0.93,
                 recall: float = 0.9999) -> DataFrame:
    """(id, n_links, component_id, kept): one row per vector.

    Vectors of one label and width are linked if their cosine is at least ``threshold``; each
    such pair is found with a probability of ``recall`` or more. ``n_links`` counts a vector's
    partners, ``component_id`` is the smallest id among all that are linked directly or through
    others, and ``kept`` marks the row that has it.

    Vectors that are null, zero, empty or hold a null or non-finite component link to nothing,
    nor do those without a label. Rows with repeated or null ids count one by one; a null id
    comes last. Other columns are ignored, an empty table gives no rows.
    """
    rows = checkpointed(_unit_vectors(vectors.select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
        F.col(label_col).alias("label"))))
    # Equal vectors count as one node from here on.
    same = ["label", "width", "unit"]
    nodes = checkpointed(rows.filter("unit is not null").groupBy(*same).agg(
        F.min("row").alias("node"), F.count(F.lit(1)).alias("copies")))
    tables = {r["width"]: fit_tables(r["count"], r["width"], threshold, recall)
              for r in nodes.groupBy("width").count().collect()}
    found = checkpointed(_found_links(_hashed(nodes, tables), threshold))
    components = connected(found.select(F.col("root").alias("a"), F.col("node").alias("b")))
    partners = found.groupBy("node").agg(F.sum("links").alias("partners"))
    # Stored, so that the joins below can split the rows of a very common vector or component.
    about = checkpointed(nodes.join(components, "node", "left").join(partners, "node", "left")
                         .select(*same, F.coalesce("root", "node").alias("root"), (
                             F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("links")))
    placed = checkpointed(rows.join(about, same, "left").select(
        "row", "id", F.coalesce("root", "row").alias("root"),
        F.coalesce("links", F.lit(0)).alias("n_links")))
    first = checkpointed(placed.groupBy("root").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")))
    return placed.join(first, "root").select(
        F.col("id").alias(id_col), "n_links", F.col("first.id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"))
