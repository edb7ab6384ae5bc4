"""Shards ordered along a Hilbert curve through several metadata columns.

Each column is quantised into equally filled steps; the steps are coordinates in a cube, and
the cube's cells are numbered along a Hilbert curve. Rows sorted by that number and cut into
runs of equal length give shards whose rows lie close together in every column at once, so a
filter on any of them reads few shards.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerlens.operators.ids import assign_ids
from ledgerlens.session import checkpointed


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points with ``bits``-bit coordinates.

    Skilling's transform: from the highest bit down, undo the turns and reflections of each
    sub-cube, then read the Gray code of the interleaved bits.
    """
    x = [np.array(c, np.int64) for c in coordinates]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            turned = (axis >> bit) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = (index << 1) | (((axis ^ flip) >> bit) & 1)
    return index


def _as_number(df: DataFrame, column: str) -> Column:
    """The column as a number in the same order.

    A string gives the seven bytes after the prefix that all its values share.
    """
    if isinstance(df.schema[column].dataType, NumericType):
        return F.col(column).cast("double")
    low, high = df.agg(F.min(column).cast("string"), F.max(column).cast("string")).first()
    low, high = (low or "").encode(), (high or "").encode()
    shared = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b),
                  min(len(low), len(high)))
    rest = F.substring(F.encode(F.col(column).cast("string"), "UTF-8"), shared + 1, 7)
    return F.conv(F.rpad(F.hex(rest), 14, "0"), 16, 10).cast("double")


def _steps(df: DataFrame, columns: Sequence[str], bits: int) -> list[Column]:
    """Each column's step, 0 to ``2**bits - 1``, with about as many rows in each; null is 0."""
    numbers = [_as_number(df, c) for c in columns]
    cuts = [i / (1 << bits) for i in range(1, 1 << bits)]
    bounds = df.agg(*[F.percentile_approx(n, cuts, 2000) for n in numbers]).first()

    def step(number: Column, edges: list[float] | None) -> Column:
        below = F.filter(F.lit(sorted(set(edges or [0.0]))), lambda edge: edge < number)
        return F.when(number.isNull(), 0).otherwise(F.size(below))

    return [step(n, b) for n, b in zip(numbers, bounds)]


def hilbert_shards(docs: DataFrame, dimensions: Sequence[str], shards: int,
                   id_col: str = "doc_id", text_col: str = "text", bits: int = 5) -> DataFrame:
    """(id, size, text_crc32, curve, shard, slot): every row's place in one of ``shards`` runs.

    Shards hold equal numbers of rows, at most one apart; ``slot`` counts from 0 in each.
    ``size`` is the text's UTF-8 length plus 8 and ``text_crc32`` its checksum, null as empty.
    Null dimensions count as the lowest step. Repeated rows take a slot each. An empty table
    gives no rows.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 8
    crc = F.crc32(F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8"))
    slim = checkpointed(docs.select(
        F.col(id_col).alias("_id"), size.alias("size"), crc.alias("text_crc32"),
        *[F.col(c).alias(f"_d{i}") for i, c in enumerate(dimensions)]))
    count = slim.count()

    @F.pandas_udf("long")
    def curve(steps: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index([steps[c].to_numpy() for c in steps], bits))

    steps = _steps(slim, [f"_d{i}" for i in range(len(dimensions))], bits)
    placed = slim.select("_id", "size", "text_crc32",
                         curve(F.struct(*[s.alias(f"s{i}") for i, s in enumerate(steps)]))
                         .alias("curve"))
    ranked = assign_ids(placed, ["curve", "_id", "text_crc32", "size"], start=0, id_col="rank")
    # The first count % shards shards hold one row more than the others.
    small, more = divmod(count, shards)
    edge = F.lit(more * (small + 1))
    rank = F.col("rank")
    shard = F.when(rank < edge, F.floor(rank / (small + 1))).otherwise(
        more + F.floor((rank - edge) / max(small, 1))).cast("int")
    first = F.col("shard") * small + F.least(F.col("shard"), F.lit(more))
    return ranked.withColumn("shard", shard).select(
        F.col("_id").alias(id_col), "size", "text_crc32", "curve", "shard",
        (rank - first).cast("long").alias("slot"))


def write_shards(docs: DataFrame, dimensions: Sequence[str], shards: int, path: str,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write every row of ``docs`` to one Parquet folder per shard, in slot order.

    Rows are matched with their places by number, so ids may be null or repeated.
    """
    rows = checkpointed(docs.withColumn("_row", F.monotonically_increasing_id()))
    keyed = rows.withColumn("_key", F.struct(id_col, "_row"))
    places = hilbert_shards(keyed, dimensions, shards, "_key", text_col).select(
        F.col("_key._row").alias("_row"), "shard", F.col("slot").alias("_slot"))
    (rows.join(places, "_row").repartition("shard").sortWithinPartitions("shard", "_slot")
     .drop("_row", "_slot").write.partitionBy("shard").parquet(path))
