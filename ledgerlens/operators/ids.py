"""Dense, ordered row numbering without a single-partition window.

A global ``row_number()`` over ``Window.orderBy`` moves the whole table into
one task. Instead the rows are range-partitioned on the order (with a random
last key so that a run of tied rows can spread over several partitions),
sorted inside each partition and checkpointed. Each partition's row count is
then a table with one row per partition, whose running sum gives that
partition's first id; joining it back by partition number numbers every row
with consecutive ids. Only the partition counts (one small row per
partition) are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir

_PART, _POS, _N, _OFFSET = "_ids_part", "_ids_pos", "_ids_n", "_ids_offset"


def _as_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def assign_ids(df: DataFrame, order: Sequence[Column | str], start: int = 1,
               id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start + 1, ...`` in ``order``.

    Rows that tie on every order column get consecutive ids in an arbitrary
    order, which is only safe when such rows are interchangeable (exact
    copies). The result is independent of the input's partitioning.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _as_columns(order) + [F.rand(17)]
    ordered = df.repartitionByRange(max(1, n), *keys).sortWithinPartitions(*keys)
    # Freeze partition membership and in-partition order, so the counting
    # pass and the numbering pass see the same rows even if a task reruns.
    tagged = (ordered.withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_N))
    # One row per partition: a single-partition window here is bounded by
    # the partition count, not by the data.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum(_N).over(before), F.lit(0))
                            .cast("long").alias(_OFFSET))
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), _PART, "inner")
    new_id = (F.lit(start).cast("long") + F.col(_OFFSET) + local).alias(id_col)
    return numbered.select(new_id, *[F.col(c) for c in df.columns if c != id_col])


def next_id(df: DataFrame, id_col: str = "id") -> int:
    """One more than the largest id, or 1 for an empty table (a one-number aggregate)."""
    top = df.agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top) + 1
