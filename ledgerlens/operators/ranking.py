"""Top-k helpers that keep the sort distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most k rows per partition, so the table is never sorted globally;
    the rank is numbered over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, ranked.

    The rank filter is pushed below the window shuffle (WindowGroupLimit),
    so each task forwards at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("long"))
            .filter(F.col(rank_col) <= k))


# Rows per sub-list when a group's ordered list is built in pieces.
LIST_BUCKET_IDS = 1 << 16


def ordered_list(df: DataFrame, group: list[str], order: list[Column], value: Column,
                 buckets: list[Column]) -> DataFrame:
    """Per group, the ``value`` of every row in ``order``, as one array column ``values``.

    ``buckets`` must follow the order (rows of an earlier bucket come first),
    for example a range of the leading order key. Sorted sub-lists are
    built per (group, bucket) with map-side partial aggregation, so the
    sorting of a hot group is spread over many tasks; the last step only
    concatenates the group's sub-lists in bucket order.
    """
    keys = [b.alias(f"_b{i}") for i, b in enumerate(buckets)]
    item = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], value.alias("_v"))
    parts = (df.groupBy(*group, *keys)
             .agg(F.array_sort(F.collect_list(item)).alias("_s")))
    piece = F.struct(*[F.col(f"_b{i}") for i in range(len(buckets))],
                     F.transform("_s", lambda x: x["_v"]).alias("_vals"))
    whole = parts.groupBy(*group).agg(F.sort_array(F.collect_list(piece)).alias("_p"))
    return whole.select(*group, F.flatten(F.transform("_p", lambda p: p["_vals"])).alias("values"))
