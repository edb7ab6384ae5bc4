"""Exact duplicates by deterministic block naming.

Each text is cut into blocks of a fixed number of bytes. The distinct blocks are sorted and
named with integers, so that two blocks have one name exactly when their bytes are equal.
Adjacent pairs of names are then named in the same way, level by level, until each document
is left with one name: its identity. No hash ever decides that two texts are equal.

Everything is a DataFrame expression. A text crosses the network once, when its blocks are
sorted for naming. Blocks that very many documents share are few (a bounded number can be
that frequent), so they are named first, from one row per task, and looked up where they are
read instead of meeting in one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed

# At most this many of the most frequent blocks are named ahead of the others.
FREQUENT_BLOCKS = 256
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; null becomes empty.

    ``lower`` changes other letters too, so it serves only texts that have none.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def _blocks(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """(row, id, digest, at, bytes): every document's blocks; an empty text has one, empty."""
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.encode(lower_ascii(F.col(text_col)), "UTF-8").alias("raw"))
    cut = texts.select(
        "row", "id", "raw", F.sha2("raw", 256).alias("digest"),
        F.explode(F.sequence(F.lit(0), F.greatest(
            F.floor((F.octet_length("raw") - 1) / size), F.lit(0)).cast("int"))).alias("at"))
    return cut.select("row", "id", "digest", "at",
                      F.substring("raw", F.col("at") * size + 1, F.lit(size)).alias("bytes"))


def _frequent(blocks: DataFrame) -> DataFrame:
    """(bytes, known): the most frequent blocks with names below zero."""
    top = (blocks.groupBy(F.xxhash64("bytes").alias("h")).count().filter("count > 100")
           .orderBy(F.desc("count"), "h").limit(FREQUENT_BLOCKS))
    hashes = [r["h"] for r in top.collect()]
    distinct = blocks.filter(F.xxhash64("bytes").isin(hashes)).select("bytes").distinct()
    return distinct.select("bytes", (-F.row_number().over(Window.orderBy("bytes")))
                           .cast("long").alias("known"))


def _name(rows: DataFrame, keys: list[str], groups: int) -> Column:
    """Integer names for the sorted distinct values of ``keys``.

    Equal values fall into one of ``groups`` groups by hash; a name combines the value's
    rank within its sorted group with the group's number, so it is unique.
    """
    window = Window.partitionBy("part").orderBy(*keys)
    return F.dense_rank().over(window).cast("long") * groups + F.col("part")


def name_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   block_bytes: int = 8192) -> DataFrame:
    """(row, id, digest, level, name): one identity (level, name) per document row.

    Two rows share ``level`` and ``name`` exactly when their texts are equal after
    lower-casing A-Z; null counts as empty. ``row`` tells rows with a repeated or null id
    apart, ``digest`` is the SHA-256 of the normalised text. An empty table gives no rows.
    """
    size = docs.agg(F.sum(F.octet_length(text_col)), F.max(F.octet_length(text_col))).first()
    total, longest = size[0] or 0, size[1] or 0
    groups = int(total // (2 << 20)) + 1
    blocks = _blocks(docs, id_col, text_col, block_bytes)
    known = F.broadcast(_frequent(blocks))  # at most FREQUENT_BLOCKS blocks of fixed size
    spread = blocks.join(known, "bytes", "left").select(
        "row", "id", "digest", "at", "known",
        F.when(F.col("known").isNull(), F.col("bytes")).alias("bytes"),
        F.when(F.col("known").isNull(), F.pmod(F.xxhash64("bytes"), F.lit(groups)))
        .otherwise(F.pmod(F.xxhash64("row"), F.lit(groups))).alias("part"))
    nodes = checkpointed(spread.select(
        "row", "id", "at", F.when(F.col("at") == 0, F.col("digest")).alias("digest"),
        F.coalesce("known", _name(spread, ["bytes"], groups)).alias("name")))

    level, width, done = 0, longest // block_bytes + 1, []
    while width > 1:
        # A document whose only node is at position 0 is finished at this level.
        last = nodes.groupBy("row").agg(F.max("at").alias("last"))
        nodes = nodes.join(last, "row")
        done.append(nodes.filter("last = 0").select(
            "row", "id", "digest", F.lit(level).alias("level"), "name"))
        pairs = checkpointed(
            nodes.filter("last > 0").groupBy("row", F.floor(F.col("at") / 2).alias("at"))
            .agg(F.max("id").alias("id"), F.max("digest").alias("digest"),
                 F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("a"),
                 F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(0))
                 .alias("b")))
        distinct = pairs.select("a", "b").distinct().withColumn(
            "part", F.pmod(F.xxhash64("a", "b"), F.lit(groups)))
        named = distinct.select("a", "b", _name(distinct, ["a", "b"], groups).alias("name"))
        nodes = checkpointed(pairs.join(named, ["a", "b"])
                             .select("row", "id", "at", "digest", "name"))
        level, width = level + 1, (width + 1) // 2
    result = nodes.select("row", "id", "digest", F.lit(level).alias("level"), "name")
    for part in done:
        result = result.unionByName(part)
    return result


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = 8192) -> DataFrame:
    """One row per document: which of the rows with an equal text stays.

    Returns ``id_col``, ``keep_id`` (the largest id among equal texts), ``group_size``,
    ``kept`` and ``text_sha256``. Texts are equal when they are identical after lower-casing
    A-Z; null counts as empty. Null ids sort below all others; of rows that also share the
    id, one stays. Other columns of ``docs`` are ignored.
    """
    named = name_documents(docs, id_col, text_col, block_bytes)
    # Stored, so that the join can split the rows of a very large group.
    groups = checkpointed(named.groupBy("level", "name").agg(
        F.max(F.struct("id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")))
    return named.join(groups, ["level", "name"]).select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), F.col("digest").alias("text_sha256"))
