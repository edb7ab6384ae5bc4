"""Filtering a text corpus before training: five stages from raw documents to token ids.

Each stage takes (spark, docs, folder) and works on all that the stage before it kept; the
folder holds the tables ``labels`` and ``benchmark`` besides ``documents``. Stages that filter
return rows of ``docs`` unchanged.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import block_naming, byte_bpe, decontaminate, jaccard_join, toxicity
from ledgerlens.session import scratch_path


def _placed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(row, doc): the rows of ``docs``, each with its place in the files it is read from.

    Places stay the same however the files are cut into tasks. Operators judge rows by them, so
    null and repeated document ids need no special care. Rows that no file holds are stored first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        row = F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("at"))
        return docs.select(row.alias("row"), F.struct(*docs.columns).alias("doc"))
    except AnalysisException:
        path = scratch_path(spark, "documents")
        docs.write.parquet(path)
        return _placed(spark, spark.read.parquet(path))


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select("row", "doc.doc_id", "doc.text")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``rows`` without those whose places are in ``dropped``."""
    return rows.join(dropped.select("row").distinct(), "row", "left_anti").select("doc.*")


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that count as toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(toxicity.toxicity_score(F.col("text"), model) < toxicity.TOXIC)


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest id."""
    rows = _placed(spark, docs)
    named = block_naming.exact_duplicates(
        _texts(rows).select(F.struct("doc_id", "row").alias("key"), "text"), id_col="key")
    return _without(rows, named.filter("not kept").select("key.row"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    rows = _placed(spark, docs)
    classes = jaccard_join.near_duplicates(_texts(rows), id_col="row")
    return _without(rows, classes.filter("not kept"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    rows, benchmark = _placed(spark, docs), spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(rows, decontaminate.benchmark_overlaps(_texts(rows), benchmark, id_col="row"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids, decodes): token ids, and whether they decode to the text again."""
    path = os.path.join(os.path.abspath(os.environ["TOKENIZER_DIR"]), "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(spark, f"file://{path}")
    keyed = docs.select(F.struct("doc_id", F.sha2("text", 256).alias("digest")).alias("key"),
                        "text")
    coded = byte_bpe.encode_documents(keyed, ranks, id_col="key", decode=True)
    same = F.sha2("decoded", 256) == F.coalesce("key.digest", F.sha2(F.lit(""), 256))
    return coded.select("key.doc_id", "ids", same.alias("decodes"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_duplicates", remove_copies),
    ("near_duplicates", remove_near_copies),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is stored and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
