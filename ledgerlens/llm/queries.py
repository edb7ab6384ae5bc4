"""Ready-made jobs over a folder with the tables ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (block_naming, byte_bpe, cross_polytope, decontaminate,
                            hilbert_shards, interpolated_lm, jaccard_join, piece_table, pseudonyms,
                            quality_cnn, spelling_variants, token_files, toxicity)
from ledgerlens.llm.labelled import fold
from ledgerlens.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return "file://" + os.path.join(os.path.abspath(os.environ["TOKENIZER_DIR"]), name)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of equal row counts, near in language, source, length and id."""
    placed = hilbert_shards.hilbert_shards(
        _table(spark, folder, "documents"), ["lang", "source", "n_chars", "doc_id"], shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every text encoded to token ids and decoded again, with checksums of both."""
    ranks = byte_bpe.read_ranks(spark, _tokenizer("byte_bpe_multi_50k.tiktoken"))
    coded = byte_bpe.encode_documents(_table(spark, folder, "documents"), ranks, decode=True)
    listed = F.translate(F.col("ids").cast("string"), "[] ", "")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents with equal texts stays: the one with the largest id."""
    return block_naming.exact_duplicates(_table(spark, folder, "documents"))


def token_file_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, and from them each document's place in the stream."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path,
                                  _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.token_offsets(token_files.read_token_files(spark, path))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text, learned outside the fifth of documents that is held out."""
    docs, held = _table(spark, folder, "documents"), fold("doc_id", 5) == 0
    model = quality_cnn.fit_quality(docs, _table(spark, folder, "labels").filter(~held))
    return _scored(docs, held, quality_cnn.quality_score(F.col("text"), model), 0.3)


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text, learned outside the quarter of documents that is held out."""
    docs, held = _table(spark, folder, "documents"), fold("doc_id", 4) == 2
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").filter(~held))
    return _scored(docs, held, toxicity.toxicity_score(F.col("text"), model),
                   toxicity.TOXIC)


def _scored(docs: DataFrame, held: Column, score: Column, least: float) -> DataFrame:
    return docs.select("doc_id", held.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= least).cast("int"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat benchmark passages, with the items they repeat."""
    return decontaminate.benchmark_overlaps(_table(spark, folder, "documents"),
                                            _table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every text, learned outside the seventh that is held out."""
    scored = interpolated_lm.score_texts(_table(spark, folder, "documents"),
                                         fold("doc_id", 7) != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every text with personal data replaced by pseudonyms.

    The key is the setting ``spark.ledgerlens.pseudonym.key``; without it, a fixed one that
    protects nothing.
    """
    key = spark.conf.get("spark.ledgerlens.pseudonym.key", "not secret").encode()
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", pseudonyms.pseudonyms(F.col("text"), key).alias("new")).select(
        "doc_id", "new.text", "new.replaced")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links to near copies with its label, and its component."""
    return cross_polytope.near_vectors(_table(spark, folder, "embeddings"))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How half of the texts are rearranged for fill-in-the-middle training, with checksums."""
    return piece_table.fill_in_middle(_table(spark, folder, "documents")).drop("output")


def frequent_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent words with their more frequent spellings; one run in 199 is mistyped first."""
    words = spelling_variants.count_words(_table(spark, folder, "documents"), damaged_every=199)
    return spelling_variants.spelling_variants(words)
