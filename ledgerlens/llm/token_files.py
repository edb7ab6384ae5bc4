"""Token ids in ORC files, for training jobs that read by stripe or by document.

Documents are range-partitioned and sorted by id, encoded, and written as ORC: ids are
run-length encoded integers, each stripe and row group carries minimum and maximum ids, and
a Bloom filter on the document id lets a reader skip whatever cannot hold a wanted document.
Row order in the files is document order, so a document's offset in the whole token stream is
the number of tokens before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.byte_bpe import SPLIT_PATTERN, Encoder, no_collection
from ledgerlens.llm.text_blocks import text_slices
from ledgerlens.session import checkpointed

BLOCK = 4 << 20  # bytes of texts that are encoded together
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
}


def _visible_bytes() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class LibraryEncoder(Encoder):
    """Encodes texts with the byte-level BPE model of a ``tokenizers`` definition.

    Each distinct word goes to the model once; strings of special tokens are ordinary text.
    """

    least_uses = 1  # the model takes longer than a look into memory

    def __init__(self, definition: str, pattern: str = SPLIT_PATTERN) -> None:
        from tokenizers import Tokenizer

        super().__init__(None, pattern)
        self.tokenize = Tokenizer.from_str(definition).model.tokenize
        self.visible = _visible_bytes()

    def _shown(self, words: list[str]) -> list[str]:
        """The words as the vocabulary spells their bytes.

        Byte 255 is in no UTF-8 text, so it can stand between them.
        """
        joined = "\udcff".join(words).encode("utf-8", "surrogateescape")
        return joined.decode("latin-1").translate(self.visible).split(self.visible[255])

    def _encode_words(self, words: set[str]) -> dict[str, bytes]:
        words = list(words)
        coded = [self.tokenize(s) for s in self._shown(words)] if words else []
        packed = np.array([token.id for tokens in coded for token in tokens], "<i4").tobytes()
        ends = (4 * np.cumsum([0, *map(len, coded)])).tolist()
        return {w: packed[a:b] for w, a, b in zip(words, ends, ends[1:])}


@lru_cache(maxsize=1)
def _worker_encoder(definition: str) -> LibraryEncoder:
    """A Python worker's encoder, which its next tasks use again."""
    return LibraryEncoder(definition)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write (doc_id, position, ids) in document order.

    ``position`` grows over the files in document order; its upper bits number the file.
    Null texts hold just the end id, null document ids come first, repeated ids keep a row
    each. An empty table writes an empty folder.
    """
    spark = docs.sparkSession
    lines = spark.read.text(tokenizer_path, wholetext=True).first()[0]  # a vocabulary file
    definition = spark.sparkContext.broadcast(lines)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(definition.value)
        with no_collection():
            for batch in batches:
                for part in text_slices(batch, "text", BLOCK):
                    ids = encoder.encode(part.column("text"))
                    ends = ids.offsets.to_numpy()
                    values = np.insert(ids.values.to_numpy(), ends[1:], end_id)
                    ids = pa.ListArray.from_arrays(
                        pa.array(ends + np.arange(len(ends), dtype=np.int32)), pa.array(values))
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    (rows.mapInArrow(run, f"doc_id {kind}, ids array<int>")
     .select("doc_id", F.monotonically_increasing_id().alias("position"), "ids")
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str,
                     doc_ids: Sequence[int] | None = None) -> DataFrame:
    """The rows of token files; with ``doc_ids``, only those, skipping files and stripes."""
    rows = spark.read.orc(path)
    return rows if doc_ids is None else rows.filter(F.col("doc_id").isin(list(doc_ids)))


def token_offsets(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): where each document lies in the token stream.

    ``ids_crc32`` covers the ids as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            packed = memoryview(ids.values.to_numpy().astype("<u4", copy=False)).cast("B")
            bounds = ids.offsets.to_numpy().astype(np.int64)
            sums = [zlib.crc32(packed[a * 4:b * 4]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("position"),
                 pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                ["doc_id", "position", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    # Read twice below; a few numbers for each document, so that the ids are read once.
    sizes = checkpointed(tokens.mapInArrow(
        run, f"doc_id {kind}, position bigint, n_tokens bigint, ids_crc32 bigint"
    ).withColumn("file", F.shiftright("position", 33)))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = sizes.groupBy("file").agg(F.sum("n_tokens").alias("n"))  # a row for each file
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file").orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1)
    return sizes.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("base") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .alias("start"), "n_tokens", "ids_crc32")
