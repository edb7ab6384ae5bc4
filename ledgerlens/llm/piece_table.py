"""Fill-in-the-middle training texts, rearranged as piece tables.

A document is a list of descriptors (buffer, start, length) over two buffers that never
change: its own bytes and the sentinels. Cutting a text splits a descriptor, an arrangement
permutes the descriptors, and the inverse permutation gives the text back. Hashes read the
descriptors one after the other, so they need no copy of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text_blocks import text_bytes, text_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = PREFIX + SUFFIX + MIDDLE
TEXT, MARKS = 0, 1  # the two buffers
# Which of prefix (0), middle (1) and suffix (2) comes when; each follows its sentinel.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
MARK_OF = {0: PREFIX, 1: MIDDLE, 2: SUFFIX}
# White space that tokens may begin with: blank, tab, line feed to carriage return.
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


@dataclass(frozen=True)
class Pieces:
    """A text as descriptors over ``buffers``."""

    buffers: tuple[bytes, bytes]
    table: tuple[tuple[int, int, int], ...]

    @classmethod
    def of(cls, text: bytes) -> Pieces:
        return cls((text, SENTINELS), ((TEXT, 0, len(text)),))

    def cut(self, *places: int) -> Pieces:
        """Split descriptors at ascending offsets; a cut at an end leaves an empty one."""
        table, begun = [], 0
        places = list(places)
        for buffer, start, length in self.table:
            last = 0
            while places and places[0] <= begun + length:
                at = places.pop(0) - begun
                table.append((buffer, start + last, at - last))
                last = at
            table.append((buffer, start + last, length - last))
            begun += length
        return Pieces(self.buffers, tuple(table))

    def arranged(self, order: Sequence[int]) -> Pieces:
        return Pieces(self.buffers, tuple(self.table[i] for i in order))

    def marked(self, marks: Sequence[bytes]) -> Pieces:
        """With a sentinel before each descriptor."""
        table = []
        for mark, piece in zip(marks, self.table, strict=True):
            table += [(MARKS, SENTINELS.index(mark), len(mark)), piece]
        return Pieces(self.buffers, tuple(table))

    def stream(self) -> Iterator[memoryview]:
        views = [memoryview(b) for b in self.buffers]
        return (views[buffer][start:start + length] for buffer, start, length in self.table)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.stream():
            digest.update(part)
        return digest.hexdigest()

    def joined(self) -> bytes:
        return b"".join(self.stream())


def token_ends(text: bytes) -> np.ndarray:
    """Where each token ends: white space goes with the word after it, or stands alone at the end."""
    space = _SPACE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(text)) if len(space) and space[-1] else ends


def rearranged(text: bytes, cuts: tuple[int, int], form: str) -> Pieces:
    """The text in a form of ``ORDERS``, cut at two byte offsets."""
    order = ORDERS[form]
    return Pieces.of(text).cut(*cuts).arranged(order).marked([MARK_OF[i] for i in order])


def restored(output: bytes, form: str) -> Pieces:
    """The text that an output was made of, as pieces of that output."""
    whole = Pieces.of(output)
    if form == "plain":
        return whole
    order = ORDERS[form]
    marks = [output.index(MARK_OF[i]) for i in order]
    pieces = whole.cut(*(place for m in marks for place in (m, m + 3)))
    inverse = [2 * order.index(i) + 2 for i in range(3)]  # past the sentinels
    return pieces.arranged(inverse)


def _characters(text: bytes) -> int:
    """Code points in UTF-8 bytes."""
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def _draws(doc_id: object, seed: int) -> list[int]:
    """Four numbers that depend on nothing but the document's id and the seed."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]


def _transform(doc_id: object, text: bytes, seed: int, percent: int, suffix_first: int) -> tuple:
    ends = token_ends(text)
    n = len(ends)
    first, second, whether, which = _draws(doc_id, seed)
    if not text or whether % 100 >= percent or any(m in text for m in MARK_OF.values()):
        pieces, form, sizes = Pieces.of(text), "plain", (None, None)
    else:
        form = "spm" if which % 100 < suffix_first else "psm"
        low, high = sorted((first % (n + 1), second % (n + 1)))
        cuts = tuple(int(ends[k - 1]) if k else 0 for k in (low, high))
        pieces = rearranged(text, cuts, form)
        sizes = _characters(text[:cuts[0]]), _characters(text[cuts[0]:cuts[1]])
    output = pieces.joined()
    return (n, form, *sizes, output, pieces.sha256(), restored(output, form).sha256())


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange texts so that a model learns to fill in a middle part.

    Returns ``id_col``, ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` (code
    points), ``output``, ``output_sha256`` and ``restored_sha256``, the hash of the text
    rebuilt from output and form. Of the texts, ``percent`` in a hundred are cut after two
    token ends; of these, ``suffix_first`` in a hundred begin with the suffix (``spm``), the
    others with the prefix (``psm``). The choice depends on id and seed alone.

    Other texts stay ``plain`` and have no sizes; so do empty ones, null ones (which count as
    empty) and those that hold a sentinel already. Rows with a repeated id are cut alike, a
    null id draws as an empty one. Other columns of ``docs`` are ignored, an empty table gives
    no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = ["id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256",
             "restored_sha256"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                made = [_transform(i, t, seed, percent, suffix_first) for i, t in
                        zip(part.column("id").to_pylist(), text_bytes(part.column("text")))]
                columns = [pa.array(c, t) for c, t in zip(zip(*made), types)]
                columns[4] = columns[4].cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], names)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, "
             "output string, output_sha256 string, restored_sha256 string"
    ).withColumnRenamed("id", id_col)
