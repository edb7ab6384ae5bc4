"""Byte-level BPE: texts to token ids and back, by replaying merges over many words at once.

The words of a block of documents are laid out in one long array of byte tokens. An inverted
index leads from each mergeable pair to all its positions, whatever word they are in. Merges
are applied in rank order; each one updates its positions together and re-examines only the
pairs beside them. A word is encoded once per block, however often it occurs.
"""

from __future__ import annotations

import base64
import gc
import heapq
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text_blocks import text_slices

# Split pattern of the rank files: contractions, words, numbers, other runs, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
NO_PAIR = np.int32(2**31 - 1)
CACHED_PIECES, CACHED_CHARACTERS = 300_000, 6_000_000  # that an encoder remembers
BLOCK = 2 << 20  # bytes of texts that are encoded together; memory grows with it


def read_ranks(spark, path: str) -> dict[bytes, int]:
    """The token ranks in a ``.tiktoken`` file (base64 token, space, rank on each line)."""
    rows = spark.read.text(path).collect()  # a vocabulary file: some ten thousand lines
    pairs = (r["value"].split() for r in rows if r["value"].strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@dataclass
class MergeTable:
    """A vocabulary prepared for merging: which two tokens join into which."""

    ranks: dict[bytes, int]
    end: int  # stands between words, joins with nothing
    keys: np.ndarray  # sorted pairs, as left * (end + 1) + right
    merged: np.ndarray  # the token each pair joins into
    single: np.ndarray  # token of each byte; code 256 is the end of a word
    first: np.ndarray  # token that two bytes join into

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> MergeTable:
        end = max(ranks.values()) + 1
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * (end + 1) + right] = rank
        keys = sorted(pairs)
        table = cls(ranks, end, np.array(keys, np.int64),
                    np.array([pairs[k] for k in keys], np.int32),
                    np.array([*(ranks[bytes([b])] for b in range(256)), end], np.int32),
                    np.zeros(0, np.int32))
        table.first = table.join(table.single[:, None], table.single[None, :])
        return table

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merged token, ``NO_PAIR`` where it has none."""
        wanted = left.astype(np.int64) * (self.end + 1) + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.merged[at], NO_PAIR)


def merge_one(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """One word by repeated search for its lowest-ranked pair, leftmost first."""
    parts = [word[i:i + 1] for i in range(len(word))]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, NO_PAIR), i)
                       for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == NO_PAIR:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


def replay_merges(words: list[bytes], table: MergeTable) -> list[bytes]:
    """The token ids of each word, packed as 32-bit integers.

    A word that is itself a token is that token. Should a merge ever create a pair of lower
    rank than its own (no trained vocabulary does), the word is encoded by ``merge_one``.
    """
    lengths = np.fromiter(map(len, words), np.int64, count=len(words))
    ends = np.cumsum(lengths + 1)
    code = np.full(int(ends[-1]) + 1, 256, np.int16)
    inside = np.ones(len(code), bool)
    inside[0] = False
    inside[ends] = False
    code[inside] = np.frombuffer(b"".join(words), np.uint8)
    token = table.single[code]
    following = np.arange(1, len(token) + 1, dtype=np.int32)
    previous = np.arange(-1, len(token) - 1, dtype=np.int32)
    pair = np.full(len(token), NO_PAIR, np.int32)
    pair[:-1] = table.first[code[:-1], code[1:]]

    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def add(positions: np.ndarray) -> None:
        found = pair[positions]
        order = np.argsort(found, kind="stable")
        positions, found = positions[order], found[order]
        cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
        starts = [0, *cuts.tolist(), len(found)]
        for start, end in zip(starts, starts[1:]):
            rank = int(found[start])
            if rank not in index:
                index[rank] = []
                heapq.heappush(queue, rank)
            index[rank].append(positions[start:end])

    first = np.flatnonzero(pair != NO_PAIR).astype(np.int32)
    if len(first):
        add(first)
    odd: list[np.ndarray] = []
    while queue:
        rank = heapq.heappop(queue)
        lists = index.pop(rank)
        at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
        at = at[pair[at] == rank]
        if not len(at):
            continue
        right = following[at]
        touching = right[:-1] == at[1:]
        if touching.any():  # as in "aaa": take every other one of a run
            number = np.arange(len(at))
            begins = np.maximum.accumulate(np.where(np.append(True, ~touching), number, 0))
            at = at[(number - begins) % 2 == 0]
            right = following[at]
        after = following[right]
        token[at], token[right], pair[right] = rank, -1, NO_PAIR
        following[at], previous[after] = after, at
        beside = np.concatenate([at, previous[at]])
        pair[beside] = table.join(token[beside], token[following[beside]])
        new = beside[pair[beside] != NO_PAIR]
        if len(new):
            if (pair[new] < rank).any():
                odd.append(new[pair[new] < rank])
            add(new)

    kept = (token >= 0) & (token != table.end)
    packed = token[kept].astype("<i4").tobytes()
    count = np.cumsum(kept)[ends] * 4
    bounds = [0, *count.tolist()]
    result = [packed[a:b] for a, b in zip(bounds, bounds[1:])]
    again = set(np.searchsorted(ends, np.concatenate(odd)).tolist()) if odd else ()
    for i in again:
        result[i] = np.array(merge_one(words[i], table.ranks), "<i4").tobytes()
    return result


# A space that white space or the end follows. Elsewhere a space always begins a new word.
ODD_SPACE = r" (?:[\s\x0b\x1c-\x1f\x{85}\p{Z}]|\z)"
_WORD_SPACE = re.compile(r" (?=\S)")
# Letters, and what follows them from a character on that is no letter in any version of Unicode.
LETTERS_FIRST = r"(?s)\A(?P<letters>\pL+)(?P<rest>[\x00-@\[-`{-\x7f].*)?\z"


def split_at_spaces(texts: pa.Array) -> pa.ListArray:
    """Cut texts before spaces that begin a word; the pieces after the first lack that space.

    The split pattern never matches across such a cut, so pieces can be encoded alone.
    """
    pieces = pc.split_pattern(texts, " ")
    odd = pc.match_substring_regex(texts, ODD_SPACE)
    if pc.any(odd).as_py():
        again = pa.array([_WORD_SPACE.split(t) for t in texts.filter(odd).to_pylist()], pieces.type)
        place = np.arange(len(texts))
        place[odd.to_numpy(zero_copy_only=False)] = len(texts) + np.arange(len(again))
        pieces = pa.concat_arrays([pieces, again]).take(pa.array(place))
    return pieces


class Encoder:
    """Encodes blocks of texts, remembering pieces in bounded memory.

    Most pieces that a block uses once never return, but would take up most of that memory.
    """

    least_uses = 2  # in a block, for a piece to be remembered

    def __init__(self, table: MergeTable | None, pattern: str = SPLIT_PATTERN) -> None:
        import regex

        self.table, self.words = table, regex.compile(pattern).findall
        self.pieces: dict[str, bytes] = {}  # ids of a piece with a space before it
        self.characters = 0  # in all remembered pieces

    def _encode_words(self, words: set[str]) -> dict[str, bytes]:
        ranks = self.table.ranks
        coded, unknown = {}, []
        for word in words:
            rank = ranks.get(word.encode())
            if rank is None:
                unknown.append(word)
            else:
                coded[word] = rank.to_bytes(4, "little")
        if unknown:
            coded.update(zip(unknown, replay_merges([w.encode() for w in unknown], self.table)))
        return coded

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        split = [self.words(p) for p in pieces]
        words = set().union(*split)
        coded = {w: self.pieces[w[1:]] for w in words if w[0] == " " and w[1:] in self.pieces}
        coded.update(self._encode_words(words.difference(coded)))
        return [b"".join([coded[w] for w in words]) for words in split]

    def _recall(self, pieces: list[str], uses: np.ndarray) -> list[bytes]:
        """Ids of distinct pieces that follow a space; ``uses`` counts each one in the block."""
        ids = list(map(self.pieces.get, pieces))
        missing = [i for i, known in enumerate(ids) if known is None]
        if len(self.pieces) > CACHED_PIECES or self.characters > CACHED_CHARACTERS:
            self.pieces = {p: known for p, known in zip(pieces, ids) if known is not None}
            self.characters = sum(map(len, self.pieces))
        plain = [i for i in missing if pieces[i].isalpha()]  # letters only: one word each
        mixed = [i for i in missing if not pieces[i].isalpha()]
        words = self._encode_words({" " + pieces[i] for i in plain})
        for i in plain:
            ids[i] = words[" " + pieces[i]]
        for i, known in zip(mixed, self._encode_pieces([" " + pieces[i] for i in mixed])):
            ids[i] = known
        again = [i for i in missing if uses[i] >= self.least_uses]
        self.pieces.update((pieces[i], ids[i]) for i in again)
        self.characters += sum(len(pieces[i]) for i in again)
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; no text may be null.

        Python sees each distinct piece once; Arrow puts the pieces' ids in the texts' order.
        A word always ends after its letters, so "word," and "word." share the piece "word".
        """
        split = split_at_spaces(texts)
        bounds = split.offsets.to_numpy().astype(np.int64)
        flat = split.flatten()
        bounds -= bounds[0]
        firsts = flat.take(pa.array(bounds[:-1])).dictionary_encode()
        later = np.ones(len(flat), bool)
        later[bounds[:-1]] = False
        others = flat.filter(pa.array(later)).dictionary_encode()
        place = np.empty(len(flat), np.int64)
        place[later] = others.indices.to_numpy()
        place[~later] = len(others.dictionary) + firsts.indices.to_numpy()
        del split, flat, later  # only distinct pieces are needed from here on
        parts = pc.extract_regex(others.dictionary, LETTERS_FIRST)
        begins = pc.coalesce(pc.struct_field(parts, "letters"), others.dictionary)
        rests = pc.fill_null(pc.struct_field(parts, "rest"), "")
        begins = begins.dictionary_encode()
        uses = np.bincount(begins.indices.to_numpy(), np.bincount(others.indices.to_numpy()))
        packed = pa.concat_arrays([
            pc.binary_join_element_wise(_each(lambda pieces: self._recall(pieces, uses), begins),
                                        _each(self._encode_pieces, rests.dictionary_encode()),
                                        pa.scalar(b"", pa.large_binary())),
            _each(self._encode_pieces, firsts.dictionary.dictionary_encode())])
        return _joined(packed.take(pa.array(place)), bounds)


def _each(encode: Callable[[list[str]], list[bytes]], distinct: pa.DictionaryArray) -> pa.Array:
    """The packed ids of all pieces, of which ``encode`` gets the distinct ones."""
    ids = encode(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
    return pa.array(ids, pa.large_binary()).take(distinct.indices)


def _joined(packed: pa.LargeBinaryArray, bounds: np.ndarray) -> pa.ListArray:
    """Lists of 32-bit ids: the packed ids from one bound to the next, joined."""
    ends = np.frombuffer(packed.buffers()[1], np.int64)[:len(packed) + 1] // 4
    ids = np.frombuffer(packed.buffers()[2] or b"", "<i4")[:ends[-1]]
    return pa.ListArray.from_arrays(pa.array(ends[bounds].astype(np.int32)), pa.array(ids))


@contextmanager
def no_collection() -> Iterator[None]:
    """Without garbage collection: an encoder's many small objects form no cycles."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                     text_col: str = "text", pattern: str = SPLIT_PATTERN,
                     decode: bool = False) -> DataFrame:
    """(id, ids): the token ids of every whole text; with ``decode``, also the bytes they give.

    Null texts count as empty and have no ids. Repeated rows and null ids pass through, an
    empty table gives no rows, other columns of ``docs`` are ignored.
    """
    table = docs.sparkSession.sparkContext.broadcast(vars(MergeTable.of(ranks)))
    rows = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(MergeTable(**table.value), pattern)
        vocabulary = Vocabulary(encoder.table.ranks)
        with no_collection():
            for batch in batches:
                for part in text_slices(batch, "text", BLOCK):
                    ids = encoder.encode(part.column("text"))
                    columns, names = [part.column("id"), ids], ["id", "ids"]
                    if decode:
                        columns.append(vocabulary.decode(ids))
                        names.append("decoded")
                    yield pa.RecordBatch.from_arrays(columns, names)
                    del ids, columns
                    pa.default_memory_pool().release_unused()  # other tasks need it

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, ids array<int>" + (", decoded binary" if decode else "")
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


class Vocabulary:
    """The bytes of every token, to decode whole columns of ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.large_binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list's tokens, joined; a null list gives none."""
        counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        parts = self.tokens.take(ids.flatten())
        ends = np.frombuffer(parts.buffers()[1], np.int64)[:len(parts) + 1]
        bounds = ends[np.cumsum([0, *counts])].astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(ids), [None, pa.py_buffer(bounds.tobytes()), parts.buffers()[2]])


def decode_documents(tokens: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                     ids_col: str = "ids") -> DataFrame:
    """(id, text): token ids back to text; a null list gives an empty text."""
    known = tokens.sparkSession.sparkContext.broadcast(ranks)
    rows = tokens.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(known.value)
        for batch in batches:
            texts = [raw.decode(errors="replace")
                     for raw in vocabulary.decode(batch.column("ids")).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_col)
