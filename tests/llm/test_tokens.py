"""Token ids against the tokenizer libraries, and exact round trips."""

import os
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm import byte_bpe, token_files


@pytest.fixture(scope="module")
def ranks(spark, tokenizers):
    return byte_bpe.read_ranks(spark, os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))


def _library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def _check_texts(encoder, expected):
    pieces = st.sampled_from([" ", "  ", "\n", "\t", " ", "\x1c", "'s", "aaa", "the", "é", "9", "!",
                              "<|endoftext|>", "\u0085"])
    texts = st.lists(st.one_of(pieces, st.text(max_size=8)), max_size=12).map("".join)

    @settings(max_examples=300, deadline=None)
    @given(texts.filter(lambda t: "\ud800" not in t))
    def check(text):
        ids = encoder.encode(pa.array([text, "", text]))
        assert ids.to_pylist() == [expected(text), [], expected(text)]

    check()


def test_encoder_equals_the_library(ranks):
    _check_texts(byte_bpe.Encoder(byte_bpe.MergeTable.of(ranks)), _library(ranks).encode_ordinary)


def test_model_over_words_equals_the_whole_tokenizer(tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    _check_texts(token_files.LibraryEncoder(definition),
                 lambda text: library.encode(text, add_special_tokens=False).ids)


def test_merging_in_an_untrained_vocabulary():
    """A merge may create a pair of lower rank than its own; the result is still greedy."""
    ranks = {bytes([b]): 300 + b for b in range(256)}
    ranks |= {b"ab": 200, b"abc": 100, b"cd": 150}
    table = byte_bpe.MergeTable.of(ranks)
    words = [b"abcd", b"abc", b"ababcabcd", b"x", b"aab"]
    got = [np.frombuffer(w, "<i4").tolist() for w in byte_bpe.replay_merges(words, table)]
    assert got == [byte_bpe.merge_one(w, ranks) for w in words]


def test_documents_round_trip(odd_docs, no_docs, ranks):
    library = _library(ranks)
    coded = byte_bpe.encode_documents(odd_docs, ranks).checkpoint()
    wanted = sorted((r["doc_id"] or 0, library.encode_ordinary(r["text"] or ""))
                    for r in odd_docs.collect())
    assert sorted((r["doc_id"] or 0, r["ids"]) for r in coded.collect()) == wanted
    back = byte_bpe.decode_documents(coded, ranks).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in back) == sorted(
        (r["doc_id"] or 0, r["text"] or "") for r in odd_docs.collect())
    assert byte_bpe.encode_documents(no_docs, ranks).count() == 0


def test_token_files(spark, odd_docs, no_docs, tokenizers):
    definition = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(definition)
    library.encode_special_tokens = True
    path = tempfile.mkdtemp(prefix="tokens-") + "/t"
    token_files.write_token_files(odd_docs, path, definition, end_id=2)
    rows = token_files.read_token_files(spark, path).orderBy("position").collect()
    ids = [r["doc_id"] or 0 for r in rows]
    assert ids == sorted(ids) and len(ids) == odd_docs.count()
    expected = sorted((r["doc_id"] or 0, library.encode(r["text"] or "", add_special_tokens=False)
                       .ids + [2]) for r in odd_docs.collect())
    assert sorted((r["doc_id"] or 0, r["ids"]) for r in rows) == expected
    offsets = token_files.token_offsets(token_files.read_token_files(spark, path))
    start = 0
    for row, place in zip(rows, offsets.orderBy("start").collect()):
        crc = zlib.crc32(np.array(row["ids"], "<u4").tobytes())
        assert (place["start"], place["n_tokens"]) == (start, len(row["ids"]))
        assert place["doc_id"] == row["doc_id"] and place["ids_crc32"] == crc
        start += len(row["ids"])
    assert token_files.read_token_files(spark, path, [8, 5]).count() == 3
    empty = tempfile.mkdtemp(prefix="tokens-") + "/t"
    token_files.write_token_files(no_docs, empty, definition, end_id=2)
    assert token_files.token_offsets(token_files.read_token_files(spark, empty)).count() == 0


def test_words_are_encoded_without_what_follows_them(tokenizers):
    """Made-up texts; the pieces remembered are words, and ids are those of the whole text."""
    with open(f"{tokenizers}/byte_bpe_50k.json") as file:
        definition = file.read()
    encoder = token_files.LibraryEncoder(definition)
    encoder.encode(pa.array(["a word, a word. A word; (word) word's word"]))
    assert {p for p in encoder.pieces if p.startswith("word")} == {"word"}
    texts = ["", "a's don't we'll 'S it's'", "x, next  two\n\nx", "x\x00y z\x00", " é. 日本, 語 🔥🔥,",
             "a 1b2 c_d (e) f-g..h\t i\r\n", "a b\u0301 g\u00ad, h\u00a0i j\x85k", "  lead", "trail  "]
    whole = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(pa.array(texts)).to_pylist() == [t.ids for t in whole]


def test_pieces_used_once_are_not_remembered(ranks):
    """Made-up text; most of its distinct pieces occur once, as names and numbers do."""
    encoder = byte_bpe.Encoder(byte_bpe.MergeTable.of(ranks))
    text = " ".join(f"twice {i}x{i}" for i in range(2000)) + " rare, often. often, 7z 7z"
    assert encoder.encode(pa.array([text])).to_pylist() == [_library(ranks).encode_ordinary(text)]
    assert set(encoder.pieces) == {"twice", "often", "7z"}
    assert encoder.characters == len("twiceoften7z")
