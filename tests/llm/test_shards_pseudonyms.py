"""Hilbert shards, and pseudonyms for made-up personal data."""

import collections
import itertools
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm.hilbert_shards import hilbert_index, hilbert_shards, write_shards
from ledgerlens.llm.pseudonyms import luhn_digit, permute, pseudonymise, pseudonyms


def test_curve_visits_every_cell_step_by_step():
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        order = hilbert_index(list(cells.T), bits)
        assert sorted(order) == list(range(len(cells)))
        steps = np.abs(np.diff(cells[np.argsort(order)], axis=0)).sum(1)
        assert (steps == 1).all()


def test_shards(odd_docs, no_docs, sample):
    rows = hilbert_shards(odd_docs, ["id", "source", "n_chars", "doc_id"], 4).collect()
    texts = collections.Counter((r["doc_id"], zlib.crc32((r["text"] or "").encode()),
                                 len((r["text"] or "").encode()) + 8) for r in odd_docs.collect())
    assert collections.Counter((r["doc_id"], r["text_crc32"], r["size"]) for r in rows) == texts
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert sorted(len(s) for s in slots.values()) == [3, 4, 4, 4]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert hilbert_shards(no_docs, ["source"], 4).count() == 0
    # A filter on any dimension finds its rows in few shards.
    docs = sample[0]
    placed = hilbert_shards(docs, ["source", "n_chars"], 24).join(docs, "doc_id")
    spread = placed.groupBy("source").agg(F.countDistinct("shard").alias("n"))
    assert spread.agg(F.avg("n")).first()[0] < 14


def test_written_shards_hold_every_row_once(spark, odd_docs, tmp_path):
    """Also rows with a null or repeated id."""
    write_shards(odd_docs, ["source", "n_chars"], 4, f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert collections.Counter(written.select(odd_docs.columns).collect()) == collections.Counter(
        odd_docs.collect())
    assert sorted(r["count"] for r in written.groupBy("shard").count().collect()) == [3, 4, 4, 4]


def test_permutation():
    for size in (1, 2, 10, 97, 1000):
        assert sorted(permute(i, size, b"k", "t") for i in range(size)) == list(range(size))
    even = [permute(i, 100, b"k", "t", lambda n: n % 2 == 0) for i in range(0, 100, 2)]
    assert sorted(even) == list(range(0, 100, 2))


# All of these values are made up.
TEXT = ("Call +1 (415) 555-2671 or mail Jo.42@mail.example.com from 10.20.30.40 by 2024-02-29; "
        "card 4539 1488 0343 6467, born 31/12/1999, 31/02/1999, no card 4539148803436468, "
        "v1.2.3, 999.1.1.1")


def test_pseudonyms_keep_formats_and_link_values():
    new, count = pseudonymise(TEXT, b"key")
    assert count == 6 and re.sub(r"[a-z]", "a", re.sub(r"\d", "9", new[:60].lower())) == re.sub(
        r"[a-z]", "a", re.sub(r"\d", "9", TEXT[:60].lower()))
    for value in ("555-2671", "Jo.42@", "10.20.30.40", "2024-02-29", "4539 1488 0343 6467"):
        assert value not in new
    for kept in ("31/02/1999", "4539148803436468", "v1.2.3", "999.1.1.1"):
        assert kept in new
    card = re.sub(r"\D", "", re.search(r"card ([\d ]+)", new).group(1))
    assert luhn_digit(card[:-1]) == card[-1]
    joined = pseudonymise("4539148803436467", b"key")[0]
    assert joined == card and pseudonymise("4539148803436467", b"other")[0] != card


def test_every_phone_number_is_replaced_within_its_format():
    """Made-up numbers, some with codes that are not in use."""
    new = {}
    for number in ("+1 (124) 555-4766", "+1 (017) 155-7713", "415-055-2671", "415-555-2671"):
        new[number], count = pseudonymise(f"call {number}.", b"key")
        assert count == 1 and number not in new[number]
        assert re.sub(r"\d", "9", new[number]) == re.sub(r"\d", "9", f"call {number}.")
        for old, fresh in zip(re.findall(r"\d{3}", number), re.findall(r"\d{3}", new[number])):
            assert (old < "2") == (fresh < "2")
    assert len(set(new.values())) == 4


def test_cards_beside_other_numbers():
    """A well-known test card and made-up numbers around it."""
    card = pseudonymise("4111111111111111", b"key")[0]
    spaced = " ".join(card[i:i + 4] for i in range(0, 16, 4))
    for text in ("{spaced} 123", "{card} 12/27", "no 7 {card}", "{card} {card}", "12 {card} 34",
                 "{spaced} {spaced} 999"):
        old = text.format(card="4111111111111111", spaced="4111 1111 1111 1111")
        new = text.format(card=card, spaced=spaced)
        assert pseudonymise(old, b"key") == (new, text.count("{"))
    new, count = pseudonymise("12 415-555-2671 4111111111111111 2024-02-29", b"key")
    assert count == 3 and card in new and "555-2671" not in new and "2024-02-29" not in new


def test_column(odd_docs):
    rows = odd_docs.select("text", pseudonyms(F.col("text"), b"key").alias("new")).collect()
    assert all(r["new"]["text"] == r["text"] and r["new"]["replaced"] == 0 for r in rows)
