"""Fill-in-the-middle texts against plain string cutting."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import piece_table

TOKEN = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")


def _expected(doc_id, text, seed=42, percent=50, suffix_first=80):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(tokens)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    start, middle, end = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < suffix_first:
        return n, "spm", len(start), len(middle), f"<S>{end}<P>{start}<M>{middle}"
    return n, "psm", len(start), len(middle), f"<P>{start}<S>{end}<M>{middle}"


def test_documents(spark, odd_docs, no_docs, sample):
    marked = spark.createDataFrame([(i, f"has a <{m}> in it") for i, m in enumerate("PSMX" * 3)],
                                   "doc_id bigint, text string")
    forms = set()
    for docs in (odd_docs, sample[0], marked):
        texts = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()), key=repr)
        found = piece_table.fill_in_middle(docs).collect()
        expected = sorted(((i, *_expected(i, t), hashlib.sha256(t.encode()).hexdigest())
                           for i, t in texts), key=repr)
        got = sorted(((r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"],
                       r["output"], r["restored_sha256"]) for r in found), key=repr)
        assert got == expected
        assert all(hashlib.sha256(r["output"].encode()).hexdigest() == r["output_sha256"]
                   for r in found)
        forms |= {r["form"] for r in found}
    assert forms == {"plain", "psm", "spm"}
    assert piece_table.fill_in_middle(no_docs).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="<PSM> \té🔥", max_size=30).filter(lambda t: not re.search("<[PSM]>", t)),
       st.data())
def test_round_trip(text, data):
    raw = text.encode()
    cuts = sorted(len(text[:data.draw(st.integers(0, len(text)))].encode()) for _ in range(2))
    for form in piece_table.ORDERS:
        output = piece_table.rearranged(raw, cuts, form)
        back = piece_table.restored(output.joined(), form)
        assert back.joined() == raw and back.sha256() == hashlib.sha256(raw).hexdigest()


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab \t\n\x0b\x1c é", max_size=20))
def test_token_ends(text):
    ends = [len(text[:m.end()].encode()) for m in TOKEN.finditer(text)]
    assert piece_table.token_ends(text.encode()).tolist() == ends
