"""Page jobs against direct per-page computations with the standard library."""

import os
import re
from html.parser import HTMLParser

import pytest

from ledgerlens.plans import extract
from ledgerlens.tables import load

MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"


class _Text(HTMLParser):
    """Whole-page text: script and style skipped, references decoded."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts, self.skip = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.skip:
            self.skip -= 1

    def handle_data(self, data):
        if not self.skip:
            self.parts.append(data)


def page_text(html):
    p = _Text()
    p.feed(html)
    p.close()
    return "".join(p.parts)


def _folder(sub):
    return os.path.join(os.environ["TEST_DATA_DIR"], sub)


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_post_date_from_page_text(spark, sub):
    folder = _folder(sub)
    got = {r["capture_id"]: r["post_date"] for r in extract.post_date(spark, folder).collect()}
    caps = load(spark, folder, "page_captures").collect()
    checked = 0
    for r in caps:
        if r["page_kind"] != "post" or r["error"] is not None or r["html"] is None:
            continue
        text = page_text(r["html"])
        m = re.search(rf"({MONTHS})\s+\d{{1,2}},\s+\d{{4}}", text) or \
            re.search(rf"\d{{1,2}}\s+({MONTHS})\s+\d{{4}}", text)
        if m:
            assert got[r["capture_id"]] == m.group(0)
            checked += 1
    assert checked > 0


def _is_daily(title, series="Morning Ledger"):
    if title is None or "recording" in title.lower() or "recap" in title.lower():
        return False
    return title.strip() == series or re.match(
        re.escape(series) + r":\s*Day\s+\d", title, re.IGNORECASE) is not None


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_filter_post_titles(spark, sub):
    folder = _folder(sub)
    links = extract.archive_links(spark, folder).collect()
    kept = sorted(map(tuple, extract.filter_post_titles(spark, folder).collect()), key=repr)
    want = sorted((tuple(r) for r in links if _is_daily(r["title"])), key=repr)
    assert kept == want
    assert 0 < len(kept) < len(links)


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_search_entities_against_all_pairs(spark):
    folder = _folder("sf0.01")
    from ledgerlens.plans.entities import entity_index
    from ledgerlens.plans import explore

    names = [(r["name"], r["type"]) for r in entity_index(spark, folder).scores.collect()]
    queries = [(r["query_id"], r["query"]) for r in load(spark, folder, "search_queries").collect()]
    want = []
    for qid, query in queries:
        if query is None:
            continue
        q = query.strip().lower()
        if len(q) < 2:
            continue
        scored = []
        for name, typ in names:
            n = name.lower()
            windows = [n[i:i + len(q)] for i in range(max(1, len(n) - len(q) + 1))]
            score = min(_levenshtein(q, w) for w in windows) / len(q)
            if score <= 0.3:
                scored.append((score, name, typ))
        for rank, (score, name, typ) in enumerate(sorted(scored)[:15], 1):
            want.append((qid, rank, name, typ, round(score, 9)))
    got = sorted((r["query_id"], r["rank"], r["name"], r["type"], round(r["score"], 9))
                 for r in explore.search_entities(spark, folder).collect())
    assert got == sorted(want)
    assert len(got) > 0


class _Meta(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.metas, self.h1, self.title, self._in = [], None, None, None
        self._buf = []

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "meta":
            self.metas.append(a)
        if tag in ("h1", "title") and getattr(self, tag) is None and self._in is None:
            self._in, self._buf = tag, []

    def handle_endtag(self, tag):
        if tag == self._in:
            setattr(self, tag, "".join(self._buf))
            self._in = None

    def handle_data(self, data):
        if self._in:
            self._buf.append(data)


def test_workers_need_no_installed_package(tmp_path):
    """Page flattening runs in Python workers started outside the package's folder."""
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = tmp_path / "flatten.py"
    script.write_text(
        "import sys\n"
        f"sys.path.insert(0, {repo!r})\n"
        "from pyspark.sql import SparkSession\n"
        "from ledgerlens.operators.articles import page_elements\n"
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false')"
        ".getOrCreate()\n"
        "pages = s.createDataFrame([(1, '<p>a<b>b</b></p>')], 'page_id long, html string')\n"
        "print('ROWS', page_elements(pages).count())\n")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=env,
                         capture_output=True, text=True, timeout=600)
    assert "ROWS 6" in out.stdout, out.stdout[-500:] + out.stderr[-2000:]


class _Links(HTMLParser):
    """Anchors with their ancestors' tags and classes, in document order."""

    VOID = {"br", "img", "meta", "link", "hr", "input"}

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack, self.links, self._a = [], [], None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "a":
            self._a = {"href": a.get("href"), "text": [], "anc": list(self.stack)}
        if tag not in self.VOID:
            self.stack.append((tag, a.get("class") or ""))

    def handle_endtag(self, tag):
        if tag == "a" and self._a is not None:
            self.links.append(self._a)
            self._a = None
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                break

    def handle_data(self, data):
        if self._a is not None:
            self._a["text"].append(data.strip())


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_discover_post_links_by_selector_rank(spark, sub):
    from urllib.parse import urljoin

    folder = _folder(sub)
    got = sorted((r["capture_id"], r["relative_url"], r["title"], r["url"])
                 for r in extract.discover_post_links(spark, folder).collect())
    want, seen = [], set()
    for r in load(spark, folder, "page_captures").collect():
        if (r["page_kind"] != "archive" or r["error"] is not None or r["html"] is None
                or r["capture_id"] in seen):
            continue
        seen.add(r["capture_id"])
        p = _Links()
        p.feed(r["html"])
        p.close()
        best = {}
        for pos, link in enumerate(p.links):
            href, title = link["href"] or "", "".join(link["text"])
            tags = [t for t, _ in link["anc"]]
            classes = [c.split() for _, c in link["anc"]]
            ranks = [i for i, ok in enumerate([
                "/p/" in href, "article" in tags, any("post-preview" in c for c in classes),
                any("entry" in c for c in classes),
                any("post" in " ".join(c) for c in classes),
                any("entry" in " ".join(c) for c in classes)]) if ok]
            if not href or not title or not ranks or not _is_daily(title):
                continue
            key = (min(ranks), pos)
            if href not in best or key < best[href][0]:
                best[href] = (key, title)
        if not best:
            for pos, link in enumerate(p.links):
                href, title = link["href"] or "", "".join(link["text"])
                if title and href and ("/p/" in href or "/archive/" in href) \
                        and _is_daily(title) and href not in best:
                    best[href] = ((99, pos), title)
        want += [(r["capture_id"], href, title, urljoin(r["url"], href))
                 for href, (_, title) in best.items()]
    assert got == sorted(want)
    assert len(got) > 0


class _Heads(HTMLParser):
    """First h1 text (nodes stripped and joined) and the author meta content."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.h1, self.author, self._in, self._buf = None, None, False, []

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "meta" and a.get("name") == "author" and a.get("content") and not self.author:
            self.author = a["content"]
        if tag == "h1" and self.h1 is None:
            self._in, self._buf = True, []

    def handle_endtag(self, tag):
        if tag == "h1" and self._in:
            self.h1, self._in = "".join(self._buf), False

    def handle_data(self, data):
        if self._in:
            self._buf.append(data.strip())


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_post_title_and_author(spark, sub):
    folder = _folder(sub)
    titles = {r["capture_id"]: r["post_title"] for r in extract.post_title(spark, folder).collect()}
    authors = {r["capture_id"]: r["post_author"] for r in extract.post_author(spark, folder).collect()}
    checked = 0
    for r in load(spark, folder, "page_captures").collect():
        if r["page_kind"] != "post" or r["error"] is not None or r["html"] is None:
            continue
        p = _Heads()
        p.feed(r["html"])
        p.close()
        if p.h1:
            assert titles[r["capture_id"]] == p.h1
        if p.author:
            assert authors[r["capture_id"]] == p.author
            checked += 1
    assert checked > 0
