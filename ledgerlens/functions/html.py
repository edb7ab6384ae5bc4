"""Flattening captured HTML into element rows, one page at a time inside a task.

The standard library's ``html.parser`` tokenizes; a small open-element
stack turns the tokens into rows. It tolerates malformed markup the way
browsers mostly do: void tags never open, a block tag closes an open
paragraph, ``li`` closes a previous ``li``, stray end tags are ignored and
everything still open at the end is closed. Script and style contents and
comments produce no text; character references are decoded.

Each element row carries its position in document order, the position of
its last descendant, its parent, its ancestors' tags and class attributes
(so descendant selectors need no join), its attributes, and the text of its
descendants joined with nothing in between, both as written (``text``) and
with each text node stripped (``stext``).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle

# The flattening code runs in the executors' Python workers. Shipping this
# module with the task (by value) means the workers need only the standard
# library and pyarrow, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}
SKIP_TEXT_TAGS = {"script", "style"}
# Tags that may stand before the body; any other, or text, begins it.
BEFORE_BODY = {"html", "head", "title", "meta", "link", "base", "script", "style", "noscript",
               "template", "body"}
LISTS = {"li", "ul", "ol"}
CLOSES_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure",
            "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main",
            "nav", "ol", "p", "pre", "section", "table", "ul"}

ELEMENT_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("pos", pa.int32()), ("end_pos", pa.int32()),
    ("parent_pos", pa.int32()), ("depth", pa.int32()), ("tag", pa.string()),
    ("attrs", pa.map_(pa.string(), pa.string())), ("text", pa.string()),
    ("stext", pa.string()), ("anc_tags", pa.list_(pa.string())),
    ("anc_classes", pa.list_(pa.string())), ("anc_pos", pa.list_(pa.int32())),
    ("error", pa.string()),
])

ELEMENT_DDL = ("page_id bigint, pos int, end_pos int, parent_pos int, depth int, tag string, "
               "attrs map<string,string>, text string, stext string, anc_tags array<string>, "
               "anc_classes array<string>, anc_pos array<int>, error string")


class _Flattener(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Each row: [pos, end_pos, parent, depth, tag, attrs, text, stext, anc_tags,
        # anc_classes, anc_pos]
        self.rows: list[list] = []
        self.raw: list[str] = []
        self.stripped: list[str] = []
        self.stack: list[tuple[int, int]] = []  # (row index, first text index)
        self.in_body = False
        self._open(("#document", {}))

    def _open(self, tag_attrs: tuple[str, dict]) -> None:
        tag, attrs = tag_attrs
        parent = self.stack[-1][0] if self.stack else -1
        anc_tags = [self.rows[i][4] for i, _ in self.stack]
        anc_cls = [self.rows[i][5].get("class") or "" for i, _ in self.stack]
        anc_pos = [i for i, _ in self.stack]
        row = [len(self.rows), None, parent, len(self.stack), tag, attrs, None, None,
               anc_tags, anc_cls, anc_pos]
        self.rows.append(row)
        self.stack.append((row[0], len(self.raw)))

    def _close_top(self) -> None:
        idx, first = self.stack.pop()
        row = self.rows[idx]
        row[1] = len(self.rows) - 1
        row[6] = "".join(self.raw[first:])
        row[7] = "".join(self.stripped[first:])

    def _close_until(self, tag: str) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.rows[self.stack[depth][0]][4] == tag:
                while len(self.stack) > depth:
                    self._close_top()
                return

    def _open_tags(self) -> list[str]:
        return [self.rows[i][4] for i, _ in self.stack]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in BEFORE_BODY:
            self._begin_body()
        elif tag == "body":
            if self.in_body:
                return
            self.in_body = True
        open_tags = self._open_tags()
        if tag in CLOSES_P and "p" in open_tags:
            self._close_until("p")
        elif tag == "li" and next((t for t in reversed(open_tags) if t in LISTS), "") == "li":
            self._close_until("li")  # but not the item that holds this item's list
        values = {k.lower(): ("" if v is None else v) for k, v in attrs}
        self._open((tag, values))
        if tag in VOID_TAGS:
            self._close_top()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self._open_tags()[-1] == tag:
            self._close_top()

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID_TAGS:
            return
        self._close_until(tag)

    def _begin_body(self) -> None:
        """Open the body if the page has not: its tag may be left out."""
        if not self.in_body:
            self.in_body = True
            self._close_until("head")
            self._open(("body", {}))

    def handle_data(self, data: str) -> None:
        holder = self.rows[self.stack[-1][0]][4]
        if holder in SKIP_TEXT_TAGS:
            return
        if holder in ("#document", "html", "head") and data.strip():
            self._begin_body()
        parent = self.stack[-1][0]
        anc_tags = [self.rows[i][4] for i, _ in self.stack]
        anc_cls = [self.rows[i][5].get("class") or "" for i, _ in self.stack]
        anc_pos = [i for i, _ in self.stack]
        pos = len(self.rows)
        self.rows.append([pos, pos, parent, len(self.stack), "#text", {}, data, data.strip(),
                          anc_tags, anc_cls, anc_pos])
        self.raw.append(data)
        self.stripped.append(data.strip())

    def finish(self) -> list[list]:
        self.close()
        while self.stack:
            self._close_top()
        return self.rows


def flatten_html(html: str) -> list[list]:
    """Element rows of one page (see the module docstring)."""
    parser = _Flattener()
    parser.feed(html)
    return parser.finish()


def _columns() -> dict[str, list]:
    return {f.name: [] for f in ELEMENT_SCHEMA}


# Limits of an output batch. Elements repeat the text inside them, so rows alone say little.
OUTPUT_BATCH_ROWS = 4_000
OUTPUT_BATCH_CHARS = 4_000_000


def flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: (page_id, html) batches in, element-row batches out.

    A page that cannot be parsed becomes a single ``#error`` row with the
    message instead of failing the task. Pages are read one at a time, and
    output is emitted in batches of at most ``OUTPUT_BATCH_ROWS`` rows and
    about ``OUTPUT_BATCH_CHARS`` characters, so a task's memory does not
    depend on how many pages arrive together.
    """
    out, chars = _columns(), 0
    for batch in batches:
        for page_id, html in zip(batch.column("page_id"), batch.column("html")):
            page_id = page_id.as_py()
            try:
                rows = flatten_html(html.as_py() or "")
                error = None
            except Exception as exc:  # malformed input must not stop the job
                rows, error = [[0, 0, -1, 0, "#error", {}, None, None, [], [], []]], repr(exc)
            for r in rows:
                out["page_id"].append(page_id)
                out["pos"].append(r[0])
                out["end_pos"].append(r[1])
                out["parent_pos"].append(r[2])
                out["depth"].append(r[3])
                out["tag"].append(r[4])
                out["attrs"].append(list(r[5].items()))
                out["text"].append(r[6])
                out["stext"].append(r[7])
                out["anc_tags"].append(r[8])
                out["anc_classes"].append(r[9])
                out["anc_pos"].append(r[10])
                out["error"].append(error)
                chars += len(r[6] or "") + len(r[7] or "")
                if len(out["page_id"]) >= OUTPUT_BATCH_ROWS or chars >= OUTPUT_BATCH_CHARS:
                    yield pa.RecordBatch.from_pydict(out, schema=ELEMENT_SCHEMA)
                    out, chars = _columns(), 0
    if out["page_id"]:
        yield pa.RecordBatch.from_pydict(out, schema=ELEMENT_SCHEMA)
