"""Text predicates and normalisations as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCH_KEY_CHARS = 100


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """True when the value is neither NULL nor ''. Whitespace counts as present."""
    c = _c(c)
    return c.isNotNull() & (c != F.lit(""))


def blank(c: Column | str) -> Column:
    """True when the value is NULL or ''."""
    c = _c(c)
    return c.isNull() | (c == F.lit(""))


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding Unicode whitespace (Spark's trim keeps newlines)."""
    return F.regexp_replace(_c(c), r"(?U)^\s+|\s+$", "")


def match_key_passage(c: Column | str = "item_what_happened") -> Column:
    """The passage part of the merge match key: its first 100 characters, NULL as ''."""
    return F.substring(F.coalesce(_c(c), F.lit("")), 1, MATCH_KEY_CHARS)


def url_host(c: Column | str) -> Column:
    """Lowercased host: the text between '://' and the next '/', '?', '#' or the end.

    NULL when the URL has no '://'.
    """
    c = _c(c)
    host = F.regexp_extract(c, r"://([^/?#]*)", 1)
    return F.when(c.contains("://"), F.lower(host))
