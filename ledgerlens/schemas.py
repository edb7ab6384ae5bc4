"""Typed schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, T, D, B = StringType(), LongType(), IntegerType(), TimestampNTZType(), DoubleType(), BooleanType()

# The nine columns of a staged item, in staging-file order.
ITEM_COLUMNS = [
    "post_name", "post_author", "post_date", "item_section_type", "item_section",
    "item_what_happened", "item_why_it_matters", "source_name", "source_url",
]

# Columns filled from the cited article.
ENRICHED_COLUMNS = ["title", "body", "authors", "image", "publish_date", "summary"]

STORY_COLUMNS = ["id"] + ITEM_COLUMNS + ENRICHED_COLUMNS + ["errors"]

ITEMS = _schema(*[(c, S) for c in ITEM_COLUMNS])

STORIES = _schema(
    ("id", L), *[(c, S) for c in ITEM_COLUMNS],
    ("title", S), ("body", S), ("authors", S), ("image", S),
    ("publish_date", T), ("summary", S), ("errors", S),
)

STAGED_ITEMS = _schema(("line_id", L), ("batch_id", L), ("staged_at", T),
                       *[(c, S) for c in ITEM_COLUMNS])

PAGE_CAPTURES = _schema(("capture_id", L), ("url", S), ("page_kind", S), ("attempt", I),
                        ("fetched_at", T), ("status", I), ("html", S), ("error", S))

ARTICLE_CAPTURES = _schema(("capture_id", L), ("url", S), ("tier", S), ("fetched_at", T),
                           ("status", I), ("html", S), ("error", S))

MENTIONS = _schema(("story_id", L), ("field", S), ("start", I), ("text", S), ("label", S))

GAZETTEER = _schema(("name", S), ("label", S))

SEARCH_QUERIES = _schema(("query_id", L), ("query", S))

AUTHOR_PATTERNS = _schema(("pattern", S))

ENTITY = StructType([
    StructField("id", L, False), StructField("name", S, True), StructField("type", S, True),
    StructField("count", L, True), StructField("active", B, False),
])

STORY_ENTITY = _schema(("story_id", L), ("entity_id", L), ("score", D),
                       ("in_item_what_happened", B), ("in_item_section", B),
                       ("in_item_why_it_matters", B), ("in_title", B), ("in_body", B))

STORY_EXPORT = _schema(
    ("id", L), ("postName", S), ("itemSectionType", S), ("itemSection", S),
    ("itemWhatHappened", S), ("itemWhyItMatters", S), ("sourceName", S), ("sourceUrl", S),
    ("title", S), ("authors", S), ("image", S), ("postDate", S), ("publishDate", T),
)

ENTITY_EXPORT = _schema(("name", S), ("type", S), ("storyIds", ArrayType(L)))

TABLES = {
    "stories": STORIES,
    "staged_items": STAGED_ITEMS,
    "page_captures": PAGE_CAPTURES,
    "article_captures": ARTICLE_CAPTURES,
    "mentions": MENTIONS,
    "gazetteer": GAZETTEER,
    "search_queries": SEARCH_QUERIES,
    "author_patterns": AUTHOR_PATTERNS,
}
