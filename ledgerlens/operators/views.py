"""The exported story view and the explorer's story set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import parse_post_date, present

VIEW_COLUMNS = [
    "id", "post_name", "item_section_type", "item_section", "item_what_happened",
    "item_why_it_matters", "source_name", "source_url", "title", "authors", "image",
    "post_date", "publish_date",
]


def story_view(story: DataFrame) -> DataFrame:
    """Thirteen view columns; a missing publish_date falls back to the post date at midnight.

    Drops post_author, body, summary and errors, so a scan of the view
    never reads the article bodies.
    """
    fallback = F.coalesce(F.col("publish_date"), parse_post_date("post_date"))
    cols = [fallback.alias(c) if c == "publish_date" else F.col(c) for c in VIEW_COLUMNS]
    return story.select(*cols)


def explorer_stories(view: DataFrame) -> DataFrame:
    """Stories with a present article title, each weighted 1."""
    return view.filter(present("title")).withColumn("weight", F.lit(1).cast("long"))
