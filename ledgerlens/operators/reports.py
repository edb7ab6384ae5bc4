"""Coverage, outlier and profile reports over the story table.

All reports are single aggregations with map-side partial aggregation, so a
hot publication or byline costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import present
from ledgerlens.operators.ranking import top_k


def _count_by(story: DataFrame, column: str) -> DataFrame:
    return (story.filter(present(column)).groupBy(column)
            .agg(F.count(F.lit(1)).alias("story_count")))


def publication_counts(story: DataFrame) -> DataFrame:
    """Stories per present ``source_name`` (exact value), most first."""
    return _count_by(story, "source_name").orderBy(F.desc("story_count"), "source_name")


def author_counts(story: DataFrame) -> DataFrame:
    """Stories per present byline; a comma-joined byline is one value.

    Bylines and headlines have about as many values as there are stories,
    so these counts are left unsorted; sort them (or take a top k) where
    they are shown.
    """
    return _count_by(story, "authors")


def headline_counts(story: DataFrame) -> DataFrame:
    """Stories per present headline (``item_section``), to spot repeated headlines."""
    return _count_by(story, "item_section")


def byline_audit(story: DataFrame) -> DataFrame:
    """Every byline value, NULL and '' included, with its story count (unsorted; show
    rarest first with ``orderBy("story_count")``)."""
    return story.groupBy("authors").agg(F.count(F.lit(1)).alias("story_count"))


def body_coverage(story: DataFrame, min_stories: int = 5) -> DataFrame:
    """How many stories of each publication (with at least ``min_stories``) hold article text."""
    total = F.count(F.lit(1))
    with_body = F.count_if(present("body"))
    out = (story.filter(present("source_name")).groupBy("source_name")
           .agg(total.alias("total_stories"), with_body.alias("stories_with_body"))
           .filter(F.col("total_stories") >= min_stories))
    pct = F.round(F.col("stories_with_body").cast("double") * 100.0
                  / F.col("total_stories").cast("double"), 2)
    return (out.withColumn("percentage_with_body", pct)
            .orderBy(F.desc("percentage_with_body"), F.desc("total_stories"), "source_name"))


def _bodies(story: DataFrame) -> DataFrame:
    return (story.filter(present("body"))
            .select("id", "source_name", "body",
                    F.char_length("body").cast("long").alias("body_length")))


def longest_bodies(story: DataFrame, k: int = 10) -> DataFrame:
    """The k longest present bodies with a 100-character preview ending in '...'."""
    previews = _bodies(story).withColumn("body", F.substring("body", 1, 100))
    ranked = top_k(previews, k, [F.desc("body_length"), F.asc("id")])
    return ranked.select("rank", "id", "source_name", "body_length",
                         F.concat("body", F.lit("...")).alias("body_preview"))


def shortest_bodies(story: DataFrame, k: int = 10) -> DataFrame:
    """The k shortest present bodies, whole, to spot paywall stubs and junk."""
    ranked = top_k(_bodies(story), k, [F.asc("body_length"), F.asc("id")])
    return ranked.select("rank", "id", "source_name", "body_length",
                         F.col("body").alias("body_preview"))


def body_length_stats(story: DataFrame) -> DataFrame:
    """Count, mean, min, max and exact interpolated median of present body lengths."""
    n = F.char_length("body").cast("long")
    return (story.filter(present("body")).select(n.alias("n"))
            .agg(F.count("n").alias("total_with_body"),
                 F.avg("n").cast("double").alias("avg_length"),
                 F.min("n").alias("min_length"),
                 F.max("n").alias("max_length"),
                 F.percentile("n", 0.5).cast("double").alias("median_length")))


def author_stats(story: DataFrame) -> DataFrame:
    """Distinct bylines, mean stories per byline and the authored story count.

    ``stories_with_authors`` repeats the number of byline groups, as the
    original report computed it; ``authored_story_count`` is the true sum.
    """
    groups = author_counts(story)
    return groups.agg(
        F.count(F.lit(1)).alias("unique_authors"),
        F.count(F.lit(1)).alias("stories_with_authors"),
        F.avg("story_count").cast("double").alias("avg_stories_per_author"),
        F.coalesce(F.sum("story_count"), F.lit(0)).cast("long").alias("authored_story_count"),
    )


def overall_stats(story: DataFrame) -> DataFrame:
    """One-row profile: totals, distinct posts and sources, enriched-field coverage."""
    return story.agg(
        F.count(F.lit(1)).alias("total_stories"),
        F.countDistinct("post_name").alias("unique_posts"),
        F.countDistinct("source_name").alias("unique_sources"),
        *[F.count_if(present(c)).alias(f"stories_with_{name}") for c, name in [
            ("source_url", "url"), ("title", "title"), ("body", "body"),
            ("authors", "authors"), ("image", "image"), ("errors", "errors")]],
    )


def import_stats(story: DataFrame) -> DataFrame:
    """Counts shown after a load: stories, distinct posts and distinct headlines."""
    return story.agg(F.count(F.lit(1)).alias("total_stories"),
                     F.countDistinct("post_name").alias("unique_posts"),
                     F.countDistinct("item_section").alias("unique_sections"))


def sample_stories(story: DataFrame, n: int = 5) -> DataFrame:
    """The n stories with the smallest ids, for a person to inspect after a load."""
    return (story.select("id", "post_name", "item_section_type", "item_section", "source_name")
            .orderBy("id").limit(n))


def preservation_audit(story: DataFrame) -> DataFrame:
    """Rows and title/body coverage, e.g. after a schema migration."""
    total = F.count(F.lit(1))

    def pct(part):
        return F.round(F.try_divide(part.cast("double") * 100.0, total.cast("double")), 1)

    with_title, with_body = F.count_if(present("title")), F.count_if(present("body"))
    return story.agg(total.alias("total_rows"), with_title.alias("with_title"),
                     pct(with_title).alias("pct_with_title"), with_body.alias("with_body"),
                     pct(with_body).alias("pct_with_body"))


def post_item_counts(story: DataFrame) -> DataFrame:
    """Size of each post: items, categories, cited links and id range."""
    return (story.filter(F.col("post_name").isNotNull()).groupBy("post_name")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.countDistinct("item_section_type").alias("categories"),
                 F.count_if(present("source_url")).alias("with_source"),
                 F.min("id").alias("first_id"), F.max("id").alias("last_id")))
