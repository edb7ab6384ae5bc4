"""Streaming enrichment: arriving article captures patch pending stories.

Spark keeps a state for each URL: its newest capture of either tier and which of them counts.
So a fallback that arrives after its primary, or before it, still replaces a primary that was
refused. When a URL's choice changes, the chosen page leaves the state operator, is parsed once,
and its article is kept by micro-batch; the stories that cite it are then patched in the id
ranges that hold them.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import enrich
from ledgerlens.operators.articles import extract_articles
from ledgerlens.schemas import ARTICLE_CAPTURES
from ledgerlens.session import checkpointed
from ledgerlens.sources.story_ranges import (change_stories, patch_stories, read_stories,
                                             start_table)
from ledgerlens.streaming.chosen import ChosenCaptures
from ledgerlens.streaming.ingest import arriving_files, change_name, stream_name

CONTENT = ["title", "body", "authors", "image", "publish_date", "summary"]
CHOSEN = "url string, capture_id bigint, error string, html string, step int"
ARTICLES = ("url string, title string, body string, authors string, image string, "
            "publish_date timestamp_ntz, summary string, error string, step int, batch bigint")
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def chosen_captures(captures: DataFrame) -> DataFrame:
    """(url, capture_id, error, html, step): changes of choice in a stream of article captures.

    ``arrival`` orders the captures' files.
    """
    at = F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("at")
    return (captures.select("url", "tier", "capture_id", at, "error", "html", "arrival")
            .groupBy("url")
            .transformWithState(ChosenCaptures(enrich.REFUSED), CHOSEN, "Append", "None"))


def saved_articles(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest article, or error, of each URL; None before the first batch."""
    try:
        articles = spark.read.schema(ARTICLES).parquet(path)
    except AnalysisException:
        return None
    row = F.struct(*CONTENT, "error")
    return articles.groupBy("url").agg(F.max_by(row, F.struct("batch", "step")).alias("a")).select("url", "a.*")


def enrich_batch(chosen: DataFrame, batch_id: int, stories: str, articles: str,
                 stream: str = "enrich") -> None:
    """Parse the pages that were chosen in this batch, keep their articles and patch stories.

    Captures may have a ``step``: a URL's later ones patch what the earlier ones left. Everything
    a batch writes replaces what an earlier attempt at it wrote.
    """
    spark = chosen.sparkSession
    if "step" not in chosen.columns:
        chosen = chosen.withColumn("step", F.lit(1))
    # The state operator runs once; everything below reads its stored output.
    chosen = checkpointed(chosen)
    pages = chosen.filter(enrich.captured_ok()).select("capture_id", "html")
    # Articles are large, so they are not gathered for the join.
    results = chosen.select("url", "capture_id", "error", "step").join(
        extract_articles(pages).hint("merge"), "capture_id", "left").select(
        "url", *CONTENT, "error", "step")
    (results.withColumn("batch", F.lit(batch_id).cast("long"))
     .write.partitionBy("batch").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(articles))
    steps = chosen.agg(F.max("step")).first()[0] or 0
    results = spark.read.schema(ARTICLES).parquet(articles).filter(F.col("batch") == batch_id)
    name = change_name(stream, batch_id)
    for step in range(1, steps + 1):
        found = results.filter(F.col("step") == step).drop("batch", "step")
        change_stories(spark, stories, name if step == 1 else f"{name}-{step}",
                       lambda found=found: _patched_ranges(spark, stories, found))


def _patched_ranges(spark: SparkSession, stories: str, results: DataFrame) -> DataFrame | None:
    """The next rows of the id ranges that hold pending stories with a result."""
    cited = results.select(F.col("url").alias("source_url"))
    waiting = enrich.pending_stories(read_stories(spark, stories))
    return patch_stories(spark, stories, waiting.join(cited, "source_url", "left_semi"),
                         lambda rows: enrich.apply_enrichment(rows, results))


def enrich_late_stories(spark: SparkSession, stories: str, articles: str) -> None:
    """Patch stories that were loaded after the captures of the articles they cite.

    These are pending stories that no result has touched yet. Patching them again changes
    nothing, so a stopped run can simply be repeated.
    """
    results = saved_articles(spark, articles)
    if results is None:
        return
    untouched = enrich.pending_filter() & F.col("errors").isNull()
    for column in CONTENT:
        untouched = untouched & F.col(column).isNull()
    untouched = F.coalesce(untouched, F.lit(False))
    late = (read_stories(spark, stories).filter(untouched).select("id", "source_url")
            .join(results.select(F.col("url").alias("source_url")), "source_url", "left_semi"))
    late = checkpointed(late)
    if late.isEmpty():
        return

    def patch(rows: DataFrame) -> DataFrame:
        return enrich.apply_enrichment(rows.filter(untouched), results).unionByName(
            rows.filter(~untouched))

    change_stories(spark, stories, f"late-{time.time_ns()}",
                   lambda: patch_stories(spark, stories, late, patch))


def stream_enrich(spark: SparkSession, captures_glob: str, story_path: str, article_path: str,
                  checkpoint: str, initial: DataFrame, files_per_batch: int = 64) -> DataFrame:
    """Run the enrichment stream over the capture files present; return the story table.

    ``article_path`` keeps the articles found, by micro-batch; it belongs to this stream. The
    result does not depend on how many files a micro-batch reads.
    """
    start_table(story_path, initial)
    name = stream_name("enrich", checkpoint)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    stream = arriving_files(spark, ARTICLE_CAPTURES, captures_glob, files_per_batch)
    query = (chosen_captures(stream).writeStream.trigger(availableNow=True)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, i: enrich_batch(df, i, story_path, article_path, name))
             .start())
    query.awaitTermination()
    enrich_late_stories(spark, story_path, article_path)
    return read_stories(spark, story_path)
