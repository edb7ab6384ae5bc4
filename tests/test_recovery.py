"""Streams that stop, share a table or meet stories late, and loads that report and check."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from ledgerlens.schemas import ARTICLE_CAPTURES, STORIES
from ledgerlens.streaming import enrich as stream

PAGE = "<body><h1>Found</h1><p>The article text, long enough to be kept as a paragraph.</p></body>"


def _stories(spark, *rows):
    """Made-up stories that cite a page and wait for its text."""
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in STORIES if f.name not in
               ("id", "source_url")]
    return spark.createDataFrame(list(rows), "id bigint, source_url string").select(
        "*", *columns).select(*STORIES.fieldNames())


def _captures(spark, *rows):
    """Made-up captures: (capture_id, url), all successful."""
    made = spark.createDataFrame(list(rows), "capture_id bigint, url string").withColumns({
        "tier": F.lit("primary"), "fetched_at": F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"),
        "status": F.lit(200), "html": F.lit(PAGE), "error": F.lit(None).cast("string")})
    return made.select(*[F.col(f.name).cast(f.dataType) for f in ARTICLE_CAPTURES])


def test_refused_primary_after_its_fallback(spark):
    """A page kept from an earlier batch counts once the primary turns out to be refused."""
    base = tempfile.mkdtemp(prefix="run-")
    made = _captures(spark, (1, "https://a.example/1"), (2, "https://a.example/1"))
    fallback = made.filter("capture_id = 1").withColumn("tier", F.lit("fallback"))
    refused = made.filter("capture_id = 2").withColumns(
        {"error": F.lit("HTTP 403"), "html": F.lit(None).cast("string")})
    story = _stories(spark, (1, "https://a.example/1"))
    args = (f"{base}/in/*.parquet", f"{base}/stories", f"{base}/articles", f"{base}/check", story)
    titles = []
    for part in (fallback, refused):
        part.coalesce(1).write.mode("append").parquet(f"{base}/in")
        titles.append(stream.stream_enrich(spark, *args).first()["title"])
    assert titles == [None, "Found"]


def test_files_read_together_patch_in_turn(spark):
    """A capture that fails after a good one leaves the article and sets the error."""
    base = tempfile.mkdtemp(prefix="run-")
    made = _captures(spark, (1, "https://a.example/1"), (2, "https://a.example/1"))
    failed = made.filter("capture_id = 2").withColumns(
        {"error": F.lit("timeout"), "html": F.lit(None).cast("string")})
    for part in (made.filter("capture_id = 1"), failed):
        part.coalesce(1).write.mode("append").parquet(f"{base}/in")
        time.sleep(0.01)  # files are ordered by their time
    rows, batches = [], []
    for files in (1, 64):
        run = f"{base}/{files}"
        story = stream.stream_enrich(spark, f"{base}/in/*.parquet", f"{run}/stories", f"{run}/articles",
                                     f"{run}/check", _stories(spark, (1, "https://a.example/1")),
                                     files_per_batch=files).first()
        rows.append((story["title"], story["errors"]))
        batches.append(len([d for d in os.listdir(f"{run}/articles") if d.startswith("batch=")]))
    assert rows == [("Found", "timeout")] * 2 and batches == [2, 1]
