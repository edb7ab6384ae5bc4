"""Streaming jobs over a folder's capture tables, each with its own state folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import warehouse_dir
from ledgerlens.streaming import enrich as enrich_stream
from ledgerlens.streaming import ingest as ingest_stream
from ledgerlens.tables import load


def _run_dir(spark: SparkSession, kind: str) -> str:
    return f"{warehouse_dir(spark)}/streams/{kind}-{uuid.uuid4().hex}"


def stream_ingest_posts(spark: SparkSession, folder: str) -> DataFrame:
    run = _run_dir(spark, "ingest")
    return ingest_stream.stream_ingest(spark, f"{folder.rstrip('/')}/page_captures*.parquet",
                                       f"{run}/stories", f"{run}/checkpoint",
                                       load(spark, folder, "stories"))


def stream_enrich_stories(spark: SparkSession, folder: str) -> DataFrame:
    run = _run_dir(spark, "enrich")
    return enrich_stream.stream_enrich(spark, f"{folder.rstrip('/')}/article_captures*.parquet",
                                       f"{run}/stories", f"{run}/captures", f"{run}/checkpoint",
                                       load(spark, folder, "stories"))
