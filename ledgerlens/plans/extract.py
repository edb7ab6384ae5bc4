"""Extraction jobs over captured newsletter pages (``page_captures``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import extract
from ledgerlens.operators.articles import content_root as root_of, page_elements as flatten
from ledgerlens.session import checkpointed, warehouse_dir
from ledgerlens.sources import pages, staging_csv
from ledgerlens.tables import load


def _successful(spark: SparkSession, folder: str, kind: str | None) -> DataFrame:
    """Successful captures (exact repeats once), optionally of one page kind."""
    caps = load(spark, folder, "page_captures")
    ok = F.col("error").isNull() & F.col("html").isNotNull()
    if kind:
        ok = ok & (F.col("page_kind") == kind)
    return caps.filter(ok).dropDuplicates(["capture_id"])


def _elements(spark: SparkSession, folder: str, kind: str | None = "post") -> DataFrame:
    """Element rows, stored once: most rules read them several times, and each page should
    be parsed only once."""
    return checkpointed(flatten(_successful(spark, folder, kind), id_col="capture_id"))


def _with_url(spark: SparkSession, folder: str, df: DataFrame, kind: str | None = "post"):
    urls = _successful(spark, folder, kind).select(F.col("capture_id").alias("page_id"), "url")
    return urls.join(df, "page_id", "left").withColumnRenamed("page_id", "capture_id")


def page_elements(spark: SparkSession, folder: str) -> DataFrame:
    rows = flatten(_successful(spark, folder, None), id_col="capture_id")
    return rows.withColumnRenamed("page_id", "capture_id")


def post_title(spark: SparkSession, folder: str) -> DataFrame:
    out = _with_url(spark, folder, extract.post_title(_elements(spark, folder)))
    return out.select("capture_id", "url", F.coalesce("post_title", F.lit("")).alias("post_title"))


def post_author(spark: SparkSession, folder: str) -> DataFrame:
    return _with_url(spark, folder, extract.post_author(_elements(spark, folder)))


def post_date(spark: SparkSession, folder: str) -> DataFrame:
    return _with_url(spark, folder, extract.post_date(_elements(spark, folder)))


def content_root(spark: SparkSession, folder: str) -> DataFrame:
    return _with_url(spark, folder, root_of(_elements(spark, folder, None)), None)


def section_headers(spark: SparkSession, folder: str) -> DataFrame:
    content = extract.root_elements(_elements(spark, folder))
    return extract.section_headers(content).withColumnRenamed("page_id", "capture_id")


def assign_sections(spark: SparkSession, folder: str) -> DataFrame:
    content = extract.root_elements(_elements(spark, folder))
    sectioned = extract.assign_sections(content, extract.section_headers(content))
    return (sectioned.filter(F.col("section").isNotNull() & ~F.col("boundary"))
            .select(F.col("page_id").alias("capture_id"), "parent_pos", "pos", "tag",
                    "section", "stext"))


def _item_blocks(spark: SparkSession, folder: str):
    content = extract.root_elements(_elements(spark, folder))
    sectioned = extract.assign_sections(content, extract.section_headers(content))
    return content, extract.segment_items(content, sectioned)


def segment_items(spark: SparkSession, folder: str) -> DataFrame:
    _, blocks = _item_blocks(spark, folder)
    return blocks.select(F.col("page_id").alias("capture_id"), "item_pos", "item_section_type",
                         "item_section", "block_pos", "tag")


def item_fields(spark: SparkSession, folder: str) -> DataFrame:
    items = extract.sectioned_items(_elements(spark, folder))
    return items.select(F.col("page_id").alias("capture_id"), "item_pos", "item_section_type",
                        "item_section", "item_what_happened", "item_why_it_matters")


def item_source(spark: SparkSession, folder: str) -> DataFrame:
    items = extract.sectioned_items(_elements(spark, folder))
    return items.select(F.col("page_id").alias("capture_id"), "item_pos", "source_name",
                        "source_url")


def archive_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every anchor of the archive pages as (title, url, relative_url)."""
    archives = _successful(spark, folder, "archive")
    el = flatten(archives, id_col="capture_id")
    anchors = el.filter(F.col("tag") == "a").select(
        "page_id", F.col("stext").alias("title"),
        F.coalesce(F.col("attrs")["href"], F.lit("")).alias("relative_url"))
    bases = archives.select(F.col("capture_id").alias("page_id"), F.col("url").alias("_base"))
    return (anchors.join(bases, "page_id")
            .select("title", extract.absolute_url(F.col("_base"), F.col("relative_url")).alias("url"),
                    "relative_url"))


def filter_post_titles(spark: SparkSession, folder: str) -> DataFrame:
    return extract.filter_post_titles(archive_links(spark, folder), extract.SERIES)


def discover_post_links(spark: SparkSession, folder: str) -> DataFrame:
    archives = _successful(spark, folder, "archive")
    el = flatten(archives, id_col="capture_id")
    found = extract.discover_post_links(el, archives.select(F.col("capture_id").alias("page_id"),
                                                            "url"))
    return found.withColumnRenamed("page_id", "capture_id")


def post_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post URL: its first successful capture, or the error of its last one."""
    captures = load(spark, folder, "page_captures")
    return pages.read_page_attempts(captures.filter(F.col("page_kind") == "post"))


def extract_post_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the first successful capture of each post URL."""
    posts = post_attempts(spark, folder).filter(F.col("html").isNotNull())
    return extract.extract_items(flatten(posts, id_col="capture_id"))


def posts_to_fetch(spark: SparkSession, folder: str) -> DataFrame:
    attempts = pages.read_page_attempts(load(spark, folder, "page_captures"))
    archives = attempts.filter((F.col("page_kind") == "archive") & F.col("html").isNotNull())
    elements = checkpointed(flatten(archives, id_col="capture_id").filter(F.col("tag") == "a"))
    return extract.posts_to_fetch(elements, attempts, load(spark, folder, "stories"))


def ingest_post_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Extract items from captured posts, append them to a new staging CSV folder and
    return the staged rows read back."""
    path = f"{warehouse_dir(spark)}/staging/{uuid.uuid4().hex}/items.csv"
    staging_csv.write_items_csv(extract_post_items(spark, folder), path)
    return staging_csv.read_items_csv(spark, path)


def unsectioned_items(spark: SparkSession, folder: str) -> DataFrame:
    items = extract.unsectioned_items(_elements(spark, folder))
    return items.withColumnRenamed("page_id", "capture_id")
