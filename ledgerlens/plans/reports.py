"""Report jobs over the story table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import merge, reports
from ledgerlens.tables import load


def _stories(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "stories")


def publication_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.publication_counts(_stories(spark, folder))


def body_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.body_coverage(_stories(spark, folder), min_stories=5)


def longest_bodies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.longest_bodies(_stories(spark, folder), k=10)


def shortest_bodies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.shortest_bodies(_stories(spark, folder), k=10)


def body_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.body_length_stats(_stories(spark, folder))


def author_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.author_counts(_stories(spark, folder))


def author_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.author_stats(_stories(spark, folder))


def headline_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.headline_counts(_stories(spark, folder))


def overall_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overall_stats(_stories(spark, folder))


def byline_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.byline_audit(_stories(spark, folder))


def import_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.import_stats(_stories(spark, folder))


def sample_stories(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sample_stories(_stories(spark, folder), n=5)


def preservation_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.preservation_audit(_stories(spark, folder))


def post_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.post_item_counts(_stories(spark, folder))


def duplicate_match_keys(spark: SparkSession, folder: str) -> DataFrame:
    return merge.duplicate_match_keys(_stories(spark, folder))
