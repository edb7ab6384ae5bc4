"""Story view and explorer jobs.

The explorer's default selection is its saved view: the publication
'Northgate Wire' in the Markets category, no author filter.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import clean, explore, search, views
from ledgerlens.operators.explore import Selection
from ledgerlens.plans.entities import entity_index
from ledgerlens.tables import load

SAVED_SELECTION = Selection(publications=("Northgate Wire",), category="🔥 In Markets News")
MONTH_RANGE = ("2025-01", "2026-07")
SELECTED_MONTHS = ("2025-04", "2026-04")
ENTITY_NAME = "Varenna"


def _view(spark: SparkSession, folder: str) -> DataFrame:
    return views.story_view(load(spark, folder, "stories"))


def _explorer(spark: SparkSession, folder: str) -> DataFrame:
    return views.explorer_stories(_view(spark, folder))


def story_view(spark: SparkSession, folder: str) -> DataFrame:
    return _view(spark, folder)


def explorer_stories(spark: SparkSession, folder: str) -> DataFrame:
    return _explorer(spark, folder)


def map_labels(spark: SparkSession, folder: str) -> DataFrame:
    story = load(spark, folder, "stories").select("id", "item_section_type")
    return clean.map_labels(story, "item_section_type", clean.CATEGORY_LABELS, out="category_label")


def filtered_count(spark: SparkSession, folder: str,
                   selection: Selection = SAVED_SELECTION) -> DataFrame:
    return explore.filtered_count(_explorer(spark, folder), selection)


def facet_counts(spark: SparkSession, folder: str,
                 selection: Selection = SAVED_SELECTION) -> DataFrame:
    return explore.facet_counts(_explorer(spark, folder), selection, k=200)


def section_counts(spark: SparkSession, folder: str,
                   selection: Selection = SAVED_SELECTION) -> DataFrame:
    out = explore.section_counts(_explorer(spark, folder), selection)
    return out.drop("position")


def latest_stories(spark: SparkSession, folder: str) -> DataFrame:
    return explore.latest_stories(_explorer(spark, folder), k=100)


def story_cards(spark: SparkSession, folder: str) -> DataFrame:
    return explore.story_cards(_explorer(spark, folder))


def monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    start, end = MONTH_RANGE
    return explore.monthly_counts(_explorer(spark, folder), start, end)


def category_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return explore.category_monthly_counts(_view(spark, folder))


def nest_groups(spark: SparkSession, folder: str) -> DataFrame:
    nested = explore.nest_groups(_explorer(spark, folder), ["item_section_type", "source_name"])
    return nested.withColumnRenamed("item_section_type", "category")


def filter_by_entity(spark: SparkSession, folder: str, name: str = ENTITY_NAME) -> DataFrame:
    index = entity_index(spark, folder)
    kept = explore.filter_by_entity(_explorer(spark, folder), index.scores, index.bridge, name)
    return kept.select("id", "source_name")


def search_entities(spark: SparkSession, folder: str) -> DataFrame:
    index = entity_index(spark, folder)
    return explore.search_entities(index.scores, load(spark, folder, "search_queries"))


def explorer_month_range(spark: SparkSession, folder: str) -> DataFrame:
    """Every count of the explorer, with the saved selection limited to a range of months."""
    selection = replace(SAVED_SELECTION, months=SELECTED_MONTHS)
    return explore.panel_counts(_explorer(spark, folder), selection)


def explorer_entity_panels(spark: SparkSession, folder: str) -> DataFrame:
    """The explorer's counts for each name of the entity index, under the saved selection."""
    index = entity_index(spark, folder)
    return explore.entity_panels(_explorer(spark, folder), index.scores, index.bridge,
                                 SAVED_SELECTION)


def search_stories(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_stories(load(spark, folder, "stories"),
                                 load(spark, folder, "search_queries"))
