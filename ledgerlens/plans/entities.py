"""Entity index jobs: from recognizer mentions to the weighted story-entity index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import entities as ent
from ledgerlens.operators import views
from ledgerlens.operators.gazetteer import match_gazetteer
from ledgerlens.operators.name_tagger import (NameTagger, recognize_names, tag_names,
                                             tagger_accuracy, tagger_table, train_tagger)
from ledgerlens.session import checkpointed, warehouse_dir
from ledgerlens.sources.snapshots import write_snapshot, write_together
from ledgerlens.tables import load


@dataclass(frozen=True)
class EntityIndex:
    entity: DataFrame
    bridge: DataFrame
    scores: DataFrame


def index_of(story: DataFrame, mentions: DataFrame) -> EntityIndex:
    """Build the index of the stories' mentions.

    The scored mentions feed both the entity dimension and the bridge, so
    they are checkpointed once (lineage cut in the shared checkpoint folder).
    """
    scored = checkpointed(ent.scored_mentions(story, mentions))
    entity = ent.build_entities(scored)
    bridge = ent.link_story_entities(scored, entity)
    return EntityIndex(entity, bridge, ent.entity_scores(entity, bridge, k=1000))


def entity_index(spark: SparkSession, folder: str) -> EntityIndex:
    """The index of ``stories`` and ``mentions``."""
    return index_of(load(spark, folder, "stories"), load(spark, folder, "mentions"))


def save_index(index: EntityIndex, path: str) -> str:
    """Save entities and bridge under one commit, since their ids belong together."""
    return write_together({"entity": (index.entity, ["id"]),
                           "story_entity": (index.bridge, ["story_id", "entity_id"])}, path)


def entity_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return ent.entity_corpus(load(spark, folder, "stories"))


def filter_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return ent.filter_mentions(load(spark, folder, "mentions"))


def count_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return ent.count_mentions(ent.filter_mentions(load(spark, folder, "mentions")))


def score_story_entities(spark: SparkSession, folder: str) -> DataFrame:
    counts = count_mentions(spark, folder)
    return ent.score_story_entities(counts).drop("first_field", "first_start")


def build_entities(spark: SparkSession, folder: str) -> DataFrame:
    counts = count_mentions(spark, folder)
    return ent.build_entities(ent.score_story_entities(counts))


def build_entity_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the entity table and the bridge as one new version; return the bridge
    with names and types, read back from it."""
    path = save_index(entity_index(spark, folder), f"{warehouse_dir(spark)}/entity_index")
    return spark.read.parquet(f"{path}/story_entity")


def entity_scores(spark: SparkSession, folder: str) -> DataFrame:
    return entity_index(spark, folder).scores


def entity_stories(spark: SparkSession, folder: str) -> DataFrame:
    index = entity_index(spark, folder)
    return ent.entity_stories(index.scores, index.bridge).drop("id", "rank")


def entity_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return ent.entity_type_breakdown(entity_index(spark, folder).entity)


def top_entities(spark: SparkSession, folder: str) -> DataFrame:
    return ent.top_entities(entity_index(spark, folder).entity, k=20)


def index_totals(spark: SparkSession, folder: str) -> DataFrame:
    index = entity_index(spark, folder)
    return ent.index_totals(index.entity, index.bridge)


def entity_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return ent.entity_cooccurrence(entity_index(spark, folder).bridge, min_shared=2)


def entity_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    view = views.story_view(load(spark, folder, "stories"))
    return ent.entity_monthly_trend(entity_index(spark, folder).bridge, view)


def publication_entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    story = load(spark, folder, "stories")
    return ent.publication_entity_counts(entity_index(spark, folder).bridge, story)


def match_gazetteer_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return match_gazetteer(load(spark, folder, "stories"), load(spark, folder, "gazetteer"))


def _learned_tagger(spark: SparkSession, folder: str) -> NameTagger:
    """A name tagger that has not seen every fifth annotated text, saved for later use."""
    tagger = train_tagger(load(spark, folder, "annotated_texts").filter("text_id % 5 <> 0"))
    write_snapshot(tagger_table(spark, tagger), f"{warehouse_dir(spark)}/name_tagger")
    return tagger


def train_name_recognizer(spark: SparkSession, folder: str) -> DataFrame:
    """Train the name tagger and compare what it finds in unseen texts with their annotations."""
    unseen = load(spark, folder, "annotated_texts").filter("text_id % 5 = 0")
    return tagger_accuracy(tag_names(unseen, _learned_tagger(spark, folder)))


def recognize_entities_model(spark: SparkSession, folder: str) -> DataFrame:
    """Names in all story fields, found by the tagger that the annotated texts train."""
    corpus = ent.entity_corpus(load(spark, folder, "stories"))
    return recognize_names(corpus, _learned_tagger(spark, folder))


def entity_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    view = views.story_view(load(spark, folder, "stories"))
    return ent.entity_first_seen(entity_index(spark, folder).bridge, view)


def field_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ent.field_link_counts(entity_index(spark, folder).bridge)


def name_filter_impact(spark: SparkSession, folder: str) -> DataFrame:
    return ent.name_filter_impact(load(spark, folder, "stories"), load(spark, folder, "mentions"))
