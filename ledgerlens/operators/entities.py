"""The entity index: mentions -> counted, weighted story-entity links -> entity ids.

Every step before the entity dimension is keyed by story, so the mention
rows are hash-partitioned by ``story_id`` once and de-duplication, counting
and scoring reuse that partitioning without further shuffles. Grouping by
entity happens with map-side partial aggregation, so a name mentioned in a
third of all stories costs one partial row per task before its shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import present, strip_ws
from ledgerlens.operators.ids import assign_ids
from ledgerlens.operators.ranking import LIST_BUCKET_IDS, ordered_list, top_k

# Text fields searched for entities, in processing order, with their weights.
FIELD_WEIGHTS = {
    "item_what_happened": 4,
    "item_section": 3,
    "item_why_it_matters": 3,
    "title": 2,
    "body": 2,
}
FIELDS = list(FIELD_WEIGHTS)

# At most this many mentions of a name count within one field.
MENTION_CAP = 3

# Recognizer labels that are kept, and the entity type each becomes.
LABEL_TYPES = {
    "PERSON": "person",
    "ORG": "organization",
    "GPE": "location",
    "PRODUCT": "product",
    "EVENT": "event",
}

# Lowercase words that are never entity names.
STOP_WORDS = [
    "the", "a", "an", "and", "or", "but", "in", "on", "at", "to", "for", "of", "with", "by",
    "from", "as", "is", "was", "are", "were", "be", "been", "have", "has", "had", "do", "does",
    "did", "will", "would", "could", "should", "may", "might", "must", "can", "this", "that",
    "these", "those", "it", "its", "they", "them", "their", "there", "here", "where", "when",
    "what", "who", "which", "how", "why", "today", "yesterday", "tomorrow", "now", "then",
    "ago", "later",
]

MIN_NAME_CHARS = 3

_FIELD_SHIFT = 1 << 32


def _map_lookup(mapping: Mapping[str, object], key: Column) -> Column:
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(lookup, key)


def field_order(field: Column) -> Column:
    """Position of a field in processing order (0-based); NULL for other names."""
    return _map_lookup({f: i for i, f in enumerate(FIELDS)}, field)


def entity_corpus(story: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """One row per present text field of each story: (story_id, field, text)."""
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields])
    return (story.select(F.col("id").alias("story_id"), F.explode(rows).alias("r"))
            .select("story_id", "r.field", "r.text")
            .filter(present("text")))


def present_fields(story: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """(story_id, fields): the names of each story's present fields, without the text."""
    flags = F.array_compact(F.array(*[F.when(present(f), F.lit(f)) for f in fields]))
    return story.select(F.col("id").alias("story_id"), flags.alias("fields"))


def valid_name(name: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """At least three characters, an uppercase first letter, and a lowercase
    form outside the stop list."""
    return ((F.length(name) >= MIN_NAME_CHARS) & name.rlike(r"^\p{Lu}")
            & ~F.lower(name).isin(list(stop_words)))


# Names that count although they are shorter, in any case.
SHORT_NAMES = ["US", "UK", "EU", "UN"]

# Weekdays and months are not entities.
CALENDAR_WORDS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday",
                  "january", "february", "march", "april", "may", "june", "july", "august",
                  "september", "october", "november", "december"]


def valid_name_any_case(name: Column) -> Column:
    """As :func:`valid_name`, but weekdays, months and stop words are refused and short names
    accepted whatever their case."""
    return (((F.length(name) >= MIN_NAME_CHARS) | F.upper(name).isin(SHORT_NAMES))
            & name.rlike(r"^\p{Lu}") & ~F.lower(name).isin(STOP_WORDS + CALENDAR_WORDS))


def keep_mentions(mentions: DataFrame, label_types: Mapping[str, str] = LABEL_TYPES,
                  stop_words: Sequence[str] = STOP_WORDS, name_test=None) -> DataFrame:
    """Mentions with a kept label and a plausible stripped name (no de-duplication)."""
    kind = _map_lookup(label_types, F.col("label"))
    name = strip_ws(F.col("text"))
    plausible = name_test or (lambda c: valid_name(c, stop_words))
    return (mentions.select("story_id", "field", "start", name.alias("name"), kind.alias("type"))
            .filter(F.col("type").isNotNull() & plausible(F.col("name"))))


def filter_mentions(mentions: DataFrame, label_types: Mapping[str, str] = LABEL_TYPES,
                    stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Kept mentions, exact repeats once: (story_id, field, start, name, type).

    Repeated mention rows are identical, so a distinct over the output
    columns drops them (a hash aggregation keyed on all five columns).
    """
    return keep_mentions(mentions, label_types, stop_words).distinct()


# Entity types in alphabetical order; a type's position packs it into a number.
TYPE_ORDER = sorted(LABEL_TYPES.values())
_TYPE_BITS = 8


def _type_code(c: Column) -> Column:
    return _map_lookup({t: i for i, t in enumerate(TYPE_ORDER)}, c)


def _type_of(code: Column) -> Column:
    return F.element_at(F.array(*[F.lit(t) for t in TYPE_ORDER]), (code + 1).cast("int"))


def count_mentions(kept: DataFrame) -> DataFrame:
    """Per (story_id, field, name): count, type of the first mention, first start.

    Repeated mention rows share a start, so counting distinct starts makes
    a separate de-duplication unnecessary. The first mention's type is
    found with a numeric minimum over ``start * 8 + type position`` (ties
    go to the alphabetically smallest type), which keeps the aggregation
    hash-based.
    """
    packed = F.col("start").cast("long") * _TYPE_BITS + _type_code(F.col("type"))
    return (kept.groupBy("story_id", "field", "name")
            .agg(F.count_distinct("start").alias("count"), F.min(packed).alias("_first"))
            .select("story_id", "field", "name",
                    _type_of(F.col("_first") % _TYPE_BITS).alias("type"), "count",
                    (F.col("_first") / _TYPE_BITS).cast("int").alias("first_start")))


def score_story_entities(counts: DataFrame, weights: Mapping[str, int] = FIELD_WEIGHTS,
                         cap: int = MENTION_CAP) -> DataFrame:
    """Per (story_id, name, type): sum of weight * least(count, cap), and field flags.

    Also keeps ``first_field`` and ``first_start``, the earliest appearance
    within the story, which orders entity ids.
    """
    weight = _map_lookup(weights, F.col("field"))
    part = (weight * F.least(F.col("count"), F.lit(cap))).cast("double")
    flags = [F.bool_or(F.col("field") == F.lit(f)).alias(f"in_{f}") for f in weights]
    # Earliest (field order, start) as one number, so the aggregation stays hash-based.
    first = F.min(field_order(F.col("field")).cast("long") * _FIELD_SHIFT + F.col("first_start"))
    return (counts.groupBy("story_id", "name", "type")
            .agg(F.sum(part).alias("score"), *flags, first.alias("_first"))
            .select("story_id", "name", "type", "score", *[f"in_{f}" for f in weights],
                    (F.col("_first") / _FIELD_SHIFT).cast("int").alias("first_field"),
                    (F.col("_first") % _FIELD_SHIFT).cast("int").alias("first_start")))


def scored_mentions(story: DataFrame, mentions: DataFrame, name_test=None) -> DataFrame:
    """Scored (story, name, type) rows from raw mentions.

    Mentions count only if their story exists and the field is present
    there. Both inputs are hash-partitioned by story id once; the presence
    join, de-duplication, counting and scoring all run on that partitioning.
    """
    fields = present_fields(story).repartition("story_id")
    kept = keep_mentions(mentions, name_test=name_test).repartition("story_id")
    # Joined on story_id alone (one row per story on the right) so that the
    # story partitioning is reused.
    linked = (kept.join(fields, "story_id")
              .filter(F.array_contains("fields", F.col("field"))).drop("fields"))
    return score_story_entities(count_mentions(linked))


def name_filter_impact(story: DataFrame, mentions: DataFrame) -> DataFrame:
    """(name, type, change, story_count, total_score): what the filter of names that ignores
    case adds to the index and drops from it.

    Both filters look only at the name, so one index of the names that either keeps tells all.
    """
    now, intended = valid_name(F.col("name")), valid_name_any_case(F.col("name"))
    scored = scored_mentions(story, mentions, lambda c: valid_name(c) | valid_name_any_case(c))
    return (scored.groupBy("name", "type")
            .agg(F.count(F.lit(1)).alias("story_count"), F.sum("score").alias("total_score"))
            .select("name", "type", F.when(now & intended, "same").when(intended, "added")
                    .otherwise("dropped").alias("change"), "story_count", "total_score"))


def build_entities(scored: DataFrame) -> DataFrame:
    """Distinct (name, type) with story counts; ids in order of first appearance.

    The first appearance (story id, field order, start) is packed into one
    decimal so the grouping by entity stays a hash aggregation with
    map-side partial results, even for a name found in most stories.
    """
    packed = (F.col("story_id").cast("decimal(38,0)") * F.lit(_FIELD_SHIFT * 8)
              + F.col("first_field") * F.lit(_FIELD_SHIFT) + F.col("first_start"))
    groups = (scored.groupBy("name", "type")
              .agg(F.count(F.lit(1)).alias("count"), F.min(packed.cast("decimal(38,0)"))
                   .alias("_first")))
    order = [F.col("_first"), F.col("name"), F.col("type")]
    numbered = assign_ids(groups.select("name", "type", "count", "_first"), order)
    return numbered.select("id", "name", "type", F.col("count").cast("long").alias("count"),
                           F.lit(True).alias("active"))


def link_story_entities(scored: DataFrame, entity: DataFrame) -> DataFrame:
    """The bridge: scored rows with names resolved to entity ids.

    Spark chooses the join by the tables' sizes; adaptive execution splits the partition of
    an entity that very many stories mention.
    """
    ids = entity.select(F.col("id").alias("entity_id"), "name", "type")
    return (scored.join(ids, ["name", "type"])
            .select("story_id", "entity_id", "name", "type", "score",
                    *[f"in_{f}" for f in FIELDS]))


def entity_scores(entity: DataFrame, story_entity: DataFrame, k: int = 1000) -> DataFrame:
    """Top k active entities by summed score (rounded to 1 place), ties by id."""
    totals = story_entity.groupBy("entity_id").agg(F.sum("score").alias("_total"))
    joined = (entity.filter(F.col("active"))
              .join(totals.withColumnRenamed("entity_id", "id"), "id")
              .select("id", "name", "type", F.col("count").alias("story_count"),
                      F.round("_total", 1).cast("double").alias("total_score")))
    ranked = top_k(joined, k, [F.desc("total_score"), F.asc("id")])
    return ranked.select("id", "name", "type", "story_count", "total_score", "rank")


def entity_stories(scores: DataFrame, story_entity: DataFrame) -> DataFrame:
    """Each top entity with all its story ids by descending score, ties by story id.

    The entity list is at most the index size, so it is broadcast and the
    bridge is only filtered, never shuffled whole. Each list is one array
    per entity by definition; it is assembled from sorted pieces (by score
    and story-id range), so a hot entity's sorting is spread over tasks.
    """
    top = F.broadcast(scores.select(F.col("id").alias("entity_id")))
    rows = story_entity.join(top, "entity_id", "left_semi")
    neg = -F.col("score")
    lists = ordered_list(rows, ["entity_id"], [neg, F.col("story_id")], F.col("story_id"),
                         [neg, F.floor(F.col("story_id") / F.lit(LIST_BUCKET_IDS))])
    return (scores.join(lists.withColumnRenamed("entity_id", "id"), "id", "left")
            .select("name", "type", "story_count", "total_score",
                    F.coalesce(F.col("values"), F.array().cast("array<bigint>")).alias("story_ids"),
                    "id", "rank"))


def entity_type_breakdown(entity: DataFrame) -> DataFrame:
    """Entities per type and their share of all entities (1 decimal place)."""
    per_type = entity.groupBy("type").agg(F.count(F.lit(1)).alias("entity_count"))
    # One row per type: the window covers a handful of rows.
    total = F.sum("entity_count").over(Window.partitionBy(F.lit(1)))
    return per_type.select("type", "entity_count",
                           F.round(F.col("entity_count") * 100.0 / total, 1).cast("double")
                           .alias("percentage"))


def top_entities(entity: DataFrame, k: int = 20) -> DataFrame:
    """The k entities in the most stories, ties by id."""
    return top_k(entity, k, [F.desc("count"), F.asc("id")]).select(
        "rank", "id", "name", "type", "count")


def index_totals(entity: DataFrame, story_entity: DataFrame) -> DataFrame:
    """Entity count and link count, as one row."""
    a = entity.agg(F.count(F.lit(1)).alias("entities"))
    b = story_entity.agg(F.count(F.lit(1)).alias("links"))
    return a.crossJoin(b)


def entity_cooccurrence(story_entity: DataFrame, min_shared: int = 2) -> DataFrame:
    """Entity pairs (a < b) sharing at least ``min_shared`` stories.

    Pairs are formed inside each story (a self-join on story id, whose
    groups are one story's entities), then aggregated with map-side
    partial sums, so a hot entity's pairs spread over many keys.
    """
    left = story_entity.select("story_id", F.col("entity_id").alias("entity_a"),
                               F.col("score").alias("score_a"))
    right = story_entity.select("story_id", F.col("entity_id").alias("entity_b"),
                                F.col("score").alias("score_b"))
    pairs = left.join(right, "story_id").filter(F.col("entity_a") < F.col("entity_b"))
    return (pairs.groupBy("entity_a", "entity_b")
            .agg(F.count(F.lit(1)).alias("shared_stories"),
                 F.sum(F.least("score_a", "score_b")).cast("double").alias("weight"))
            .filter(F.col("shared_stories") >= min_shared))


def entity_monthly_trend(story_entity: DataFrame, view: DataFrame) -> DataFrame:
    """Linked stories and summed score per (entity, month of the story's date)."""
    months = (view.filter(F.col("publish_date").isNotNull())
              .select(F.col("id").alias("story_id"),
                      F.date_trunc("month", "publish_date").cast("timestamp_ntz").alias("month")))
    return (story_entity.select("story_id", "entity_id", "score").join(months, "story_id")
            .groupBy("entity_id", "month")
            .agg(F.count(F.lit(1)).alias("story_count"),
                 F.sum("score").cast("double").alias("score_sum")))


def publication_entity_counts(story_entity: DataFrame, story: DataFrame) -> DataFrame:
    """Linked stories and summed score per (present publication, entity)."""
    pubs = (story.filter(present("source_name"))
            .select(F.col("id").alias("story_id"), "source_name"))
    return (story_entity.select("story_id", "entity_id", "score").join(pubs, "story_id")
            .groupBy("source_name", "entity_id")
            .agg(F.count(F.lit(1)).alias("story_count"),
                 F.sum("score").cast("double").alias("score_sum")))


def entity_first_seen(story_entity: DataFrame, view: DataFrame) -> DataFrame:
    """Per entity: the first and latest month it appears in, and its dated stories."""
    months = (view.filter(F.col("publish_date").isNotNull())
              .select(F.col("id").alias("story_id"),
                      F.date_trunc("month", "publish_date").cast("timestamp_ntz").alias("month")))
    return (story_entity.select("story_id", "entity_id").join(months, "story_id")
            .groupBy("entity_id")
            .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                 F.count(F.lit(1)).alias("dated_stories")))


def field_link_counts(story_entity: DataFrame) -> DataFrame:
    """Per text field: links it contributes to, and their share of all links (1 place)."""
    flags = F.array(*[F.when(F.col(f"in_{f}"), F.lit(f)) for f in FIELDS])
    per_field = (story_entity.select(F.explode(F.array_compact(flags)).alias("field"))
                 .groupBy("field").agg(F.count(F.lit(1)).alias("links")))
    total = story_entity.agg(F.count(F.lit(1)).alias("_total"))
    return (per_field.crossJoin(total)
            .select("field", "links",
                    F.round(F.col("links") * 100.0 / F.col("_total"), 1).cast("double")
                    .alias("percentage")))
