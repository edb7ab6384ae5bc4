"""Explorer queries: facet filters, facet counts, feeds, trends and entity search.

A selection is a small immutable value turned into column predicates, so
every answer is one lazy plan over the explorer story set. Facet counts for
all facets come from a single scan: each story is expanded into one row per
facet carrying whether it passes the *other* facets' filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import long_date, month_start, present
from ledgerlens.operators.ranking import LIST_BUCKET_IDS, ordered_list, top_k, top_k_per_group

# The categories the explorer offers as buttons, in display order.
CONFIGURED_CATEGORIES = [
    "⚖️ In Courts News",
    "🛡️ In Security News",
    "👊🏼 In Labor News",
    "📊 In Polling News",
    "🔥 In Markets News",
    "💡 In Science News",
    "🚨 In Alerts News",
    "🔎 In Inquiry News",
]

# Facet name -> story column.
FACETS = {"publication": "source_name", "author": "authors", "category": "item_section_type"}

EPOCH = "1970-01-01 00:00:00"


@dataclass(frozen=True)
class Selection:
    """Chosen facet values: OR within a facet, AND across facets.

    ``None`` (or an empty tuple) means the facet is not filtered.
    """

    publications: tuple[str, ...] | None = None
    authors: tuple[str, ...] | None = None
    category: str | None = None
    months: tuple[str, str] | None = None  # from one 'yyyy-MM' up to, but excluding, another

    def facet_predicate(self, facet: str) -> Column:
        if facet == "publication" and self.publications:
            return F.col("source_name").isin(list(self.publications))
        if facet == "author" and self.authors:
            return F.col("authors").isin(list(self.authors))
        if facet == "category" and self.category is not None:
            return F.col("item_section_type") == F.lit(self.category)
        if facet == "month" and self.months:
            start, end = (F.lit(f"{m}-01 00:00:00").cast("timestamp_ntz") for m in self.months)
            return (F.col("publish_date") >= start) & (F.col("publish_date") < end)
        return F.lit(True)

    def predicate(self, skip: str | None = None) -> Column:
        """All facet filters ANDed, leaving out facet ``skip``."""
        out = F.lit(True)
        for facet in (*FACETS, "month"):
            if facet != skip:
                out = out & self.facet_predicate(facet)
        return out


def apply_filters(stories: DataFrame, selection: Selection) -> DataFrame:
    return stories.filter(selection.predicate())


def filtered_count(stories: DataFrame, selection: Selection) -> DataFrame:
    """Number of stories passing every facet filter."""
    return apply_filters(stories, selection).agg(F.count(F.lit(1)).alias("story_count"))


def facet_counts(stories: DataFrame, selection: Selection, k: int = 200,
                 facets: Sequence[str] = tuple(FACETS)) -> DataFrame:
    """Summed weight per facet value, each facet under all filters but its own.

    One scan: every story becomes one row per facet, kept only when it
    passes the other facets' filters; blank values and zero totals are
    dropped and the k largest values per facet are ranked (ties by value).
    """
    rows = F.array(*[
        F.struct(F.lit(f).alias("facet"), F.col(FACETS[f]).alias("value"),
                 selection.predicate(skip=f).alias("passes"))
        for f in facets])
    exploded = (stories.select(F.col("weight"), F.explode(rows).alias("r"))
                .select("weight", "r.facet", "r.value", "r.passes")
                .filter(F.col("passes") & present("value")))
    counts = (exploded.groupBy("facet", "value")
              .agg(F.sum("weight").cast("long").alias("count"))
              .filter(F.col("count") != 0))
    ranked = top_k_per_group(counts, ["facet"], k, [F.desc("count"), F.asc("value")])
    return ranked.select("facet", "value", "count", "rank")


def panel_counts(stories: DataFrame, selection: Selection) -> DataFrame:
    """(panel, value, count): all that is recounted when the selection changes.

    Panel 'total' counts the stories passing every filter. The facet panels and 'month' count
    each present value under every filter but their own; values without stories are left out.
    """
    values = {**{f: F.col(c) for f, c in FACETS.items()},
              "month": F.date_format("publish_date", "yyyy-MM")}
    rows = F.array(*[F.struct(F.lit(p).alias("panel"), v.alias("value"),
                              selection.predicate(skip=p).alias("passes"))
                     for p, v in values.items()])
    panels = (stories.select(F.explode(rows).alias("r")).select("r.*")
              .filter(F.col("passes") & present("value"))
              .groupBy("panel", "value").agg(F.count(F.lit(1)).alias("count")))
    total = filtered_count(stories, selection).select(
        F.lit("total").alias("panel"), F.lit("all").alias("value"),
        F.col("story_count").alias("count"))
    return total.unionByName(panels)


def entity_panels(stories: DataFrame, scores: DataFrame, story_entity: DataFrame,
                  selection: Selection) -> DataFrame:
    """(name, panel, value, count): what each name's choice would leave in the panels.

    A name of the index stands for its entities of any type. Counts are those of
    :func:`panel_counts` over the stories that mention it, in one pass for all names; every
    name has a 'total', even if it is 0.
    """
    top = F.broadcast(scores.select(F.col("id").alias("entity_id"), "name"))  # the index's size
    links = story_entity.select("entity_id", "story_id").join(top, "entity_id").select(
        "name", F.col("story_id").alias("id")).distinct()
    values = {"total": F.lit("all"), **{f: F.col(c) for f, c in FACETS.items()}}
    rows = F.array(*[F.struct(F.lit(p).alias("panel"), v.alias("value"),
                              selection.predicate(skip=p).alias("passes"))
                     for p, v in values.items()])
    shown = stories.select("id", F.explode(rows).alias("r")).select("id", "r.*").filter(
        F.col("passes") & present("value"))
    counts = links.join(shown, "id").groupBy("name", "panel", "value").agg(
        F.count(F.lit(1)).alias("count"))
    empty = scores.select("name", F.lit("total").alias("panel"), F.lit("all").alias("value"),
                          F.lit(0).cast("long").alias("count"))
    return counts.unionByName(empty).groupBy("name", "panel", "value").agg(
        F.max("count").alias("count"))


def section_counts(stories: DataFrame, selection: Selection,
                   sections: Sequence[str] = tuple(CONFIGURED_CATEGORIES)) -> DataFrame:
    """Stories per configured category under the other filters; zeros kept, flagged disabled."""
    spark = stories.sparkSession
    configured = spark.createDataFrame([(s, i) for i, s in enumerate(sections)],
                                       "item_section_type string, position int")
    counts = (stories.filter(selection.predicate(skip="category")
                             & F.col("item_section_type").isin(list(sections)))
              .groupBy("item_section_type").agg(F.count(F.lit(1)).alias("count")))
    # The configured list is a parameter of fixed, small size.
    out = F.broadcast(configured).join(counts, "item_section_type", "left")
    n = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return out.select("item_section_type", n.alias("count"), (n == 0).alias("disabled"),
                      "position")


def latest_stories(stories: DataFrame, selection: Selection | None = None,
                   k: int = 100) -> DataFrame:
    """The k newest stories; a missing date sorts as 1970-01-01, ties by id."""
    src = apply_filters(stories, selection) if selection else stories
    order_date = F.coalesce(F.col("publish_date"), F.lit(EPOCH).cast("timestamp_ntz"))
    keyed = src.select("id", "publish_date", order_date.alias("_order_date"))
    ranked = top_k(keyed, k, [F.desc("_order_date"), F.asc("id")])
    return ranked.select("rank", "id", "publish_date")


def story_cards(stories: DataFrame) -> DataFrame:
    """Display columns of the result feed."""
    date_text = long_date("publish_date")
    authors = F.col("authors")
    meta = (F.when(present(authors) & (date_text != ""), F.concat(authors, F.lit(" · "), date_text))
            .when(present(authors), authors)
            .otherwise(date_text))
    return stories.select(
        "id",
        F.coalesce(F.col("item_section"), F.lit("")).alias("headline"),
        F.coalesce(F.col("item_what_happened"), F.lit("")).alias("what_happened"),
        F.coalesce(F.col("item_why_it_matters"), F.lit("")).alias("why_it_matters"),
        present("source_url").alias("has_link"),
        F.when(present("source_url"), F.col("source_url")).otherwise(F.lit("#")).alias("link"),
        date_text.alias("date_text"),
        meta.alias("meta"),
    )


def monthly_counts(stories: DataFrame, start: str, end: str,
                   selection: Selection | None = None) -> DataFrame:
    """Stories per calendar month on a gapless axis over ``[start, end)``.

    ``start`` and ``end`` are 'yyyy-MM' strings; the axis is generated from
    them, never from the clock.
    """
    spark = stories.sparkSession
    lo = F.to_timestamp(F.lit(start + "-01"), "yyyy-MM-dd").cast("timestamp_ntz")
    hi = F.to_timestamp(F.lit(end + "-01"), "yyyy-MM-dd").cast("timestamp_ntz")
    axis = (spark.range(1)
            .select(F.explode(F.sequence(lo, F.add_months(hi, -1).cast("timestamp_ntz"),
                                         F.expr("INTERVAL 1 MONTH"))).alias("month"))
            .filter(F.col("month") < hi))
    src = apply_filters(stories, selection) if selection else stories
    counts = (src.filter((F.col("publish_date") >= lo) & (F.col("publish_date") < hi))
              .groupBy(month_start("publish_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("story_count")))
    # The axis is as long as the requested range, independent of the data.
    out = F.broadcast(axis).join(counts, "month", "left")
    return out.select(F.col("month").cast("timestamp_ntz").alias("month"),
                      F.coalesce(F.col("story_count"), F.lit(0)).cast("long").alias("story_count"))


def category_monthly_counts(view: DataFrame) -> DataFrame:
    """Stories per (category, calendar month); NULL category is a group, NULL dates are left out."""
    return (view.filter(F.col("publish_date").isNotNull())
            .groupBy("item_section_type", month_start("publish_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("story_count")))


def nest_groups(stories: DataFrame, keys: Sequence[str] = ("item_section_type", "source_name"),
                id_col: str = "id") -> DataFrame:
    """Story ids nested under ``keys``, outermost first.

    One aggregation per level, innermost first: the leaves hold the sorted
    ids of each full key combination, and every level above holds its
    children as a list of (key value, children) sorted by value with NULL
    first. The result has one row per value of the outermost key.
    """
    keys = list(keys)
    level = ordered_list(stories, keys, [F.col(id_col)], F.col(id_col),
                         [F.floor(F.col(id_col) / F.lit(LIST_BUCKET_IDS))]) \
        .withColumnRenamed("values", "story_ids")
    child = "story_ids"
    for depth in range(len(keys) - 1, 0, -1):
        inner, outer = keys[depth], keys[:depth]
        keyed = F.struct(F.col(inner).isNotNull().alias("k"), F.col(inner).alias("v"),
                         F.col(child).alias("c"))
        nested = level.groupBy(*outer).agg(F.sort_array(F.collect_list(keyed)).alias("_g"))
        children = F.transform("_g", lambda x: F.struct(x["v"].alias(inner), x["c"].alias(child)))
        level = nested.select(*outer, children.alias("groups"))
        child = "groups"
    return level


def filter_by_entity(stories: DataFrame, scores: DataFrame, story_entity: DataFrame,
                     name: str, entity_type: str | None = None) -> DataFrame:
    """Stories linked to any indexed entity called ``name`` (all its types, or one).

    The lookup goes through the bridge table with a semi join, so a hot
    entity never becomes one large list. An unknown name keeps every story.
    """
    chosen = scores.filter(F.col("name") == F.lit(name))
    if entity_type is not None:
        chosen = chosen.filter(F.col("type") == F.lit(entity_type))
    if chosen.isEmpty():
        return stories
    # At most the index size (top-k entities) rows.
    ids = F.broadcast(chosen.select(F.col("id").alias("entity_id")))
    linked = story_entity.join(ids, "entity_id", "left_semi").select(F.col("story_id").alias("id"))
    return stories.join(linked, "id", "left_semi")


# ---------------------------------------------------------------- search

def _strip_lower(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def _bigrams(c: Column) -> Column:
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.length(c) - 1, F.lit(1))),
                                        lambda i: F.substring(c, i, 2)))


def window_distance(q: Column, n: Column) -> Column:
    """Smallest edit distance between ``q`` and any length(q) window of ``n``.

    A name shorter than the query is a single window.
    """
    lq = F.length(q)
    windows = F.sequence(F.lit(1), F.greatest(F.length(n) - lq + 1, F.lit(1)))
    return F.array_min(F.transform(windows, lambda i: F.levenshtein(q, F.substring(n, i, lq))))


def search_entities(index: DataFrame, queries: DataFrame, threshold: float = 0.3,
                    k: int = 15) -> DataFrame:
    """Typo-tolerant lookup of each query among indexed names, best k per query.

    Candidates come from an equi-join on shared character bigrams, which is
    exact for this threshold: each edit breaks at most two of the
    ``|q| - 1`` bigrams of ``q``, so a window within ``floor(threshold * |q|)``
    edits still shares one of them whenever ``threshold < 1/3``. Only
    candidate pairs get the edit-distance score.
    """
    if threshold >= 1 / 3:
        raise ValueError("bigram candidates are exact only for threshold < 1/3")
    q = (queries.select("query_id", _strip_lower(F.col("query")).alias("q"))
         .filter(F.col("q").isNotNull() & (F.length("q") >= 2)))
    names = index.select("name", "type", F.lower("name").alias("n")).filter(F.col("n").isNotNull())
    q_grams = q.select("query_id", "q", F.explode(_bigrams(F.col("q"))).alias("gram"))
    n_grams = names.select("name", "type", "n", F.explode(_bigrams(F.col("n"))).alias("gram"))
    pairs = (q_grams.join(n_grams, "gram").select("query_id", "q", "name", "type", "n")
             .dropDuplicates(["query_id", "name", "type"]))
    scored = pairs.select("query_id", "name", "type",
                          (window_distance(F.col("q"), F.col("n")).cast("double")
                           / F.length("q").cast("double")).alias("score"))
    kept = scored.filter(F.col("score") <= F.lit(threshold))
    ranked = top_k_per_group(kept, ["query_id"], k,
                             [F.asc("score"), F.asc("name"), F.asc("type")])
    return ranked.select("query_id", "rank", "name", "type", "score")
