"""Structured extraction from captured newsletter pages, as jobs over element rows.

A page is flattened once (:func:`ledgerlens.operators.articles.page_elements`);
every rule after that is a filter, a per-page aggregate, a window over the
children of one element, or a join on (page, parent). Selectors become
column predicates; a descendant selector tests the ancestor columns each
row carries, so no range join is needed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import present, strip_ws
from ledgerlens.operators.articles import content_root
from ledgerlens.session import checkpointed

# A category header: one of the marker emoji (each code point counts, including the
# variation selector and the skin-tone modifier), any text, then "In ... News".
MARKER_CLASS = "[🔥🛡️⚖️👊🏼📊🔎💡🚨]"
SECTION_PATTERN = "[🔥🛡️⚖️👊🏼📊🔎💡🚨].*In .+ News"

SERIES = "Morning Ledger"
EXCLUDED_TITLE_WORDS = ["recording", "recap"]
ITEM_CLASS = "header-anchor-post"
MIN_HEADLINE_CHARS = 20
MIN_PASSAGE_CHARS = 10
PLATFORM_DOMAIN = "newsplatform.example"
PROFILE_HREF = "/@"
URL_PATTERN = r"(?U)https?://[^\s<>\"]+"  # \s with no-break spaces

ITEM_COLUMNS = ["item_section_type", "item_section", "item_what_happened",
                "item_why_it_matters", "source_name", "source_url"]


def _cls(c: str = "attrs") -> Column:
    return F.coalesce(F.col(c)["class"], F.lit(""))


def has_class(name: str) -> Column:
    """The element's class list contains ``name``."""
    return F.array_contains(F.split(F.trim(_cls()), r"\s+"), name)


def under(tag: str) -> Column:
    return F.array_contains("anc_tags", tag)


def under_class(name: str) -> Column:
    return F.exists("anc_classes", lambda c: F.array_contains(F.split(F.trim(c), r"\s+"), name))


def nearest_ancestor(tag: str) -> Column:
    """Position of the innermost ancestor with this tag (NULL if none)."""
    n = F.size("anc_tags")
    idx = F.array_position(F.reverse("anc_tags"), tag).cast("int")
    return F.when(idx > 0, F.element_at("anc_pos", n - idx + 1))


def elements_only(elements: DataFrame) -> DataFrame:
    return elements.filter(~F.col("tag").startswith("#"))


def first_by_rank(elements: DataFrame, selectors: Sequence[Column], value: Column,
                  name: str, accept: Column | None = None) -> DataFrame:
    """Per page, the value of the first element (document order) matching each selector,
    then the best-ranked selector whose value is non-empty (and accepted)."""
    # An element can match several selectors; expand to one row per match.
    matches = F.array_compact(F.array(*[F.when(sel, F.lit(i)) for i, sel in enumerate(selectors)]))
    rows = (elements_only(elements)
            .select("page_id", "pos", value.alias("v"), F.explode(matches).alias("r")))
    firsts = rows.groupBy("page_id", "r").agg(F.min_by("v", "pos").alias("v"))
    ok = present("v") if accept is None else present("v") & accept
    return (firsts.filter(ok).groupBy("page_id").agg(F.min_by("v", "r").alias(name)))


def post_title(elements: DataFrame) -> DataFrame:
    """Per page: the first non-empty text among five ranked title selectors."""
    h1 = F.col("tag") == "h1"
    selectors = [h1 & has_class("post-title"), h1 & _cls().contains("title"), h1,
                 has_class("post-title"), h1 & under("article")]
    return first_by_rank(elements, selectors, F.col("stext"), "post_title")


def post_author(elements: DataFrame, profile_href: str = PROFILE_HREF) -> DataFrame:
    """Per page: author meta tag, else first profile link, else byline selectors whose
    text does not start with 'Nov' or '2025'."""
    tag = F.col("tag")
    meta = (elements.filter((tag == "meta") & (F.col("attrs")["name"] == "author")
                            & present(F.col("attrs")["content"]))
            .groupBy("page_id").agg(F.min_by(F.col("attrs")["content"], "pos").alias("a")))
    link = (elements.filter((tag == "a") & F.coalesce(F.col("attrs")["href"], F.lit(""))
                            .contains(profile_href))
            .groupBy("page_id").agg(F.min_by("stext", "pos").alias("b")))
    selectors = [has_class("author-name"), _cls().contains("author"), has_class("byline"),
                 has_class("post-meta"), (tag == "a") & under_class("profile-hover-card-target")]
    accept = ~F.col("v").startswith("Nov") & ~F.col("v").startswith("2025")
    byline = first_by_rank(elements, selectors, F.col("stext"), "c", accept)
    pages = elements.select("page_id").distinct()
    joined = pages.join(meta, "page_id", "left").join(link, "page_id", "left") \
                  .join(byline, "page_id", "left")
    return joined.select("page_id", F.coalesce(F.col("a"), F.nullif(F.col("b"), F.lit("")),
                                               F.col("c"), F.lit("")).alias("post_author"))


MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
DATE_MDY = rf"(?U)({MONTHS})\s+\d{{1,2}},\s+\d{{4}}"
DATE_DMY = rf"(?U)\d{{1,2}}\s+({MONTHS})\s+\d{{4}}"


def post_date(elements: DataFrame) -> DataFrame:
    """Per page: the first printed date in the page text, else a dated element's text.

    Tries 'Mon d, yyyy', then 'd Mon yyyy' anywhere in the page text; else
    the stripped text of the first element with class post-date, of the
    first whose class contains 'date', of the first time element, taking
    the first of these holding four consecutive digits. NULL otherwise.
    """
    doc = elements.filter(F.col("tag") == "#document").select("page_id", "text")
    found = doc.select(
        "page_id",
        F.nullif(F.regexp_extract("text", DATE_MDY, 0), F.lit("")).alias("mdy"),
        F.nullif(F.regexp_extract("text", DATE_DMY, 0), F.lit("")).alias("dmy"))
    selectors = [has_class("post-date"), _cls().contains("date"), F.col("tag") == "time"]
    dated = first_by_rank(elements, selectors, F.col("stext"), "e",
                          accept=F.col("v").rlike(r"(?U)\d{4}"))
    return (found.join(dated, "page_id", "left")
            .select("page_id", F.coalesce("mdy", "dmy", "e").alias("post_date")))


def root_elements(elements: DataFrame) -> DataFrame:
    """Rows inside each page's content root (the root itself excluded)."""
    roots = content_root(elements).select("page_id", "root_pos")
    return (elements.join(roots, "page_id")
            .filter(F.array_contains("anc_pos", F.col("root_pos"))).drop("root_pos"))


def inline_categories(content: DataFrame) -> DataFrame:
    """Item headings that carry their category: (page_id, heading_pos, pos, category).

    Such an ``h3`` holds a ``strong`` with the category and the headline beside it.
    """
    strong = (content.filter((F.col("tag") == "strong") & F.col("stext").rlike(SECTION_PATTERN))
              .select("page_id", nearest_ancestor("h3").alias("heading_pos"), "pos",
                      F.col("stext").alias("category")))
    heading = content.filter(F.col("tag") == "h3").select(
        "page_id", F.col("pos").alias("heading_pos"), F.col("stext").alias("_all"))
    return (strong.join(heading, ["page_id", "heading_pos"])
            .filter(F.col("_all") != F.col("category")).drop("_all"))


def section_headers(content: DataFrame) -> DataFrame:
    """Category headers per page: ``strong`` elements first; only when a page has none,
    ``h2``, ``h3`` and ``h4`` (in that tag order). The first of each distinct text is kept.

    A category inside an item heading is that item's own, not a header.

    Returns page_id, pos, tag, label, anchor_pos (the block that opens the section:
    the strong's parent, or the heading) and anchor_parent.
    """
    tag = F.col("tag")
    strong = (tag == "strong") & F.col("stext").rlike(SECTION_PATTERN)
    heading = tag.isin("h2", "h3", "h4") & F.col("text").rlike(SECTION_PATTERN)
    tier = F.when(strong, 0).when(heading, 1)
    cands = (content.select("page_id", "pos", "tag", "stext", "parent_pos", "anc_pos",
                            tier.alias("tier")).filter(F.col("tier").isNotNull()))
    inline = inline_categories(content)
    own = checkpointed(inline.select(
        "page_id", F.explode(F.array("pos", "heading_pos")).alias("pos")).distinct())
    cands = cands.join(own, ["page_id", "pos"], "left_anti")
    best = Window.partitionBy("page_id")
    order = F.when(F.col("tier") == 0, F.lit("")).otherwise(F.col("tag"))
    kept = (cands.withColumn("_min_tier", F.min("tier").over(best))
            .filter(F.col("tier") == F.col("_min_tier"))
            .withColumn("_n", F.row_number().over(
                Window.partitionBy("page_id", "stext").orderBy(order, "pos")))
            .filter(F.col("_n") == 1))
    is_strong = F.col("tag") == "strong"
    anchor = F.when(is_strong, F.element_at("anc_pos", -1)).otherwise(F.col("pos"))
    anchor_parent = F.when(is_strong, F.element_at("anc_pos", -2)).otherwise(F.col("parent_pos"))
    return kept.select("page_id", "pos", "tag", F.col("stext").alias("label"),
                       anchor.alias("anchor_pos"), anchor_parent.alias("anchor_parent"))


def assign_sections(content: DataFrame, headers: DataFrame) -> DataFrame:
    """Sibling blocks of each header's anchor, labelled with the header before them.

    Any block whose text looks like a header ends a section; only kept
    headers open one, so items after a repeated header are dropped, as are
    blocks before the first header.
    """
    parents = headers.select("page_id", F.col("anchor_parent").alias("parent_pos")).distinct()
    opens = headers.select("page_id", F.col("anchor_pos").alias("pos"), "label")
    blocks = content.join(parents, ["page_id", "parent_pos"], "left_semi")
    marked = blocks.join(opens, ["page_id", "pos"], "left")
    boundary = F.col("stext").rlike(SECTION_PATTERN)
    mark = F.when(boundary, F.struct(F.col("label").alias("label")))
    w = (Window.partitionBy("page_id", "parent_pos").orderBy("pos")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (marked.withColumn("_section", F.last(mark, ignorenulls=True).over(w))
            .withColumn("boundary", boundary)
            .withColumn("section", F.col("_section.label"))
            .drop("_section", "label"))


def _first_descendant_text(content: DataFrame, tag: str, ancestor: str, name: str,
                           extra: Column | None = None) -> DataFrame:
    rows = content.filter(F.col("tag") == tag)
    if extra is not None:
        rows = rows.filter(extra)
    return (rows.select("page_id", nearest_ancestor(ancestor).alias("pos"), "stext",
                        F.col("pos").alias("_p"), F.col("attrs"))
            .filter(F.col("pos").isNotNull())
            .groupBy("page_id", "pos")
            .agg(F.min_by(F.struct("stext", "attrs"), "_p").alias(name)))


def segment_items(content: DataFrame, sectioned: DataFrame) -> DataFrame:
    """Item headlines and the blocks each owns, per section.

    An eligible heading (``h3`` with the anchor class or no class) starts an
    item when its headline (first ``strong`` text, else all text) is longer
    than 20 characters; it stops the previous item when its full text is
    longer than 20 characters and has no marker. The two tests differ, so
    items can overlap. Returns one row per (item, owned block).
    """
    strongs = _first_descendant_text(content, "strong", "h3", "_strong")
    cls = F.trim(_cls())
    eligible = (F.col("tag") == "h3") & ((cls == "") | has_class(ITEM_CLASS))
    blocks = sectioned.filter(F.col("section").isNotNull() & ~F.col("boundary"))
    strong_text = F.col("_strong.stext")
    headline = F.when(strong_text.isNotNull(), strong_text).otherwise(F.col("stext"))
    starts = (eligible & ~F.coalesce(strong_text.rlike(SECTION_PATTERN), F.lit(False))
              & (F.length(headline) > MIN_HEADLINE_CHARS))
    stops = (eligible & (F.length("stext") > MIN_HEADLINE_CHARS)
             & ~F.col("stext").rlike(MARKER_CLASS))
    later = Window.partitionBy("page_id", "parent_pos").orderBy("pos") \
        .rowsBetween(1, Window.unboundedFollowing)
    flagged = (sectioned.join(strongs, ["page_id", "pos"], "left")
               .withColumn("_stop", F.when((stops | F.col("boundary")), F.col("pos")))
               .withColumn("_next_stop", F.min("_stop").over(later)))
    items = (flagged.filter(F.col("section").isNotNull() & ~F.col("boundary") & starts)
             .select("page_id", "parent_pos", F.col("pos").alias("item_pos"),
                     F.col("section").alias("item_section_type"),
                     headline.alias("item_section"), F.col("_next_stop").alias("stop_pos")))
    owned = blocks.select("page_id", "parent_pos", F.col("pos").alias("block_pos"), "tag",
                          "stext", "attrs")
    cond = ((items["page_id"] == owned["page_id"]) & (items["parent_pos"] == owned["parent_pos"])
            & (owned["block_pos"] > items["item_pos"])
            & (owned["block_pos"] < F.coalesce(items["stop_pos"], F.lit(2 ** 31 - 1))))
    return (items.join(owned, cond, "left")
            .select(items["page_id"], "item_pos", "item_section_type", "item_section",
                    "block_pos", "tag", "stext", "attrs"))


def _passage(label: str) -> Column:
    return F.regexp_replace(F.col("stext"), rf"(?iU)^.*?{label}:?\s*", "")


def item_fields(content: DataFrame, item_blocks: DataFrame) -> DataFrame:
    """The 'What Happened' and 'Why It Matters' passages of each item, and which blocks
    they claimed.

    Labels are case-sensitive. In a ``p`` with a ``span`` the value is the
    first span's text; otherwise the text after the label, which must be
    longer than 10 characters. A label claims a block only while its field
    is unfilled; each block takes one branch, in the order what, why, source.
    """
    spans = _first_descendant_text(content, "span", "p", "_span").withColumnRenamed("pos", "block_pos")
    b = item_blocks.join(spans, ["page_id", "block_pos"], "left")
    is_p = F.col("tag") == "p"
    span_text = F.col("_span.stext")

    def value(label: str) -> Column:
        via_span = F.when(span_text != "", span_text)
        after = F.when(F.length(_passage(label)) > MIN_PASSAGE_CHARS, _passage(label))
        return F.when(is_p & span_text.isNotNull(), via_span).otherwise(after)

    has_what = F.coalesce(F.col("stext").contains("What Happened"), F.lit(False))
    has_why = F.coalesce(F.col("stext").contains("Why It Matters"), F.lit(False))
    item = Window.partitionBy("page_id", "item_pos")
    b = (b.withColumn("_what", F.when(has_what, value("What Happened")))
         .withColumn("_what_pos", F.min(F.when(F.col("_what").isNotNull(), F.col("block_pos")))
                     .over(item))
         .withColumn("_by_what", has_what & (F.col("_what_pos").isNull()
                                             | (F.col("block_pos") <= F.col("_what_pos")))))
    why_ok = has_why & ~F.col("_by_what")
    b = (b.withColumn("_why", F.when(why_ok, value("Why It Matters")))
         .withColumn("_why_pos", F.min(F.when(F.col("_why").isNotNull(), F.col("block_pos")))
                     .over(item))
         .withColumn("_by_why", why_ok & (F.col("_why_pos").isNull()
                                          | (F.col("block_pos") <= F.col("_why_pos")))))
    return b.withColumn("claimed", F.col("_by_what") | F.col("_by_why"))


def item_source(content: DataFrame, fields: DataFrame,
                platform_domain: str = PLATFORM_DOMAIN) -> DataFrame:
    """Each item's cited publication and URL, folded over its source blocks in order.

    ``pre`` (with ``code``) and bare ``code`` blocks overwrite: a link sets
    name and URL; without a link the text after 'Source:' gives the first
    URL and the remaining text the name (bare ``code`` needs the word
    'Source'). A ``p`` mentioning 'Source' sets both from its first link
    only while the URL is still empty, and only for an external link.
    """
    links = _first_descendant_text(content, "a", "pre", "_pre_a",
                                   extra=F.col("attrs")["href"].isNotNull() & under("code"))
    code_links = _first_descendant_text(content, "a", "code", "_code_a",
                                        extra=F.col("attrs")["href"].isNotNull())
    p_links = _first_descendant_text(content, "a", "p", "_p_a",
                                     extra=F.col("attrs")["href"].isNotNull())
    codes = (content.filter(F.col("tag") == "code")
             .select("page_id", nearest_ancestor("pre").alias("block_pos"),
                     F.col("pos").alias("_cp"), "stext")
             .filter(F.col("block_pos").isNotNull())
             .groupBy("page_id", "block_pos").agg(F.min_by("stext", "_cp").alias("_code_text")))
    b = (fields.filter(~F.col("claimed"))
         .join(links.withColumnRenamed("pos", "block_pos"), ["page_id", "block_pos"], "left")
         .join(code_links.withColumnRenamed("pos", "block_pos"), ["page_id", "block_pos"], "left")
         .join(p_links.withColumnRenamed("pos", "block_pos"), ["page_id", "block_pos"], "left")
         .join(codes, ["page_id", "block_pos"], "left"))
    tag = F.col("tag")
    source_text = F.regexp_replace(F.when(tag == "pre", F.col("_code_text"))
                                   .otherwise(F.col("stext")), r"(?iU)^.*?Source:?\s*", "")
    text_url = F.nullif(F.regexp_extract(source_text, URL_PATTERN, 0), F.lit(""))
    text_name = strip_ws(F.regexp_replace(source_text, URL_PATTERN, ""))
    pre_link = F.when(tag == "pre", F.col("_pre_a")).when(tag == "code", F.col("_code_a"))
    kind = (F.when((tag == "pre") & F.col("_code_text").isNotNull(), F.lit("over"))
            .when((tag == "p") & F.col("stext").contains("Source"), F.lit("p"))
            .when((tag == "code") & (F.col("_code_a").isNotNull()
                                      | F.col("stext").contains("Source")), F.lit("over")))
    cand = F.struct(
        F.col("block_pos").alias("pos"), kind.alias("kind"),
        pre_link["attrs"]["href"].alias("link_url"), pre_link["stext"].alias("link_name"),
        text_url.alias("text_url"), text_name.alias("text_name"),
        F.col("_p_a")["attrs"]["href"].alias("p_url"), F.col("_p_a")["stext"].alias("p_name"))
    per_item = (b.filter(kind.isNotNull())
                .groupBy("page_id", "item_pos")
                .agg(F.array_sort(F.collect_list(cand)).alias("_c")))

    def step(acc: Column, x: Column) -> Column:
        over_link = F.struct(x["link_url"].alias("url"), x["link_name"].alias("name"))
        over_text = F.struct(F.coalesce(x["text_url"], acc["url"]).alias("url"),
                             F.when(x["text_name"] != "", x["text_name"])
                             .otherwise(acc["name"]).alias("name"))
        p_ok = ((acc["url"] == "") & F.coalesce(x["p_url"], F.lit("")).rlike(".")
                & ~F.coalesce(x["p_url"], F.lit("")).startswith("#")
                & ~F.coalesce(x["p_url"], F.lit("")).contains(platform_domain))
        p_new = F.struct(x["p_url"].alias("url"), x["p_name"].alias("name"))
        return (F.when((x["kind"] == "over") & x["link_url"].isNotNull(), over_link)
                .when(x["kind"] == "over", over_text)
                .when(p_ok, p_new)
                .otherwise(acc))

    start = F.struct(F.lit("").alias("url"), F.lit("").alias("name"))
    folded = per_item.select("page_id", "item_pos", F.aggregate("_c", start, step).alias("s"))
    return folded.select("page_id", "item_pos", F.col("s.name").alias("source_name"),
                         F.col("s.url").alias("source_url"))


def complete_items(content: DataFrame, item_blocks: DataFrame,
                   platform_domain: str = PLATFORM_DOMAIN) -> DataFrame:
    """One row per item with its six fields, from the blocks that each item owns.

    Items without any passage are dropped.
    """
    fields = item_fields(content, item_blocks)
    passages = (fields.groupBy("page_id", "item_pos", "item_section_type", "item_section")
                .agg(F.min_by("_what", F.when(F.col("_what").isNotNull(), F.col("block_pos")))
                     .alias("item_what_happened"),
                     F.min_by("_why", F.when(F.col("_why").isNotNull(), F.col("block_pos")))
                     .alias("item_why_it_matters")))
    sources = item_source(content, fields, platform_domain)
    items = passages.join(sources, ["page_id", "item_pos"], "left")
    return (items.select("page_id", "item_pos", "item_section_type", "item_section",
                         F.coalesce("item_what_happened", F.lit("")).alias("item_what_happened"),
                         F.coalesce("item_why_it_matters", F.lit("")).alias("item_why_it_matters"),
                         F.coalesce("source_name", F.lit("")).alias("source_name"),
                         F.coalesce("source_url", F.lit("")).alias("source_url"))
            .filter((F.col("item_what_happened") != "") | (F.col("item_why_it_matters") != "")))


def sectioned_items(elements: DataFrame, platform_domain: str = PLATFORM_DOMAIN,
                    headers: DataFrame | None = None) -> DataFrame:
    """Items of pages with category headers; ``headers`` are theirs, if already found."""
    content = root_elements(elements)
    sectioned = assign_sections(content, headers or section_headers(content))
    return complete_items(content, checkpointed(segment_items(content, sectioned)),
                          platform_domain)


def unsectioned_items(elements: DataFrame, platform_domain: str = PLATFORM_DOMAIN,
                      headers: DataFrame | None = None) -> DataFrame:
    """Items of pages where no category header is found.

    Headlines are ``h3`` elements carrying the anchor class. A ``strong`` in one holds the
    item's category and the rest is the headline (20 characters of either the rest or the
    full text are enough); without it, the category is the last header-like text before the
    item. An item owns the following siblings up to the next eligible ``h3`` or header-like
    block. ``headers`` are the category headers of all pages, if already found.
    """
    content = root_elements(elements)
    headed = (headers or section_headers(content)).select("page_id").distinct()
    content = content.join(headed, "page_id", "left_anti")
    inline = inline_categories(content).groupBy(
        "page_id", F.col("heading_pos").alias("pos")).agg(F.lit(True).alias("inline"))
    content = checkpointed(content.join(inline, ["page_id", "pos"], "left"))
    header_like = F.col("stext").rlike("^" + SECTION_PATTERN) & F.col("inline").isNull()
    strongs = _first_descendant_text(content, "strong", "h3", "_strong")
    rest = (content.filter((F.col("tag") == "#text") & F.array_contains("anc_tags", "h3")
                           & ~F.array_contains("anc_tags", "strong"))
            .select("page_id", nearest_ancestor("h3").alias("pos"), F.col("pos").alias("_t"),
                    "stext")
            .groupBy("page_id", "pos")
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_t", "stext"))),
                                          lambda x: x["stext"]), " ").alias("_rest")))
    heads = (content.filter((F.col("tag") == "h3") & _cls().contains(ITEM_CLASS) & ~header_like)
             .join(strongs, ["page_id", "pos"], "left").join(rest, ["page_id", "pos"], "left"))
    category = F.col("_strong.stext")
    headline = F.when(category.isNotNull(), strip_ws(F.coalesce("_rest", F.lit("")))) \
        .otherwise(F.col("stext"))
    items = (heads.filter((F.length(headline) >= MIN_HEADLINE_CHARS)
                          | (F.length("stext") >= MIN_HEADLINE_CHARS))
             .select("page_id", "pos", category.alias("_category"),
                     headline.alias("item_section")))
    cls = F.trim(_cls())
    eligible = (F.col("tag") == "h3") & ((cls == "") | has_class(ITEM_CLASS))
    later = Window.partitionBy("page_id", "parent_pos").orderBy("pos") \
        .rowsBetween(1, Window.unboundedFollowing)
    before = Window.partitionBy("page_id").orderBy("pos") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (content.filter(~F.col("tag").startswith("#"))
              .withColumn("_stop", F.min(F.when(eligible | header_like, F.col("pos"))).over(later))
              .withColumn("_running", F.last(F.when(header_like, F.col("stext")), True)
                          .over(before)))
    starts = items.join(placed.select("page_id", "pos", "parent_pos", "_stop", "_running"),
                        ["page_id", "pos"]).select(
        "page_id", "parent_pos", F.col("pos").alias("item_pos"), "_stop", "item_section",
        F.coalesce("_category", "_running", F.lit("")).alias("item_section_type"))
    blocks = placed.select("page_id", "parent_pos", F.col("pos").alias("block_pos"), "tag",
                           "stext", "attrs")
    owned = starts.join(blocks, ["page_id", "parent_pos"]).filter(
        (F.col("block_pos") > F.col("item_pos"))
        & (F.col("_stop").isNull() | (F.col("block_pos") < F.col("_stop"))))
    return complete_items(content.drop("inline"), checkpointed(owned.select(
        "page_id", "item_pos", "item_section_type", "item_section", "block_pos", "tag", "stext",
        "attrs")), platform_domain)


def extract_items(elements: DataFrame, platform_domain: str = PLATFORM_DOMAIN) -> DataFrame:
    """Staged item rows of post pages: post title, author and date repeated on each item.

    ``elements`` is checkpointed here (written once to the checkpoint
    folder): the title, byline, date and item rules all read it, and
    flattening runs Python over every page, which should not run again
    for each rule or after a lost executor.
    """
    elements = checkpointed(elements)
    headers = checkpointed(section_headers(root_elements(elements)))
    items = sectioned_items(elements, platform_domain, headers).unionByName(
        unsectioned_items(elements, platform_domain, headers))
    posts = (post_title(elements).join(post_author(elements), "page_id", "full")
             .join(post_date(elements), "page_id", "full"))
    return (items.join(posts, "page_id", "left")
            .select("page_id", "item_pos",
                    F.coalesce("post_title", F.lit("")).alias("post_name"),
                    F.coalesce("post_author", F.lit("")).alias("post_author"),
                    F.coalesce("post_date", F.lit("")).alias("post_date"), *ITEM_COLUMNS))


# ---------------------------------------------------------------- archive pages

def filter_post_titles(links: DataFrame, series: str = SERIES,
                       excluded: Sequence[str] = tuple(EXCLUDED_TITLE_WORDS)) -> DataFrame:
    """Links whose titles name a daily post of ``series``; recordings and recaps dropped."""
    title = F.col("title")
    lowered = F.lower(title)
    ok = F.lit(True)
    for word in excluded:
        ok = ok & ~lowered.contains(word.lower())
    daily = title.rlike(r"(?iU)^" + re.escape(series).replace("\\ ", " ") + r":\s*Day\s+\d")
    exact = F.regexp_replace(title, r"(?U)^\s+|\s+$", "") == F.lit(series)
    return links.filter(title.isNotNull() & ok & (exact | daily))


def _without_dots(path: Column) -> Column:
    """An absolute path with its ``.`` and ``..`` segments resolved (RFC 3986, 5.2.4)."""
    steps = F.split(F.substring(path, F.lit(2), F.length(path)), "/")

    def step(done: Column, segment: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(segment == "..", up).when(segment == ".", done).otherwise(
            F.array_append(done, segment))

    kept = F.aggregate(steps, F.array().cast("array<string>"), step)
    ends_open = F.element_at(steps, -1).isin(".", "..") & (F.size(kept) > 0)
    return F.concat(F.lit("/"), F.array_join(kept, "/"), F.when(ends_open, "/").otherwise(""))


def absolute_url(base: Column, href: Column) -> Column:
    """``href`` resolved against the URL ``base``, as browsers do (RFC 3986, 5.2.2)."""
    origin = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    folder = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/(?:[^?#]*/)?)", 1)
    path = F.regexp_extract(href, r"^([^?#]*)", 1)
    rest = F.substring(href, F.length(path) + 1, F.length(href))
    merged = F.when(path.startswith("/"), path).otherwise(
        F.concat(F.when(folder == "", "/").otherwise(folder), path))
    return (F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), href)
            .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
            .when(href.startswith("?"), F.concat(F.regexp_extract(base, r"^([^?#]*)", 1), href))
            .when(path == "", F.concat(F.regexp_extract(base, r"^([^#]*)", 1), href))
            .otherwise(F.concat(origin, _without_dots(merged), rest)))


def discover_post_links(elements: DataFrame, pages: DataFrame, series: str = SERIES) -> DataFrame:
    """Post links of archive pages through six ranked selectors.

    The first valid link per (page, href) wins, by selector rank then
    document order; a page yielding nothing falls back to any link whose
    href contains '/p/' or '/archive/'. ``pages`` gives each page's URL,
    used to make hrefs absolute.
    """
    a = elements.filter((F.col("tag") == "a"))
    href = F.coalesce(F.col("attrs")["href"], F.lit(""))
    selectors = [href.contains("/p/"), under("article"), under_class("post-preview"),
                 under_class("entry"),
                 F.exists("anc_classes", lambda c: c.contains("post")),
                 F.exists("anc_classes", lambda c: c.contains("entry"))]
    ranks = F.array_compact(F.array(*[F.when(s, F.lit(i)) for i, s in enumerate(selectors)]))
    cands = (a.select("page_id", "pos", href.alias("relative_url"), F.col("stext").alias("title"),
                      F.array_min(ranks).alias("rank"))
             .filter((F.col("relative_url") != "") & (F.col("title") != "")))
    valid = filter_post_titles(cands, series)
    primary = valid.filter(F.col("rank").isNotNull())
    fallback = (valid.filter(F.col("relative_url").contains("/p/")
                             | F.col("relative_url").contains("/archive/"))
                .join(primary.select("page_id").distinct(), "page_id", "left_anti")
                .withColumn("rank", F.lit(99)))
    both = primary.unionByName(fallback)
    first = Window.partitionBy("page_id", "relative_url").orderBy("rank", "pos")
    chosen = both.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") == 1)
    with_base = chosen.join(pages.select(F.col("page_id"), F.col("url").alias("_base")), "page_id")
    return with_base.select("page_id", "pos", "title",
                            absolute_url(F.col("_base"), F.col("relative_url")).alias("url"),
                            "relative_url")


def posts_to_fetch(elements: DataFrame, attempts: DataFrame, story: DataFrame,
                   series: str = SERIES) -> DataFrame:
    """(url, archive_pages, state, error, stories): every post that archive pages link to.

    ``elements`` are the archive pages' rows, their page ids the capture ids in ``attempts``,
    which has one row per URL. ``state`` is 'captured', 'failed' or 'untried'; ``stories``
    counts those loaded under a title of the post, in any case.
    """
    href = F.coalesce(F.col("attrs")["href"], F.lit(""))
    post_like = (href.contains("/p/") | F.array_contains("anc_tags", "article")
                 | F.exists("anc_classes", lambda c: c.contains("post") | c.contains("entry")))
    links = filter_post_titles(
        elements.filter((F.col("tag") == "a") & (href != ""))
        .select("page_id", href.alias("href"), F.col("stext").alias("title"),
                post_like.alias("post_like")), series)
    sure = links.filter("post_like")
    others = links.filter(~F.col("post_like") & F.col("href").contains("/archive/")).join(
        sure.select("page_id").distinct(), "page_id", "left_anti")
    bases = attempts.select(F.col("capture_id").alias("page_id"), F.col("url").alias("base"))
    found = sure.unionByName(others).join(bases, "page_id").select(
        "page_id", absolute_url(F.col("base"), F.col("href")).alias("url"),
        F.lower("title").alias("title"))
    loaded = story.groupBy(F.lower("post_name").alias("title")).agg(F.count(F.lit(1)).alias("n"))
    stories = (found.select("url", "title").distinct().join(loaded, "title")
               .groupBy("url").agg(F.sum("n").alias("stories")))
    tried = attempts.select("url", F.when(F.col("html").isNotNull(), "captured")
                            .otherwise("failed").alias("state"), "error")
    return (found.groupBy("url").agg(F.count_distinct("page_id").alias("archive_pages"))
            .join(tried, "url", "left").join(stories, "url", "left")
            .select("url", "archive_pages", F.coalesce("state", F.lit("untried")).alias("state"),
                    "error", F.coalesce("stories", F.lit(0)).alias("stories")))
