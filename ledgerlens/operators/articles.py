"""Cited-article pages: metadata, main text, extractive summaries and enrichment results.

Pages are flattened once into element rows (:func:`page_elements`); every
rule after that is a filter, a per-page aggregate or a window over those
rows. Only rows a rule needs (meta tags, headings, paragraph text) are
shuffled, never the pages themselves.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import present, strip_ws
from ledgerlens.functions.html import ELEMENT_DDL, flatten_batches
from ledgerlens.operators.enrich import captured_ok, resolve_attempts
from ledgerlens.session import checkpointed

# Paragraphs whose share of characters inside links reaches this are boilerplate.
MAX_LINK_DENSITY = 0.5
SUMMARY_SENTENCES = 5

_ISO = (r"^(\d{4})-(\d{2})-(\d{2})"
        r"(?:T(\d{2}):(\d{2})(?::(\d{2}(?:\.\d{1,6})?)\d*)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$")


def page_elements(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per element or text node of each page (see :mod:`ledgerlens.functions.html`)."""
    src = (pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(html_col).alias("html"))
           .filter(F.col("html").isNotNull()))
    return src.mapInArrow(flatten_batches, ELEMENT_DDL)


def parse_iso_timestamp(c: Column) -> Column:
    """ISO date-time or ISO date (midnight) as TIMESTAMP_NTZ; anything else NULL.

    Seconds may be missing. Z or an offset is dropped: the wall-clock time stays as printed,
    whatever the session time zone.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(c, _ISO, i)

    has_time = part(4) != ""
    zero = F.lit(0)
    secs = F.when(part(6) != "", part(6).cast("decimal(8,6)")).otherwise(zero.cast("decimal(8,6)"))
    ts = F.try_make_timestamp_ntz(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
                                  F.when(has_time, part(4).cast("int")).otherwise(zero),
                                  F.when(has_time, part(5).cast("int")).otherwise(zero), secs)
    return F.when(c.rlike(_ISO), ts)


def _meta_is(key: str, value: str) -> Column:
    return F.lower(F.coalesce(F.col("attrs")[key], F.lit(""))) == F.lit(value)


def article_metadata(elements: DataFrame) -> DataFrame:
    """Per page: title (og:title, else first h1, else title), authors, image, publish_date.

    Values are stripped; authors are the distinct author meta contents in
    document order joined with ', '.
    """
    content = strip_ws(F.col("attrs")["content"])
    wanted = elements.filter(F.col("tag").isin("meta", "h1", "title"))
    rows = wanted.select(
        "page_id", "pos",
        F.when((F.col("tag") == "meta") & (_meta_is("property", "og:title")
                                           | _meta_is("name", "og:title")), content).alias("og"),
        F.when(F.col("tag") == "h1", strip_ws(F.col("text"))).alias("h1"),
        F.when(F.col("tag") == "title", strip_ws(F.col("text"))).alias("ttl"),
        F.when((F.col("tag") == "meta") & _meta_is("name", "author"), content).alias("author"),
        F.when((F.col("tag") == "meta") & (_meta_is("property", "og:image")
                                           | _meta_is("name", "og:image")), content).alias("img"),
        F.when((F.col("tag") == "meta") & (_meta_is("property", "article:published_time")
                                           | _meta_is("name", "article:published_time")),
               content).alias("pub"),
    )

    def first(c: str) -> Column:
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("pos")))

    per_page = rows.groupBy("page_id").agg(
        first("og").alias("og"), first("h1").alias("h1"), first("ttl").alias("ttl"),
        F.sort_array(F.collect_list(F.when(present("author"), F.struct("pos", "author"))))
        .alias("authors_l"),
        first("img").alias("image"), first("pub").alias("pub"))
    title = F.coalesce(F.nullif(F.col("og"), F.lit("")), F.nullif(F.col("h1"), F.lit("")),
                       F.nullif(F.col("ttl"), F.lit("")), F.lit(""))
    authors = F.array_join(F.array_distinct(F.transform("authors_l", lambda x: x["author"])), ", ")
    return per_page.select("page_id", title.alias("title"), authors.alias("authors"), "image",
                           parse_iso_timestamp(F.col("pub")).alias("publish_date"))


def content_root(elements: DataFrame) -> DataFrame:
    """Per page: the first article, else main, else a div whose class mentions post or
    content, else body, as (page_id, root_pos, root_end)."""
    cls = F.coalesce(F.col("attrs")["class"], F.lit(""))
    rank = (F.when(F.col("tag") == "article", 1).when(F.col("tag") == "main", 2)
            .when((F.col("tag") == "div") & cls.rlike("post|content"), 3)
            .when(F.col("tag") == "body", 4))
    cands = elements.select("page_id", rank.alias("r"), "pos", "end_pos").filter(F.col("r").isNotNull())
    best = cands.groupBy("page_id").agg(F.min(F.struct("r", "pos", "end_pos")).alias("b"))
    return best.select("page_id", F.col("b.r").alias("root_rank"), F.col("b.pos").alias("root_pos"),
                       F.col("b.end_pos").alias("root_end"))


def main_text(elements: DataFrame, max_link_density: float = MAX_LINK_DENSITY) -> DataFrame:
    """Per page: paragraphs under the content root with low link density, in order,
    joined by blank lines (after Kohlschütter et al., 2010)."""
    roots = content_root(elements).select("page_id", "root_pos")
    texts = elements.filter((F.col("tag") == "#text") & F.array_contains("anc_tags", "p"))
    p_pos = F.element_at("anc_pos", F.array_position("anc_tags", "p").cast("int"))
    in_link = F.array_contains(F.slice("anc_tags", F.array_position("anc_tags", "p").cast("int"),
                                       F.size("anc_tags")), "a")
    chars = texts.select("page_id", p_pos.alias("p_pos"), "anc_pos", "pos", "text",
                         F.length("text").alias("n"), in_link.alias("in_link"))
    rooted = chars.join(roots.hint("merge"), "page_id").filter(F.array_contains("anc_pos", F.col("root_pos")))
    paras = (rooted.groupBy("page_id", "p_pos")
             .agg(F.sort_array(F.collect_list(F.struct("pos", "text"))).alias("parts"),
                  F.sum("n").alias("n"), F.sum(F.when(F.col("in_link"), F.col("n"))
                                               .otherwise(0)).alias("link_n")))
    para_text = strip_ws(F.array_join(F.transform("parts", lambda x: x["text"]), ""))
    kept = (paras.select("page_id", "p_pos", para_text.alias("t"),
                         (F.col("link_n") / F.greatest(F.col("n"), F.lit(1))).alias("density"))
            .filter((F.col("t") != "") & (F.col("density") < max_link_density)))
    return (kept.groupBy("page_id")
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("p_pos", "t"))),
                                          lambda x: x["t"]), "\n\n").alias("body")))


_STOP = {"the", "a", "an", "and", "or", "but", "in", "on", "at", "to", "for", "of", "with",
         "by", "from", "as", "is", "was", "are", "were", "be", "been", "it", "its", "that",
         "this", "has", "have", "had", "will", "would", "said", "says"}


def _words(text: Column) -> Column:
    """The lower-case words of a text, separated by spaces."""
    return F.array_join(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}[\p{L}\p{N}']*"), 0), " ")


def summarize(articles: DataFrame, n: int = SUMMARY_SENTENCES) -> DataFrame:
    """Add ``summary``: the n best sentences of ``body`` in text order (after Luhn, 1958).

    A sentence scores the summed in-document frequency of its content
    words, plus 3 per word shared with ``title``; ties go to the earlier
    sentence. It is NULL where no sentence has a content word. Each row is
    summarised where it is, so texts are neither shuffled nor joined.
    """
    stop = _STOP

    @F.pandas_udf("array<int>")
    def best(sentences: pd.Series, titles: pd.Series) -> pd.Series:
        def choose(text: str, title: str) -> list[int]:
            words = [[w for w in line.split() if w not in stop] for line in text.split("\n")]
            weight = Counter(w for line in words for w in line)
            weight.update({w: 3 for w in set(title.split()) if w in weight})
            ranked = sorted((-sum(weight[w] for w in line), i) for i, line in enumerate(words) if line)
            return sorted(i for _, i in ranked[:n])

        return pd.Series([choose(*row) for row in zip(sentences, titles)], dtype=object)

    sentences = F.split(F.coalesce("body", F.lit("")), r"(?<=[.!?])\s+|\n\n+")
    lines = F.array_join(F.transform(sentences, _words), "\n")
    chosen = articles.withColumn("_best", best(lines, _words(F.coalesce("title", F.lit("")))))
    picked = F.transform(F.filter(sentences, lambda _, i: F.array_contains("_best", i)), strip_ws)
    return chosen.withColumn("summary", F.when(F.size("_best") > 0, F.array_join(picked, " "))
                             ).drop("_best")


def extract_articles(pages: DataFrame, id_col: str = "capture_id") -> DataFrame:
    """Title, main text, authors, lead image, publication time and summary per page.

    ``pages`` holds ``id_col`` and ``html``. The element rows that the rules
    need are stored once, because metadata and text both read them.
    """
    tag = F.col("tag")
    elements = page_elements(pages, id_col=id_col).filter(
        tag.isin("#document", "meta", "h1", "title", "article", "main", "div", "body")
        | ((tag == "#text") & F.array_contains("anc_tags", "p")))
    shown = F.when(tag.isin("#text", "h1", "title"), F.col("text")).alias("text")
    elements = checkpointed(elements.select("page_id", "pos", "end_pos", "tag", "attrs", shown,
                                            "anc_tags", "anc_pos"))
    # A page without head tags or headings has text all the same.
    parsed = elements.filter(tag == "#document").select("page_id")
    # Articles are large and their sizes hard to foresee: never gather them for a join.
    found = (parsed.join(article_metadata(elements).hint("merge"), "page_id", "left")
             .join(main_text(elements).hint("merge"), "page_id", "left"))
    return summarize(found).select(
        F.col("page_id").alias(id_col), F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce(F.col("body"), F.lit("")).alias("body"),
        F.coalesce("authors", F.lit("")).alias("authors"), "image", "publish_date", "summary")


def article_results(captures: DataFrame) -> DataFrame:
    """One enrichment result per URL from the article captures.

    Attempts are resolved on small columns first; only each URL's chosen,
    successful page is parsed. Failed results have NULL fields and the error.
    """
    resolved = resolve_attempts(captures)
    winners = (captures.filter(captured_ok()).select("capture_id", "html")
               .dropDuplicates(["capture_id"])
               .join(resolved.filter("success").select("capture_id"), "capture_id", "left_semi"))
    extracted = extract_articles(winners)
    return (resolved.join(extracted.hint("merge"), "capture_id", "left")
            .select("url", "capture_id", "tier", "success", "title", "body", "authors", "image",
                    "publish_date", "summary", "error"))
