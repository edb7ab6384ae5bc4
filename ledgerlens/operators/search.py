"""Full-text search over stories, ranked by BM25 relevance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.entities import FIELDS
from ledgerlens.operators.ranking import top_k_per_group
from ledgerlens.session import checkpointed

# How quickly repeats of a word saturate, and how far long stories are discounted.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words(text: Column) -> Column:
    """The lowercased runs of letters and decimal digits of a text; none for NULL."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.transform(found, F.lower)


def search_stories(story: DataFrame, queries: DataFrame, k: int = 100,
                   fields: Sequence[str] = FIELDS) -> DataFrame:
    """(query_id, rank, story_id, score): the ``k`` stories that match each query best.

    Only words that some query holds leave the tasks that read the stories. Scores are rounded
    to six decimals, ties go to the smaller id; a query without words gives no rows.
    """
    wanted = queries.select("query_id", F.explode(F.array_distinct(words(F.col("query"))))
                            .alias("word"))
    texts = story.select(F.col("id").alias("story_id"),
                         F.concat(*[words(F.col(f)) for f in fields]).alias("words"))
    stories, length = texts.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    found = checkpointed(
        texts.select("story_id", F.size("words").alias("length"), F.explode("words").alias("word"))
        .join(wanted.select("word").distinct(), "word", "left_semi")
        .groupBy("story_id", "length", "word").agg(F.count(F.lit(1)).alias("repeats")))
    holders = F.col("holders")
    rarity = found.groupBy("word").agg(F.count(F.lit(1)).alias("holders")).select(
        "word", F.log(1 + (F.lit(stories) - holders + 0.5) / (holders + 0.5)).alias("rarity"))
    discount = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(length or 1.0)
    part = (F.col("rarity") * (SATURATION + 1) * F.col("repeats")
            / (F.col("repeats") + SATURATION * discount))
    scored = (wanted.join(rarity, "word").join(found, "word")
              .groupBy("query_id", "story_id").agg(F.round(F.sum(part), 6).alias("score")))
    ranked = top_k_per_group(scored, ["query_id"], k, [F.desc("score"), F.asc("story_id")])
    return ranked.select("query_id", "rank", "story_id", "score")
