"""Exact dictionary matching of listed names in story text.

The names form a tree of common beginnings, written as one regular expression, so each text is
searched for all names at once where it lies, and no text is shuffled. The expression tries
longer names first and continues after each match.

A list too long for that is matched by a join (:func:`join_names`). Texts and names are cut into the same pieces: maximal runs of letters and
digits, and single other characters. A listed name can only match where a
piece starts (its preceding character is then not a letter or digit) and
must cover whole pieces, so a match is an equi-join of the text piece at a
position with the name's first piece, verified against the following
pieces. Per text, the longest name at each position is kept and
overlapping matches are resolved left to right with one ``aggregate`` over
that text's (few) matches.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.entities import FIELDS, entity_corpus

ALNUM = r"[\p{L}\p{N}]"
TREE_NAMES, TREE_DEPTH = 50_000, 200  # names, and characters of a name, that a tree may hold
PIECES = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]"


def pieces(c: Column) -> Column:
    """Maximal letter/digit runs and single other characters, in order."""
    return F.regexp_extract_all(c, F.lit(PIECES), F.lit(0))  # whole code points, emoji too


def gazetteer_names(gazetteer: DataFrame) -> DataFrame:
    """One row per listed name: its smallest label, first piece and piece count."""
    names = (gazetteer.filter(F.col("name").isNotNull() & (F.col("name") != ""))
             .groupBy("name").agg(F.min("label").alias("label")))
    return names.select("name", "label", pieces(F.col("name")).alias("_p")).select(
        "name", "label", F.col("_p")[0].alias("first_piece"), F.size("_p").alias("n_pieces"))


def name_tree(names: Iterable[str]) -> str:
    """A regular expression for the longest of the names at a place, as whole words.

    Names with a common beginning share it, so a text character is compared once for all.
    """
    branches: dict[str, list[str]] = {}
    for name in names:
        branches.setdefault(name[:1], []).append(name[1:])
    ends = branches.pop("", None) is not None
    options = []
    for first, rest in sorted(branches.items()):
        shared = os.path.commonprefix(rest)
        options.append(re.escape(first + shared) + name_tree([r[len(shared):] for r in rest]))
    if ends:
        options.append(f"(?!{ALNUM})")
    return options[0] if len(options) == 1 else f"(?:{'|'.join(options)})"


def match_gazetteer(story: DataFrame, gazetteer: DataFrame,
                    fields: list[str] = FIELDS) -> DataFrame:
    """Non-overlapping, longest-first matches of listed names in the story fields:
    (story_id, field, start, text, label)."""
    names = gazetteer_names(gazetteer)
    size = names.agg(F.count(F.lit(1)).alias("n"), F.max(F.length("name")).alias("longest")).first()
    corpus = entity_corpus(story, fields)
    if size["n"] > TREE_NAMES or (size["longest"] or 0) > TREE_DEPTH:
        return join_names(corpus, names)
    listed = [r["name"] for r in names.select("name").collect()]  # at most TREE_NAMES
    # A character of no name marks where matches begin and end.
    mark = next(c for c in map(chr, range(0xE000, 0xF8FF)) if not any(c in n for n in listed))
    tree = f"(?<!{ALNUM}){name_tree(listed)}" if listed else "(?!)"
    cut = F.split(F.regexp_replace(F.translate("text", mark, "\ufffd"), tree, f"{mark}$0{mark}"), mark)
    starts = F.aggregate("cut", F.array(F.lit(0)), lambda done, piece: F.array_append(
        done, F.element_at(done, -1) + F.length(piece)))
    # Every second piece is a match.
    found = F.filter(F.arrays_zip(F.col("cut").alias("text"), starts.alias("start")),
                     lambda piece, i: i % 2 == 1)
    hits = corpus.select("story_id", "field", cut.alias("cut")).select(
        "story_id", "field", F.explode(found).alias("m"))
    return hits.select("story_id", "field", "m.start", F.col("m.text").alias("name")).join(
        F.broadcast(names.select("name", "label")), "name").select(
        "story_id", "field", "start", F.col("name").alias("text"), "label")


def join_names(corpus: DataFrame, names: DataFrame) -> DataFrame:
    """What :func:`match_gazetteer` returns, for lists of any length.

    ``corpus`` has (story_id, field, text), ``names`` comes from :func:`gazetteer_names`.
    """
    longest = names.agg(F.max("n_pieces")).first()[0] or 1
    # Texts are hash-partitioned by story once; the piece windows reuse it.
    corpus = corpus.repartition("story_id")
    exploded = corpus.select("story_id", "field",
                             F.posexplode(pieces(F.col("text"))).alias("idx", "piece"))
    w = Window.partitionBy("story_id", "field").orderBy("idx")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.array(*[F.lead("piece", k).over(w) for k in range(1, longest + 1)])
    alnum = F.col("piece").rlike("^" + ALNUM)
    prev_alnum = F.coalesce(F.lag("piece", 1).over(w).rlike("^" + ALNUM), F.lit(False))
    located = exploded.select(
        "story_id", "field", "piece",
        F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)).cast("int").alias("start"),
        ahead.alias("ahead"), (alnum | ~prev_alnum).alias("can_start"))
    cands = located.filter("can_start").join(
        names, F.col("piece") == F.col("first_piece"))
    covered = F.array_join(F.concat(F.array(F.col("piece")),
                                    F.slice("ahead", 1, F.col("n_pieces") - 1)), "")
    after = F.element_at("ahead", F.col("n_pieces"))
    ends_alnum = F.col("name").rlike(ALNUM + "$")
    ok = (covered == F.col("name")) & (
        ends_alnum | after.isNull() | ~F.coalesce(after.rlike("^" + ALNUM), F.lit(False)))
    hits = cands.filter((F.size(F.filter("ahead", lambda x: x.isNotNull()))
                         >= F.col("n_pieces") - 1) & ok)
    best = (hits.groupBy("story_id", "field", "start")
            .agg(F.max_by(F.struct("name", "label"),
                          F.struct(F.length("name"), F.col("name"))).alias("m")))
    per_text = (best.groupBy("story_id", "field")
                .agg(F.array_sort(F.collect_list(F.struct(
                    "start", F.col("m.name").alias("text"), F.col("m.label").alias("label"))))
                    .alias("ms")))

    def take(acc: Column, x: Column) -> Column:
        keep = x["start"] >= acc["end"]
        return F.when(keep, F.struct(
            (x["start"] + F.length(x["text"])).alias("end"),
            F.concat(acc["out"], F.array(x)).alias("out"))).otherwise(acc)

    start = F.struct(F.lit(0).alias("end"),
                     F.array().cast("array<struct<start:int,text:string,label:string>>")
                     .alias("out"))
    chosen = per_text.select("story_id", "field",
                             F.explode(F.aggregate("ms", start, take)["out"]).alias("m"))
    return chosen.select("story_id", "field", F.col("m.start").alias("start"),
                         F.col("m.text").alias("text"), F.col("m.label").alias("label"))
