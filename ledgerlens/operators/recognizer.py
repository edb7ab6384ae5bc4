"""A trained statistical entity recognizer over story text fields.

Candidate spans are maximal runs of capitalised words (single spaces
between them), found with the same piece table as dictionary matching. A
multinomial logistic regression over hashed span features (words, word
shapes, suffixes, the word before, span length and field) labels each
candidate with an entity label or ``O`` (not an entity). Training labels
come from an existing mention table: a candidate is labelled with the
mention starting at the same place with the same text. Everything runs as
Spark ML stages, so training aggregates gradients across partitions and
prediction is a map over candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import strip_ws
from ledgerlens.operators.entities import FIELDS, entity_corpus
from ledgerlens.operators.gazetteer import pieces

NOT_ENTITY = "O"
NUM_FEATURES = 1 << 16


def candidate_spans(story: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """Maximal capitalised-word runs: (story_id, field, start, text, prev_word)."""
    corpus = entity_corpus(story, fields).repartition("story_id")
    exploded = corpus.select("story_id", "field",
                             F.posexplode(pieces(F.col("text"))).alias("idx", "piece"))
    w = Window.partitionBy("story_id", "field").orderBy("idx")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    cap = F.col("piece").rlike(r"^\p{Lu}[\p{L}\p{N}]*$")
    located = exploded.select(
        "story_id", "field", "idx", "piece", cap.alias("cap"),
        F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)).cast("int").alias("start"),
        F.lag("piece", 1).over(w).alias("p1"), F.lag("piece", 2).over(w).alias("p2"))
    prev_cap = F.lag("cap", 1).over(w)
    next_cap = F.lead("cap", 1).over(w)
    joins = (F.col("piece") == " ") & F.coalesce(prev_cap, F.lit(False)) \
        & F.coalesce(next_cap, F.lit(False))
    inside = F.col("cap") | joins
    flagged = located.withColumn("inside", inside)
    run_start = F.col("inside") & ~F.coalesce(F.lag("inside", 1).over(w), F.lit(False))
    runs = (flagged.withColumn("_new", run_start.cast("int"))
            .withColumn("run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .filter("inside"))
    prev_word = F.when(F.col("p1") == " ", F.col("p2"))
    spans = (runs.groupBy("story_id", "field", "run")
             .agg(F.min("start").alias("start"),
                  F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("idx", "piece"))),
                                           lambda x: x["piece"]), "").alias("text"),
                  F.min_by(prev_word, "idx").alias("prev_word")))
    return spans.drop("run")


def span_features(spans: DataFrame) -> DataFrame:
    """Feature tokens of each span, for hashing."""
    words = F.split("text", " ")
    shape = F.transform(words, lambda x: F.concat(F.lit("shape="), F.regexp_replace(
        F.regexp_replace(F.regexp_replace(x, r"\p{Lu}", "A"), r"\p{Ll}", "a"), r"\p{N}", "9")))
    tokens = F.concat(
        F.transform(words, lambda x: F.concat(F.lit("w="), x)),
        F.transform(words, lambda x: F.concat(F.lit("suf="), F.substring(x, -3, 3))),
        shape,
        F.array(F.concat(F.lit("first="), F.element_at(words, 1)),
                F.concat(F.lit("last="), F.element_at(words, -1)),
                F.concat(F.lit("prev="), F.coalesce(F.lower("prev_word"), F.lit("^"))),
                F.concat(F.lit("len="), F.size(words).cast("string")),
                F.concat(F.lit("field="), F.col("field"))))
    return spans.withColumn("tokens", tokens)


def training_spans(story: DataFrame, mentions: DataFrame) -> DataFrame:
    """Candidates labelled from a mention table (``O`` where no mention matches)."""
    spans = candidate_spans(story)
    gold = (mentions.select("story_id", "field", "start", strip_ws(F.col("text")).alias("text"),
                            "label")
            .groupBy("story_id", "field", "start", "text").agg(F.min("label").alias("label")))
    return (spans.join(gold, ["story_id", "field", "start", "text"], "left")
            .withColumn("label", F.coalesce("label", F.lit(NOT_ENTITY))))


def train_recognizer(labelled: DataFrame, max_iter: int = 60, reg: float = 0.001) -> PipelineModel:
    """Fit the label indexer, feature hashing and logistic regression."""
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES),
        LogisticRegression(featuresCol="features", labelCol="y", family="multinomial",
                           maxIter=max_iter, regParam=reg),
    ])
    return pipeline.fit(span_features(labelled))


def predict_labels(model: PipelineModel, spans: DataFrame) -> DataFrame:
    """Add ``predicted``: the model's label for each candidate span."""
    indexer = model.stages[0]
    scored = model.transform(span_features(spans))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return to_label.transform(scored).drop("tokens", "features", "rawPrediction", "probability",
                                           "prediction", "y")


def recognize_entities(model: PipelineModel, story: DataFrame) -> DataFrame:
    """Typed mention spans: (story_id, field, start, text, label), entities only."""
    predicted = predict_labels(model, candidate_spans(story))
    return (predicted.filter(F.col("predicted") != NOT_ENTITY)
            .select("story_id", "field", "start", "text", F.col("predicted").alias("label")))


def held_out(df: DataFrame, parts: int = 5) -> tuple[DataFrame, DataFrame]:
    """Split by story: about 1/parts of the stories for evaluation, the rest for training."""
    test = F.pmod(F.xxhash64("story_id"), F.lit(parts)) == 0
    return df.filter(~test), df.filter(test)


MENTION_DDL = "story_id long, field string, start int, text string, label string"


def recognize_with(corpus: DataFrame,
                   predict: Callable[[str], Iterable[tuple[int, str, str]]]) -> DataFrame:
    """Mentions from a recognizer supplied by the caller, run inside the tasks.

    ``corpus`` has (story_id, field, text), as :func:`entity_corpus` gives it;
    ``predict(text)`` yields (start, span, label) for one text. The texts
    travel to Python in Arrow batches (``mapInPandas``) and the model is
    whatever object ``predict`` closes over, loaded once per Python worker.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(sid, field, int(start), span, label)
                    for sid, field, text in zip(pdf["story_id"], pdf["field"], pdf["text"])
                    for start, span, label in predict(text)]
            yield pd.DataFrame(rows, columns=["story_id", "field", "start", "text", "label"])

    return corpus.select("story_id", "field", "text").mapInPandas(run, MENTION_DDL)
