"""The trained recognizer, evaluated on stories it did not see."""

# Names, bylines, URLs and texts in the rows built here are made up for the tests.

import os

from pyspark.sql import functions as F

from ledgerlens.operators import recognizer as R
from ledgerlens.tables import load


def test_held_out_accuracy_beats_majority(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labelled = R.training_spans(load(spark, folder, "stories"),
                                load(spark, folder, "mentions")).persist()
    train, test = R.held_out(labelled)
    model = R.train_recognizer(train)
    predicted = R.predict_labels(model, test)
    right = (F.col("predicted") == F.col("label")).cast("double")
    accuracy = predicted.agg(F.avg(right)).first()[0]
    majority = test.agg(F.avg((F.col("label") == R.NOT_ENTITY).cast("double"))).first()[0]
    entity_accuracy = predicted.filter(F.col("label") != R.NOT_ENTITY).agg(F.avg(right)).first()[0]
    assert accuracy > majority + 0.25
    assert entity_accuracy > 0.8


def test_candidate_spans_and_offsets(spark):
    story = spark.createDataFrame(
        [(1, "Talks between Acme Group and Bo met (New York) today.", None, None, None, None)],
        "id long, item_what_happened string, item_section string, item_why_it_matters string, "
        "title string, body string")
    got = sorted((r["start"], r["text"], r["prev_word"])
                 for r in R.candidate_spans(story).collect())
    assert got == [(0, "Talks", None), (14, "Acme Group", "between"), (29, "Bo", "and"),
                   (37, "New York", None)]


def test_supplied_recognizer_runs_inside_tasks(spark):
    import re

    from ledgerlens.operators.entities import entity_corpus

    story = spark.createDataFrame(
        [(1, "Acme met Bo", None, None, "Zed wins", None), (2, None, "quiet day", None, None, "")],
        "id long, item_what_happened string, item_section string, item_why_it_matters string, "
        "title string, body string")

    def capitalised(text):
        # A stand-in model for the test: every capitalised word is a mention.
        return [(m.start(), m.group(0), "MISC") for m in re.finditer(r"\b[A-Z]\w+", text)]

    got = sorted(tuple(r) for r in R.recognize_with(entity_corpus(story), capitalised).collect())
    assert got == [(1, "item_what_happened", 0, "Acme", "MISC"),
                   (1, "item_what_happened", 9, "Bo", "MISC"), (1, "title", 0, "Zed", "MISC")]
