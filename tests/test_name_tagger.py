"""The name tagger: accuracy on unseen texts, odd texts, and a saved model."""

# Names and texts in the rows built here are made up for the tests.

import os

import pytest

from ledgerlens.operators import name_tagger as tagger
from ledgerlens.plans import entities


@pytest.fixture(scope="module")
def accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return entities.train_name_recognizer(spark, folder).collect()


def test_names_in_unseen_texts(accuracy):
    assert len({(r["label"], r["lower_case"]) for r in accuracy}) == len(accuracy) == 10
    for rows in (accuracy, [r for r in accuracy if r["lower_case"]]):
        annotated, found, correct = (sum(r[c] for r in rows)
                                     for c in ("annotated", "found", "correct"))
        assert annotated > 100 and correct >= 0.9 * max(annotated, found)


def test_words_and_tags():
    names = [{"start": 3, "length": 15, "label": "ORG"}, {"start": 0, "length": None, "label": "ORG"}]
    assert tagger.tags_of("to Bank of Orvenna.", names) == (
        ["to", "Bank", "of", "Orvenna", "."], ["O", "B-ORG", "I-ORG", "I-ORG", "O"])
