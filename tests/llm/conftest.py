import os

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and very long texts, copies, repeated rows and ids."""
    long = " ".join(f"word{i} of the long text," for i in range(9000))
    texts = {1: "The quick brown fox jumps over the lazy dog near the quiet river bank today.",
             2: "THE quick brown fox jumps over the lazy dog near the quiet river bank today.",
             3: None, 4: "", 5: long, 6: long + " and more", 7: " \n ", 8: "one", 9: "ONE",
             10: "日本語のテキスト 🔥🔥 é", 11: long, 12: "\x00\x1c odd  spaces   here "}
    rows = [(i, t, None if i % 4 == 0 else "en", f"src{i % 2}", len(t or "")) for i, t in
            texts.items()]
    rows += [rows[0], (None, "a text without an id", None, None, None), (8, "two", "en", None, 3)]
    return spark.createDataFrame(rows, DOCS).withColumnRenamed("lang", "id")  # a clashing name


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def sample(spark):
    """The documents and labels of a small sample."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return (spark.read.parquet(f"{folder}/documents.parquet"),
            spark.read.parquet(f"{folder}/labels.parquet"))
