"""Pipeline stages on made-up rows: odd and empty tables, clashing columns, changing partitions."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
FILTERS = ["exact_duplicates", "near_duplicates", "benchmark_leaks"]


@pytest.fixture(scope="module")
def folder(spark, sample, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, "the quick brown fox jumps over the lazy dog near the quiet river")],
                          "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    sample[1].write.parquet(f"{path}/labels.parquet")
    return path


def _stored(spark, docs, path):
    docs.write.parquet(path)
    return spark.read.parquet(path)


def _kept(docs):
    return sorted(map(str, docs.collect()))


@pytest.mark.parametrize("name", FILTERS)
def test_odd_and_empty_tables(spark, odd_docs, no_docs, folder, tmp_path, name):
    docs = _stored(spark, odd_docs.withColumn("row", F.lit("a clashing name")), str(tmp_path / "d"))
    kept = STAGES[name](spark, docs, folder)
    assert kept.schema == docs.schema
    texts = {(r["text"] or "").lower() for r in kept.collect()}
    assert set(_kept(kept)) <= set(_kept(docs)) and texts >= {"", "one", "two"}
    assert (sum(t.startswith("the quick brown fox") for t in texts) == 0) == (name == "benchmark_leaks")
    assert STAGES[name](spark, _stored(spark, no_docs, str(tmp_path / "n")), folder).count() == 0


@pytest.mark.parametrize("name", FILTERS)
def test_other_partitions_between_call_and_read(spark, sample, folder, tmp_path, name):
    """Executors that join or leave change how files are cut; the rows kept stay the same."""
    docs = _stored(spark, sample[0].repartition(3), str(tmp_path / "d"))
    setting = "spark.sql.files.minPartitionNum"
    spark.conf.set(setting, "1")
    try:
        kept = STAGES[name](spark, docs, folder)
        spark.conf.set(setting, "13")
        later = _kept(kept)
        assert later == _kept(STAGES[name](spark, docs, folder))
        if name == "exact_duplicates":
            count = docs.select(F.lower(F.coalesce("text", F.lit("")))).distinct().count()
            assert len(later) == count
    finally:
        spark.conf.unset(setting)


def test_rows_that_no_file_holds(spark, odd_docs, folder):
    kept = STAGES["exact_duplicates"](spark, odd_docs, folder)
    assert kept.schema == odd_docs.schema and 0 < kept.count() < odd_docs.count()


def test_encoded_texts_decode(spark, odd_docs, no_docs, folder):
    rows = STAGES["byte_pair_encoding"](spark, odd_docs, folder).collect()
    assert len(rows) == odd_docs.count() and all(r["decodes"] for r in rows)
    assert STAGES["byte_pair_encoding"](spark, no_docs, folder).count() == 0
