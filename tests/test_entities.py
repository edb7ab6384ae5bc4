import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import entities as ent
from ledgerlens.plans import entities, reference_sql
from ledgerlens.tables import load
from tests.compare import assert_same, duckdb_result

JOBS = ["entity_corpus", "filter_mentions", "count_mentions", "score_story_entities",
        "build_entities", "build_entity_index", "entity_scores", "entity_stories",
        "entity_type_breakdown", "top_entities", "index_totals", "entity_cooccurrence",
        "entity_monthly_trend", "publication_entity_counts", "entity_first_seen",
        "field_link_counts"]


@pytest.mark.parametrize("name", JOBS)
def test_entity_job_matches_sql(spark, folder, name):
    result = getattr(entities, name)(spark, folder)
    assert_same(result, duckdb_result(folder, reference_sql(name)))


def test_name_filter_impact_equals_two_indexes(spark, folder):
    story, mentions = load(spark, folder, "stories"), load(spark, folder, "mentions")

    def index(name_test):
        rows = ent.scored_mentions(story, mentions, name_test).groupBy("name", "type").agg(
            F.count(F.lit(1)), F.sum("score")).collect()
        return {tuple(r)[:2]: tuple(r)[2:] for r in rows}

    now, intended = index(ent.valid_name), index(ent.valid_name_any_case)
    expected = {k: ("same" if k in now and k in intended else "added" if k in intended
                    else "dropped", *(now | intended)[k]) for k in now | intended}
    found = entities.name_filter_impact(spark, folder).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected
    assert len(found) == len(expected)


def test_names_whose_case_does_not_matter(spark):
    names = ["US", "Us", "us", "UN", "Al", "Monday", "MAY", "Maya", "The", "THE", "Él", "Éli"]
    kept = spark.createDataFrame([(n,) for n in names], "name string").filter(
        ent.valid_name_any_case(F.col("name"))).collect()
    assert [r["name"] for r in kept] == ["US", "Us", "UN", "Maya", "Éli"]
