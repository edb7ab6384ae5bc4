import pytest

from ledgerlens.plans import explore, reference_sql
from tests.compare import assert_same, duckdb_result

JOBS = ["story_view", "explorer_stories", "map_labels", "filtered_count", "facet_counts",
        "section_counts", "latest_stories", "story_cards", "monthly_counts",
        "category_monthly_counts", "nest_groups", "filter_by_entity",
        "explorer_month_range", "explorer_entity_panels", "search_stories"]


@pytest.mark.parametrize("name", JOBS)
def test_explorer_job_matches_sql(spark, folder, name):
    result = getattr(explore, name)(spark, folder)
    assert_same(result, duckdb_result(folder, reference_sql(name)))
