import pytest

from ledgerlens.plans import reference_sql, reports
from tests.compare import assert_same, duckdb_result

REPORTS = ["publication_counts", "body_coverage", "longest_bodies", "shortest_bodies",
           "body_length_stats", "author_counts", "author_stats", "headline_counts",
           "overall_stats", "byline_audit", "import_stats", "sample_stories",
           "preservation_audit", "post_item_counts", "duplicate_match_keys"]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, folder, name):
    result = getattr(reports, name)(spark, folder)
    assert_same(result, duckdb_result(folder, reference_sql(name)))
