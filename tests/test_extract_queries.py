import pytest

from issueflow.plans import extract_queries as ex
from tests.conftest import assert_same_rows, duck

CASES = [
    ("extract_issues", ex.EXTRACT_JOB_SQL),
    ("extract_job", ex.EXTRACT_JOB_SQL),
    ("selected_link_rows", ex.SELECTED_LINK_ROWS_SQL),
    ("extract_all_qualifying", ex.EXTRACT_ALL_QUALIFYING_SQL),
    ("flatten_issues", ex.FLATTEN_ISSUES_SQL),
    ("unnest_links", ex.UNNEST_LINKS_SQL),
    ("outward_edges", ex.OUTWARD_EDGES_SQL),
    ("inward_edges", ex.INWARD_EDGES_SQL),
    ("distinct_edges", ex.DISTINCT_EDGES_SQL),
    ("add_link_count", ex.ADD_LINK_COUNT_SQL),
    ("filter_min_links", ex.FILTER_MIN_LINKS_SQL),
    ("top_k_per_collection", ex.TOP_K_PER_COLLECTION_SQL),
    ("top_k_global", ex.TOP_K_GLOBAL_SQL),
    ("issue_type_counts", ex.ISSUE_TYPE_COUNTS_SQL),
    ("issue_status_counts", ex.ISSUE_STATUS_COUNTS_SQL),
    ("link_type_top10", ex.LINK_TYPE_TOP10_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, scale):
    root = f"{data_root}/{scale}"
    assert_same_rows(getattr(ex, name)(spark, root), duck(root), sql)
