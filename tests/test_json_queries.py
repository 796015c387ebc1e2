import pytest

from issueflow.plans import json_queries as js
from tests.conftest import assert_same_rows, duck

CASES = [
    ("field_or_default", js.FIELD_OR_DEFAULT_SQL),
    ("nested_or_default", js.NESTED_OR_DEFAULT_SQL),
    ("story_points_fallback", js.STORY_POINTS_FALLBACK_SQL),
    ("quarantine_bad_documents", js.QUARANTINE_BAD_DOCUMENTS_SQL),
    ("filter_has_links", js.FILTER_HAS_LINKS_SQL),
    ("json_link_rows", js.JSON_LINK_ROWS_SQL),
    ("collection_counts", js.COLLECTION_COUNTS_SQL),
    ("discover_collections", js.DISCOVER_COLLECTIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, scale):
    root = f"{data_root}/{scale}"
    assert_same_rows(getattr(js, name)(spark, root), duck(root), sql)
