import pytest

from issueflow.plans import load_queries as lq
from tests.conftest import assert_same_rows, duck

CASES = [
    ("load_job", lq.LOAD_JOB_SQL),
    ("loaded_ticket_links", lq.LOADED_TICKET_LINKS_SQL),
    ("etl_run", lq.ETL_RUN_SQL),
    ("table_shapes", lq.TABLE_SHAPES_SQL),
    ("loaded_row_counts", lq.LOADED_ROW_COUNTS_SQL),
    ("loaded_type_counts", lq.LOADED_TYPE_COUNTS_SQL),
    ("loaded_link_type_top8", lq.LOADED_LINK_TYPE_TOP8_SQL),
    ("describe_columns", lq.DESCRIBE_COLUMNS_SQL),
    ("drop_excluded_columns", lq.DROP_EXCLUDED_COLUMNS_SQL),
    ("null_tokens", lq.NULL_TOKENS_SQL),
    ("infer_column_types", lq.INFER_COLUMN_TYPES_SQL),
    ("scan_csv_roundtrip", lq.SCAN_CSV_SQL),
    ("replace_table", lq.REPLACE_TABLE_SQL),
    ("bulk_load", lq.BULK_LOAD_SQL),
    ("lookup_layout", lq.LOOKUP_LAYOUT_SQL),
    ("loaded_links_by_type", lq.LOADED_LINKS_BY_TYPE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, scale):
    root = f"{data_root}/{scale}"
    assert_same_rows(getattr(lq, name)(spark, root), duck(root), sql)
