import pytest

from shopflow.plans import source_files as s
from tests.compare import assert_same

CASES = [
    (s.parse_delimited_lines, s.PARSE_DELIMITED_LINES_SQL),
    (s.csv_scan_header, s.CSV_SCAN_HEADER_SQL),
    (s.csv_scan_inferred, s.CSV_SCAN_INFERRED_SQL),
    (s.csv_scan_skip_malformed, s.CSV_SCAN_SKIP_MALFORMED_SQL),
    (s.csv_malformed_report, s.CSV_MALFORMED_REPORT_SQL),
    (s.load_customer, s.LOAD_CUSTOMER_SQL),
    (s.load_product, s.LOAD_PRODUCT_SQL),
    (s.load_transactions, s.LOAD_TRANSACTIONS_SQL),
    (s.load_click_stream, s.LOAD_CLICK_STREAM_SQL),
    (s.load_click_stream_by_event, s.LOAD_CLICK_STREAM_BY_EVENT_SQL),
    (s.load_row_counts, s.LOAD_ROW_COUNTS_SQL),
    (s.table_size_profile, s.TABLE_SIZE_PROFILE_SQL),
    (s.scale_plan, s.SCALE_PLAN_SQL),
    (s.infer_wire_schema, s.INFER_WIRE_SCHEMA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_source_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)
