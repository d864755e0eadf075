import pytest

from shopflow.plans import landing as g
from tests.compare import assert_same

CASES = [
    (g.drop_header_rows, g.DROP_HEADER_ROWS_SQL),
    (g.scan_positional, g.SCAN_POSITIONAL_SQL),
    (g.parse_attempts, g.PARSE_ATTEMPTS_SQL),
    (g.landing_rejects, g.LANDING_REJECTS_SQL),
    (g.merge_click_stream, g.MERGE_CLICK_STREAM_SQL),
    (g.merge_customer, g.MERGE_CUSTOMER_SQL),
    (g.merge_product, g.MERGE_PRODUCT_SQL),
    (g.merge_transactions, g.MERGE_TRANSACTIONS_SQL),
    (g.repair_transactions, g.REPAIR_TRANSACTIONS_SQL),
    (g.compact_click_parts, g.COMPACT_CLICK_PARTS_SQL),
    (g.publish_merged_clicks, g.PUBLISH_MERGED_CLICKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_landing_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)
