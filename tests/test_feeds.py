import pytest

from shopflow.plans import feeds as f
from shopflow.plans import keyed_jobs as k
from tests.compare import assert_same

CASES = [
    (f.normalize_click_metadata, f.NORMALIZE_CLICK_METADATA_SQL),
    (f.fill_booking_nulls, f.FILL_BOOKING_NULLS_SQL),
    (f.drop_incomplete_customers, f.DROP_INCOMPLETE_CUSTOMERS_SQL),
    (f.mask_booking_metadata, f.MASK_BOOKING_METADATA_SQL),
    (f.booking_wire_columns, f.BOOKING_WIRE_COLUMNS_SQL),
    (f.product_wire_types, f.PRODUCT_WIRE_TYPES_SQL),
    (f.booking_timestamps, f.BOOKING_TIMESTAMPS_SQL),
    (f.booking_null_profile, f.BOOKING_NULL_PROFILE_SQL),
    (f.first_click_deliveries, f.FIRST_CLICK_DELIVERIES_SQL),
    (k.upsert_customers, k.UPSERT_CUSTOMERS_SQL),
    (k.product_families, k.PRODUCT_FAMILIES_SQL),
    (k.product_cells, k.PRODUCT_CELLS_SQL),
    (k.product_rows_from_cells, k.PRODUCT_ROWS_FROM_CELLS_SQL),
    (k.products_unknown_filled, k.PRODUCTS_UNKNOWN_FILLED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql, check_types=job is not k.product_families)


def test_display_columns(spark, sf_dir, duck):
    assert_same(k.product_display_columns(spark, sf_dir), duck, k.PRODUCT_DISPLAY_COLUMNS_SQL)
    assert_same(k.customer_display_columns(spark, sf_dir), duck, k.CUSTOMER_DISPLAY_COLUMNS_SQL)
    assert_same(k.booking_display_columns(spark, sf_dir), duck, k.BOOKING_DISPLAY_COLUMNS_SQL)
    assert_same(k.session_display_columns(spark, sf_dir), duck, k.SESSION_DISPLAY_COLUMNS_SQL)


def test_keyed_table_scan_by_mapping(spark, sf_dir, duck):
    from shopflow.plans.source_files import SCAN_LOADED_PRODUCTS_SQL
    assert_same(k.scan_loaded_products(spark, sf_dir), duck, SCAN_LOADED_PRODUCTS_SQL)
