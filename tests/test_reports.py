import pytest

from shopflow.plans import dashboard as d
from tests.compare import assert_same

CASES = [
    (d.total_products, d.TOTAL_PRODUCTS_SQL),
    (d.total_customers, d.TOTAL_CUSTOMERS_SQL),
    (d.total_transactions, d.TOTAL_TRANSACTIONS_SQL),
    (d.dashboard_overview, d.DASHBOARD_OVERVIEW_SQL),
    (d.gender_distribution, d.GENDER_DISTRIBUTION_SQL),
    (d.master_category_distribution, d.MASTER_CATEGORY_DISTRIBUTION_SQL),
    (d.sub_category_distribution, d.SUB_CATEGORY_DISTRIBUTION_SQL),
    (d.usage_distribution, d.USAGE_DISTRIBUTION_SQL),
    (d.traffic_source_distribution, d.TRAFFIC_SOURCE_DISTRIBUTION_SQL),
    (d.event_name_distribution, d.EVENT_NAME_DISTRIBUTION_SQL),
    (d.event_name_distribution_all_events, d.EVENT_NAME_DISTRIBUTION_ALL_EVENTS_SQL),
    (d.device_type_distribution, d.DEVICE_TYPE_DISTRIBUTION_SQL),
    (d.payment_method_distribution, d.PAYMENT_METHOD_DISTRIBUTION_SQL),
    (d.value_counts_base_colour, d.BASE_COLOUR_COUNTS_SQL),
    (d.age_from_birthdate, d.AGE_FROM_BIRTHDATE_SQL),
    (d.customer_age_distribution, d.CUSTOMER_AGE_DISTRIBUTION_SQL),
    (d.transactions_per_year, d.TRANSACTIONS_PER_YEAR_SQL),
    (d.events_per_hour, d.EVENTS_PER_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)
