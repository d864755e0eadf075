"""Behaviour reports against their SQL and on made-up rows at the edges of their rules."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.operators.graph import connected_components
from shopflow.plans import as_of, behaviour, forecast, landed_batches, recommend
from tests.compare import assert_same

REPORTS = {
    behaviour.abandoned_carts: behaviour.ABANDONED_CARTS_SQL,
    behaviour.click_visits: behaviour.CLICK_VISITS_SQL,
    behaviour.customer_retention: behaviour.CUSTOMER_RETENTION_SQL,
    behaviour.failed_payment_rings: behaviour.FAILED_PAYMENT_RINGS_SQL,
    as_of.enrich_bookings_as_of: as_of.ENRICH_BOOKINGS_AS_OF_SQL,
    landed_batches.remove_repeated_batches: landed_batches.REMOVE_REPEATED_BATCHES_SQL,
    forecast.sales_forecast: forecast.SALES_FORECAST_SQL,
}


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_report_matches_its_sql(spark, sf_dir, duck, report):
    assert_same(report(spark, sf_dir), duck, REPORTS[report])


def test_forecast_misses_by_less_than_last_years_months(spark, sf_dir):
    units = {(r.masterCategory, r.month): r.units for r in forecast.monthly_units(spark, sf_dir).collect()}
    rows = [r for r in forecast.sales_forecast(spark, sf_dir).collect() if r.units is not None]
    naive = sum(abs(units.get((r.masterCategory, r.month.replace(year=2023)), 0) - r.units) for r in rows)
    assert sum(abs(r.predicted - r.units) for r in rows) <= naive


def test_forecast_rests_on_earlier_months_only(spark, sf_dir):
    units = forecast.monthly_units(spark, sf_dir).cache()
    cut = "2024-07-01"
    key = lambda df: sorted((r.masterCategory, r.month, r.predicted) for r in df.where(F.col("month") <= F.lit(cut)).collect())
    early = forecast.forecast(units.where(F.col("month") < F.lit(cut)), forecast.FIRST, forecast.AHEAD)
    assert key(early) == key(forecast.forecast(units, forecast.FIRST, forecast.AHEAD))


def test_components_of_paths_stars_and_random_links(spark):
    r = np.random.default_rng(6)
    links = [(i, i + 1) for i in range(100, 220)] + [(1000, i) for i in range(1001, 1200)] + [(7, 7)]
    links += [tuple(map(int, p)) for p in r.integers(2000, 2400, (180, 2))] + [(None, 5), (6, None)]
    component = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            x, y = component.setdefault(a, {a}), component.setdefault(b, {b})
            if x is not y:
                x |= y
                for node in y:
                    component[node] = x
    found = connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()
    assert {r.node: r.component for r in found} == {n: min(c) for n, c in component.items()} and len(found) == len(component)
    assert connected_components(spark.createDataFrame([], "x long, y long"), "x", "y").count() == 0


def test_copied_files_are_found_exactly(spark):
    body = [("processed",), ('{"a":1}',), (None,), ("",)]
    files = {"t/1": body, "t/2": body, "t/3": body[:2] + [("",), (None,)], "t/4": body[:3], "t/5": [("processed",), (None,)], "t/6": [("processed",), (None,)]}
    rows = [("t", f, i, p) for f, lines in files.items() for i, (p,) in enumerate(lines)] + [("t", "t/2", 1, '{"a":1}'), *[("u", "u/1", i, p) for i, (p,) in enumerate(body)]]
    lines = spark.createDataFrame(rows, "topic string, file_name string, line_no long, payload string")
    repeated = landed_batches.repeated_files(lines)
    assert [tuple(r) for r in repeated.collect()] == [("t", "t/2", "t/1", 2)]
    assert landed_batches.repeated_files(landed_batches.without_repeated_files(lines, repeated)).count() == 0


def test_bookings_keep_the_customer_of_their_time(spark):
    # Made-up messages: (topic, partition, offset, second, value).
    customer = lambda i, country, **more: json.dumps({"customer_id": i, "home_country": country, **more})
    rows = [("customer", 0, 1, 10, customer(1.0, "A")), ("customer", 1, 0, 20, customer(1.0, "B")), ("customer", 0, 2, 20, customer(1.0, "C")),
            ("customer", 0, 3, 30, customer(1.0, "nan", device_type=5)), ("customer", 0, 4, 5, customer("1", "text id")), ("customer", 0, 5, 5, customer(1.5, "half"))]
    rows += [("transactions", 2, i, t, json.dumps({"booking_id": "b", "customer_id": 1.0})) for i, t in enumerate((9, 10, 20, 29, 30))]
    rows += [("transactions", 2, 9, 50, '{"booking_id":"nan"}'), ("transactions", 2, 10, 50, '{"booking_id":"x"} junk')]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, s long, value string")
    df = df.select("topic", "partition", "offset", F.timestamp_seconds("s").alias("timestamp"), F.encode("value", "UTF-8").alias("value"))
    got = [(r.offset, r.home_country, r.customer_offset) for r in as_of.bookings_as_of(df).orderBy("offset").collect()]
    assert got == [(0, None, None), (1, "A", 1), (2, "B", 0), (3, "B", 0), (4, None, 3)]


def test_recommendations_follow_common_bookings(spark):
    baskets = {1: (1, [10, 11]), 2: (2, [10, 11]), 3: (3, [10]), 4: (4, [20]), 5: (4, [20, 10])}
    bought = spark.createDataFrame([(b, c, p) for b, (c, ps) in baskets.items() for p in ps], "booking_id long, customer_id long, product_id long")
    customers = spark.createDataFrame([(i,) for i in (1, 3, 4, 9)], "customer_id long")
    offers = {}
    for r in recommend.recommend(bought, customers, offers=2).orderBy("customer_id", "rank").collect():
        offers.setdefault(r.customer_id, []).append((r.product_id, r.score > 0))
    assert offers[3] == [(11, True), (20, True)] and offers[9] == [(10, False), (11, False)]
    assert offers[4] == [(11, True)] and offers[1] == [(20, True)]
