"""Sales reports against their SQL, and odd product texts."""

import math

import pytest

from shopflow.functions.json import parse_product_lines
from shopflow.plans import sales

REPORTS = {
    sales.customer_purchase_profile: (sales.CUSTOMER_PURCHASE_PROFILE_SQL, 1),
    sales.dangling_references: (sales.DANGLING_REFERENCES_SQL, 3),
    sales.products_bought_together: (sales.PRODUCTS_BOUGHT_TOGETHER_SQL, 2),
    sales.sales_by_category: (sales.SALES_BY_CATEGORY_SQL, 2),
    sales.session_conversion: (sales.SESSION_CONVERSION_SQL, 1),
}


def same(a, b):
    if hasattr(a, "timestamp") and hasattr(b, "timestamp"):
        return a.timestamp() == b.timestamp()
    return math.isclose(a, b, rel_tol=1e-9) if isinstance(b, float) else a == b


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_report_equals_sql(spark, duck, sf_dir, report):
    sql, keys = REPORTS[report]
    result = report(spark, sf_dir)
    expected = duck.sql(sql)
    assert result.columns == expected.columns
    got = {tuple(r[:keys]): tuple(r[keys:]) for r in map(tuple, result.toLocalIterator())}
    want = {r[:keys]: r[keys:] for r in expected.fetchall()}
    assert got.keys() == want.keys() and want
    wrong = [(k, got[k], want[k]) for k in want if not all(map(same, got[k], want[k]))]
    assert not wrong, wrong[:5]


def test_product_lines_of_odd_texts(spark):
    # Made-up texts: damaged arrays, numbers as text, fractions and elements that are no objects.
    texts = ['[{"product_id": 1, "quantity": 2.0, "item_price": 3}, 5, null, "x"]', '[{"product_id": "1", "quantity": 1.5, "item_price": 1e2}]',
             "[]", '[{"product_id": 1}] x', '{"product_id": 1}', "", None, "[{", '[{"product_id": 1e30, "item_price": true}]']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["p"] and [tuple(x) for x in r["p"]] for r in df.select("i", parse_product_lines(df.t).alias("p")).collect()}
    none = (None, None, None)
    assert got == {0: [(1, 2, 3.0), none, none, none], 1: [(None, None, 100.0)], 2: [], 3: None, 4: None, 5: None, 6: None, 7: None, 8: [none]}
