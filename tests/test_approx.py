from shopflow.operators.sketches import heavy_hitters
from shopflow.plans import approx


def test_distinct_sessions_within_five_percent(spark, sf_dir, duck):
    got = {r.label: r.sessions for r in approx.approx_distinct_sessions_by_source(spark, sf_dir).collect()}
    want = dict(duck.sql("SELECT coalesce(traffic_source, 'Unknown'), count(DISTINCT session_id) "
                         "FROM click_feed GROUP BY 1").fetchall())
    assert set(got) == set(want)
    for label, n in want.items():
        assert abs(got[label] - n) <= 0.05 * n + 1e-9, (label, got[label], n)


def test_top_sub_categories_bounds(spark, sf_dir, duck):
    got = {r.label: r.n_est for r in approx.approx_top_sub_categories(spark, sf_dir).collect()}
    exact = dict(duck.sql("SELECT coalesce(subCategory, 'Unknown'), count(*) FROM "
                          "(SELECT DISTINCT ON (seq) * FROM product_feed) GROUP BY 1").fetchall())
    total = sum(exact.values())
    for label, n in exact.items():
        if n > 0.01 * total:
            assert label in got
        if n < 0.005 * total:
            assert label not in got
    for label, est in got.items():
        assert exact[label] - 0.005 * total <= est <= exact[label]


def test_heavy_hitters_prune_many_labels(spark):
    # Made-up labels: one hot label (a third of the rows) among many rare ones.
    rows = [("hot",)] * 3000 + [(f"rare{i}",) for i in range(6000)] + [("warm",)] * 400
    df = spark.createDataFrame(rows, "v string").repartition(7)
    got = {r.label: r.n_est for r in heavy_hitters(df, "v", support=0.01, error=0.005).collect()}
    total = len(rows)
    assert "hot" in got and 3000 - 0.005 * total <= got["hot"] <= 3000
    assert "warm" in got and got["warm"] <= 400
    assert not any(k.startswith("rare") for k in got)
