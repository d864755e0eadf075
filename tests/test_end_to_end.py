from shopflow.plans import dashboard, end_to_end, source_files
from tests.compare import assert_same


def _report(df, name):
    return df.filter(df.report == name).select("label", "n", "pct")


def test_bulk_load_dashboard_matches_loaded_tables(spark, sf_dir, duck):
    got = end_to_end.bulk_load_to_dashboard(spark, sf_dir).cache()
    reports = {r.report for r in got.select("report").distinct().collect()}
    assert len(reports) == 13
    loaded = source_files.LOAD_TRANSACTIONS_SQL
    want = dashboard.dist_sql(loaded, "payment_method", 4, True)
    assert_same(_report(got, "payment_method_distribution").drop("pct").select("label", "n"), duck,
                f"SELECT label, n FROM ({want})")
    total = got.filter(got.report == "total_transactions").first().n
    assert total == duck.sql(f"SELECT count(*) FROM ({loaded})").fetchall()[0][0]


def test_ingest_dashboard_has_thirteen_reports(spark, sf_dir):
    got = end_to_end.ingest_to_dashboard(spark, sf_dir)
    reports = {r.report for r in got.select("report").distinct().collect()}
    assert len(reports) == 13
    assert got.filter(got.report == "total_customers").first().n > 0


def test_spec_loader_equals_transaction_loader(spark, sf_dir, duck):
    assert_same(source_files.load_transactions_by_spec(spark, sf_dir), duck, source_files.LOAD_TRANSACTIONS_SQL)
