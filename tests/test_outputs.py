import os

import pytest
from pyspark.sql import functions as F

from shopflow.plans import dashboard, keyed_jobs, outputs
from shopflow.sinks.csv import data_files
from shopflow.sinks.materialize import materialized
from tests.compare import assert_same


def test_export_matches_keyed_table(spark, sf_dir, duck):
    assert_same(outputs.export_customers_csv(spark, sf_dir), duck, keyed_jobs.UPSERT_CUSTOMERS_SQL)


def test_export_modes(spark, sf_dir, tmp_path):
    path = os.path.join(str(tmp_path), "out")
    first = outputs.export_customers_csv(spark, sf_dir, path=path).count()
    with pytest.raises(Exception):
        outputs.export_customers_csv(spark, sf_dir, path=path)
    assert outputs.export_customers_csv(spark, sf_dir, mode="append", path=path).count() == 2 * first
    assert outputs.export_customers_csv(spark, sf_dir, mode="overwrite", path=path).count() == first
    for f in data_files(spark, path):
        with open(f.replace("file:", ""), encoding="utf-8") as fh:
            assert fh.readline().startswith("customer_id,first_name")


def test_stored_report_is_reused_and_refreshed(spark, sf_dir, duck, tmp_path):
    store = str(tmp_path / "reports")
    got = outputs.payment_method_report_stored(spark, sf_dir, store=store)
    assert_same(got, duck, dashboard.PAYMENT_METHOD_DISTRIBUTION_SQL)
    src = spark.read.parquet(f"{sf_dir}/booking_feed.parquet")

    def build(df):
        return df.groupBy("payment_method").count()

    _, reused = materialized(store, "pm_counts", src, build)
    _, reused_again = materialized(store, "pm_counts", src, build)
    assert not reused and reused_again
    changed_dir = str(tmp_path / "changed")
    src.limit(10).write.parquet(f"{changed_dir}/booking_feed")
    changed = spark.read.parquet(f"{changed_dir}/booking_feed")
    fresh, reused_changed = materialized(store, "pm_counts", changed, build)
    assert not reused_changed and fresh.agg(F.sum("count")).first()[0] == 10
