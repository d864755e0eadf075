"""Laws that hold for any input: accounting, round trips, partition independence."""

from pyspark.sql import functions as F

from shopflow.entities import PRODUCT
from shopflow.operators.keyed import cells_to_rows, rows_to_cells
from shopflow.plans import dashboard, source_files
from shopflow.plans import keyed_tables as kt
from shopflow.sources.csv_lines import data_lines


def test_accepted_plus_rejected_is_every_data_line(spark, sf_dir):
    counts = {r.entity: r.accepted + r.rejected for r in source_files.load_row_counts(spark, sf_dir).collect()}
    lines = data_lines(source_files.source_lines(spark, sf_dir))
    assert counts == {r.entity: r["count"] for r in lines.groupBy("entity").count().collect()}


def test_cells_round_trip_to_text_rows(spark, sf_dir):
    table = kt.product_table(spark, sf_dir)
    back = cells_to_rows(rows_to_cells(table, PRODUCT), PRODUCT)
    as_text = table.select(F.col("id").cast("string").alias("row_key"),
                           *[F.col(f.name).cast("string") for f in PRODUCT.value_fields])
    non_empty = as_text.filter(F.greatest(*[F.col(f.name).isNotNull() for f in PRODUCT.value_fields]))
    assert back.exceptAll(non_empty).count() == 0 and non_empty.exceptAll(back).count() == 0


def test_reports_do_not_depend_on_partition_count(spark, sf_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(dashboard.traffic_source_distribution(spark, sf_dir).collect()))
            results.append(sorted(source_files.load_row_counts(spark, sf_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[2] == results[4] and results[1] == results[3] == results[5]
