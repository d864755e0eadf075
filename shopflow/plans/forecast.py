"""Expected sales per product category, from the months before."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.json import parse_product_lines
from shopflow.functions.time import parse_iso_timestamp
from shopflow.plans import keyed_tables as kt
from shopflow.plans.sales import LINES_SQL, PAID
from shopflow.plans.sql_text import iso_ts

# A forecast is the mean of so many months before. Sales here have no season: means of 3 and 12 months,
# and the same month of earlier years, missed by more.
MONTHS = 6
FIRST, AHEAD = date(2024, 1, 1), date(2025, 1, 1)


def monthly_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(masterCategory, month, units) of the lines of paid bookings, by UTC month."""
    bookings = kt.booking_table(spark, tables_dir, ["payment_status", "created_at", "product_metadata"]).where(PAID)
    at = F.to_utc_timestamp(parse_iso_timestamp(F.col("created_at")), F.current_timezone())
    lines = bookings.select(F.trunc(at, "month").alias("month"), F.inline(parse_product_lines(F.col("product_metadata"))))
    units = lines.dropna().groupBy("month", "product_id").agg(F.sum("quantity").alias("units"))
    products = kt.product_table(spark, tables_dir, ["masterCategory"]).withColumnRenamed("id", "product_id")
    category = F.coalesce("masterCategory", F.lit("Unknown")).alias("masterCategory")
    return units.join(products, "product_id", "left").groupBy(category, "month").agg(F.sum("units").alias("units"))


def forecast(units: DataFrame, first: date, ahead: date, months: int = MONTHS) -> DataFrame:
    """Units of every category and month from ``first`` to ``ahead``, beside what the months before let expect.

    ``ahead`` is the month to come: its units are null and its sales, as any
    later ones, take no part. Months without sales count as zero.
    """
    past = units.where(F.col("month") < F.lit(ahead))
    begin = F.add_months(F.lit(first), -months)
    grid = past.select("masterCategory").distinct().withColumn("month", F.explode(F.sequence(begin, F.lit(ahead), F.expr("INTERVAL 1 MONTH"))))
    filled = grid.join(past, ["masterCategory", "month"], "left").withColumn("units", F.coalesce("units", F.lit(0)))
    before = Window.partitionBy("masterCategory").orderBy("month").rowsBetween(-months, -1)
    found = filled.withColumn("predicted", F.avg("units").over(before)).where(F.col("month") >= F.lit(first))
    return found.select("masterCategory", "month", F.when(F.col("month") < F.lit(ahead), F.col("units")).alias("units"), "predicted")


def sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per category for every month of 2024 and the one after, with the forecast for each."""
    return forecast(monthly_units(spark, tables_dir), FIRST, AHEAD)


SALES_FORECAST_SQL = f"""
WITH {LINES_SQL}, p AS ({kt.PRODUCT_TABLE_SQL}),
u AS (SELECT coalesce("masterCategory", 'Unknown') AS "masterCategory", CAST(date_trunc('month', t) AS DATE) AS month, sum(quantity) AS units
 FROM lines JOIN (SELECT booking_id, {iso_ts('created_at')} AS t FROM b) USING (booking_id) LEFT JOIN p ON p.id = product_id
 WHERE payment_status = 'Success' AND product_id IS NOT NULL AND quantity IS NOT NULL AND item_price IS NOT NULL AND t < DATE '{AHEAD}' GROUP BY ALL),
g AS (SELECT "masterCategory", CAST(m AS DATE) AS month FROM (SELECT DISTINCT "masterCategory" FROM u),
 (SELECT unnest(generate_series(DATE '{FIRST}', DATE '{AHEAD}', INTERVAL 1 MONTH)) AS m))
SELECT "masterCategory", month, CASE WHEN month < DATE '{AHEAD}' THEN CAST(coalesce((SELECT sum(units) FROM u
 WHERE u."masterCategory" = g."masterCategory" AND u.month = g.month), 0) AS BIGINT) END AS units,
 coalesce((SELECT sum(units) FROM u WHERE u."masterCategory" = g."masterCategory" AND u.month < g.month
 AND u.month >= g.month - INTERVAL {MONTHS} MONTH), 0) / {MONTHS} AS predicted FROM g"""
