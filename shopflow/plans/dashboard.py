"""Dashboard reports over the keyed tables.

Each report is a pruned scan of one feed, a last-write-wins reduction to the
keyed table, a partial/final aggregation and, for charts, a distributed
top-k. Labels: null counts as 'Unknown', '' is its own label, spelling and
case are kept; ties go to the smaller label. Shares are of the rows shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.time import age_in_year, parse_iso_timestamp, utc_hour, utc_year
from shopflow.operators.distributions import distribution, top_k, value_counts
from shopflow.plans import keyed_tables as kt
from shopflow.plans.sql_text import distribution as dist_sql
from shopflow.plans.sql_text import iso_ts, utc
from shopflow.sources.tables import read_table

AS_OF_YEAR = 2024


# --- totals -----------------------------------------------------------------

def count_keys(table: DataFrame, name: str) -> DataFrame:
    return table.agg(F.count(F.lit(1)).alias(name))


def total_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of products in the keyed product table."""
    return count_keys(kt.product_table(spark, tables_dir, columns=[]), "total_products")


def total_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of customers in the keyed customer table."""
    return count_keys(kt.customer_table(spark, tables_dir, columns=[]), "total_customers")


def total_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of bookings in the keyed booking table, whatever their status."""
    return count_keys(kt.booking_table(spark, tables_dir, columns=[]), "total_transactions")


def dashboard_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three dashboard totals in one row.

    The three counts are stacked and folded into one row by a global
    aggregate, so no join is needed.
    """
    parts = [(0, total_products(spark, tables_dir)), (1, total_customers(spark, tables_dir)),
             (2, total_transactions(spark, tables_dir))]
    stacked = None
    for i, df in parts:
        one = df.select(F.lit(i).alias("i"), F.col(df.columns[0]).alias("n"))
        stacked = one if stacked is None else stacked.unionByName(one)
    return stacked.agg(*[F.max(F.when(F.col("i") == i, F.col("n"))).alias(df.columns[0])
                         for i, df in parts])


TOTAL_PRODUCTS_SQL = f"SELECT CAST(count(*) AS BIGINT) AS total_products FROM ({kt.PRODUCT_TABLE_SQL})"
TOTAL_CUSTOMERS_SQL = f"SELECT CAST(count(*) AS BIGINT) AS total_customers FROM ({kt.CUSTOMER_TABLE_SQL})"
TOTAL_TRANSACTIONS_SQL = f"SELECT CAST(count(*) AS BIGINT) AS total_transactions FROM ({kt.BOOKING_TABLE_SQL})"
DASHBOARD_OVERVIEW_SQL = (
    f"SELECT (SELECT CAST(count(*) AS BIGINT) FROM ({kt.PRODUCT_TABLE_SQL})) AS total_products, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM ({kt.CUSTOMER_TABLE_SQL})) AS total_customers, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM ({kt.BOOKING_TABLE_SQL})) AS total_transactions")


# --- charts -----------------------------------------------------------------

def gender_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top two customer genders with their share of the two."""
    return distribution(kt.customer_table(spark, tables_dir, ["gender"]), "gender", 2)


def master_category_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top four product master categories with their share of the four."""
    return distribution(kt.product_table(spark, tables_dir, ["masterCategory"]), "masterCategory", 4)


def sub_category_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five product sub-categories by number of products."""
    return distribution(kt.product_table(spark, tables_dir, ["subCategory"]), "subCategory", 5,
                        share=False)


def usage_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three product usage values by number of products."""
    return distribution(kt.product_table(spark, tables_dir, ["usage"]), "usage", 3, share=False)


def traffic_source_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top four traffic sources over sessions, each counted once by its last event."""
    return distribution(kt.session_table(spark, tables_dir, ["traffic_source"]), "traffic_source", 4)


def event_name_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five event names over sessions, each session by its last delivered event."""
    return distribution(kt.session_table(spark, tables_dir, ["event_name"]), "event_name", 5)


def event_name_distribution_all_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five event names over all distinct events (keyed by event_id)."""
    return distribution(kt.event_table(spark, tables_dir, ["event_name"]), "event_name", 5)


def device_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top four customer device types with their share of the four."""
    return distribution(kt.customer_table(spark, tables_dir, ["device_type"]), "device_type", 4)


def payment_method_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top four payment methods over bookings with their share of the four."""
    return payment_method_report(kt.booking_table(spark, tables_dir, ["payment_method"]))


def payment_method_report(bookings: DataFrame) -> DataFrame:
    return distribution(bookings, "payment_method", 4)


def value_counts_base_colour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of keyed products per base colour; null colours left out, no limit."""
    return value_counts(kt.product_table(spark, tables_dir, ["baseColour"]), "baseColour",
                        keep_nulls_as_unknown=False)


GENDER_DISTRIBUTION_SQL = dist_sql(kt.CUSTOMER_TABLE_SQL, "gender", 2, True)
MASTER_CATEGORY_DISTRIBUTION_SQL = dist_sql(kt.PRODUCT_TABLE_SQL, "masterCategory", 4, True)
SUB_CATEGORY_DISTRIBUTION_SQL = dist_sql(kt.PRODUCT_TABLE_SQL, "subCategory", 5, False)
USAGE_DISTRIBUTION_SQL = dist_sql(kt.PRODUCT_TABLE_SQL, "usage", 3, False)
TRAFFIC_SOURCE_DISTRIBUTION_SQL = dist_sql(kt.SESSION_TABLE_SQL, "traffic_source", 4, True)
EVENT_NAME_DISTRIBUTION_SQL = dist_sql(kt.SESSION_TABLE_SQL, "event_name", 5, True)
EVENT_NAME_DISTRIBUTION_ALL_EVENTS_SQL = dist_sql(kt.EVENT_TABLE_SQL, "event_name", 5, True)
DEVICE_TYPE_DISTRIBUTION_SQL = dist_sql(kt.CUSTOMER_TABLE_SQL, "device_type", 4, True)
PAYMENT_METHOD_DISTRIBUTION_SQL = dist_sql(kt.BOOKING_TABLE_SQL, "payment_method", 4, True)
BASE_COLOUR_COUNTS_SQL = (f"SELECT baseColour AS label, CAST(count(*) AS BIGINT) AS n "
                          f"FROM ({kt.PRODUCT_TABLE_SQL}) WHERE baseColour IS NOT NULL GROUP BY 1")


# --- ages and time ------------------------------------------------------------

def customer_ages(customers: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    return customers.select("customer_id", age_in_year(F.col("birthdate"), as_of_year).alias("age"))


def age_from_birthdate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyed customer's age in 2024 from the birthdate year; null if unreadable."""
    return customer_ages(kt.customer_table(spark, tables_dir, ["birthdate"]))


def customer_age_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent customer ages in 2024; unreadable birthdates left out."""
    ages = customer_ages(kt.customer_table(spark, tables_dir, ["birthdate"])).filter(
        F.col("age").isNotNull())
    counts = ages.groupBy("age").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, 5, label="age").select("age", "n")


def transactions_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per UTC year of creation, ascending; unreadable dates left out."""
    bookings = kt.booking_table(spark, tables_dir, ["created_at"])
    years = bookings.select(utc_year(parse_iso_timestamp(F.col("created_at"))).alias("year"))
    return (years.filter(F.col("year").isNotNull()).groupBy("year")
                 .agg(F.count(F.lit(1)).alias("n")).orderBy("year"))


def events_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click deliveries per UTC hour of event time; copies of a delivery count once.

    ``count_distinct(seq)`` per hour plans as a two-level aggregation on
    (hour, seq) first, so repeated deliveries collapse map-side.
    """
    clicks = read_table(spark, tables_dir, "click_feed").select("seq", "event_time")
    hours = clicks.select("seq", utc_hour(parse_iso_timestamp(F.col("event_time"))).alias("hour"))
    return (hours.filter(F.col("hour").isNotNull()).groupBy("hour")
                 .agg(F.count_distinct("seq").alias("n")))


_BIRTH_YEAR = f"CASE WHEN {iso_ts('birthdate')} IS NOT NULL THEN CAST(substr(birthdate, 1, 4) AS INTEGER) END"
AGE_FROM_BIRTHDATE_SQL = (f"SELECT customer_id, CAST({AS_OF_YEAR} - ({_BIRTH_YEAR}) AS INTEGER) AS age "
                          f"FROM ({kt.CUSTOMER_TABLE_SQL})")
CUSTOMER_AGE_DISTRIBUTION_SQL = (
    f"SELECT age, n FROM (SELECT CAST({AS_OF_YEAR} - ({_BIRTH_YEAR}) AS INTEGER) AS age, "
    f"CAST(count(*) AS BIGINT) AS n FROM ({kt.CUSTOMER_TABLE_SQL}) GROUP BY 1) "
    f"WHERE age IS NOT NULL ORDER BY n DESC, age ASC LIMIT 5")
TRANSACTIONS_PER_YEAR_SQL = (
    f"SELECT CAST(year({utc(iso_ts('created_at'))}) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n "
    f"FROM ({kt.BOOKING_TABLE_SQL}) WHERE {iso_ts('created_at')} IS NOT NULL GROUP BY 1 ORDER BY 1")
EVENTS_PER_HOUR_SQL = (
    f"SELECT CAST(hour({utc(iso_ts('event_time'))}) AS INTEGER) AS hour, "
    f"CAST(count(DISTINCT seq) AS BIGINT) AS n FROM click_feed "
    f"WHERE {iso_ts('event_time')} IS NOT NULL GROUP BY 1")


# --- all dashboard numbers from keyed tables ---------------------------------------

DASHBOARD_SCHEMA = "report string, label string, n bigint, pct double"


def _as_rows(df: DataFrame, report: str, label: str | None = "label", n: str = "n",
             pct: str | None = None) -> DataFrame:
    return df.select(F.lit(report).alias("report"),
                     (F.col(label).cast("string") if label else F.lit(None).cast("string")).alias("label"),
                     F.col(n).cast("bigint").alias("n"),
                     (F.col(pct) if pct else F.lit(None).cast("double")).alias("pct"))


def dashboard_numbers(customers: DataFrame, products: DataFrame, bookings: DataFrame,
                      sessions: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Every dashboard number as ``(report, label, n, pct)`` rows.

    Inputs are keyed tables (one row per key) with the entities' field
    names. Totals have no label; charts have one row per label shown.
    """
    parts = [
        _as_rows(count_keys(products, "n"), "total_products", None),
        _as_rows(count_keys(customers, "n"), "total_customers", None),
        _as_rows(count_keys(bookings, "n"), "total_transactions", None),
        _as_rows(distribution(customers, "gender", 2), "gender_distribution", pct="pct"),
        _as_rows(distribution(products, "masterCategory", 4), "master_category_distribution", pct="pct"),
        _as_rows(distribution(products, "subCategory", 5, share=False), "sub_category_distribution"),
        _as_rows(distribution(products, "usage", 3, share=False), "usage_distribution"),
        _as_rows(distribution(sessions, "traffic_source", 4), "traffic_source_distribution", pct="pct"),
        _as_rows(distribution(sessions, "event_name", 5), "event_name_distribution", pct="pct"),
        _as_rows(distribution(customers, "device_type", 4), "device_type_distribution", pct="pct"),
        _as_rows(distribution(bookings, "payment_method", 4), "payment_method_distribution", pct="pct"),
    ]
    ages = customer_ages(customers.select("customer_id", "birthdate"), as_of_year).filter(F.col("age").isNotNull())
    parts.append(_as_rows(top_k(ages.groupBy("age").agg(F.count(F.lit(1)).alias("n")), 5, label="age"),
                          "customer_age_distribution", label="age"))
    years = bookings.select(utc_year(parse_iso_timestamp(F.col("created_at"))).alias("year"))
    parts.append(_as_rows(years.filter(F.col("year").isNotNull()).groupBy("year")
                          .agg(F.count(F.lit(1)).alias("n")), "transactions_per_year", label="year"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
