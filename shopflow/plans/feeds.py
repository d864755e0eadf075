"""Cleaning jobs over the typed feeds, row by row (no key reduction)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.entities import PRODUCT, TRANSACTIONS
from shopflow.functions.time import parse_iso_timestamp
from shopflow.operators import clean
from shopflow.plans.sql_text import iso_ts
from shopflow.sources.tables import read_table


def normalize_click_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click feed with '', 'null' and 'nan' event metadata turned into nulls."""
    return clean.normalize_null_tokens(read_table(spark, tables_dir, "click_feed"), ["event_metadata"])


def fill_booking_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking promo codes and shipment fees with nulls filled ('' and 0.0)."""
    df = read_table(spark, tables_dir, "booking_feed").select(
        "seq", "booking_id", "promo_code", "shipment_fee")
    return clean.fill_nulls(df, {"promo_code": "", "shipment_fee": 0.0})


def drop_incomplete_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer feed rows with customer_id, gender and birthdate all present."""
    df = read_table(spark, tables_dir, "customer_feed").select("seq", "customer_id", "gender", "birthdate")
    return clean.drop_null_rows(df, ["customer_id", "gender", "birthdate"])


def mask_booking_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking product metadata overwritten with the constant 'metadata'."""
    df = read_table(spark, tables_dir, "booking_feed").select("seq", "booking_id", "product_metadata")
    return clean.mask_column(df, "product_metadata", "metadata")


def booking_wire_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking feed fixed to the 14 wire columns in wire order."""
    return clean.select_expected_columns(read_table(spark, tables_dir, "booking_feed"), TRANSACTIONS.names)


def product_wire_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product feed converted to its wire types: id and year as double."""
    df = read_table(spark, tables_dir, "product_feed")
    return clean.cast_to_schema(df, PRODUCT.wire_schema()).select("seq", *PRODUCT.names)


def booking_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking timestamp texts parsed to UTC timestamps; unreadable gives null."""
    df = read_table(spark, tables_dir, "booking_feed")
    return df.select("seq",
                     parse_iso_timestamp(F.col("created_at")).alias("created_at_ts"),
                     parse_iso_timestamp(F.col("shipment_date_limit")).alias("shipment_date_limit_ts"))


def booking_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count of every booking feed column, repeated deliveries included."""
    return clean.null_profile(read_table(spark, tables_dir, "booking_feed"))


def first_click_deliveries(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` click deliveries in arrival (seq) order.

    A distributed top-n: each partition keeps its first n rows by seq.
    """
    return read_table(spark, tables_dir, "click_feed").orderBy("seq").limit(n)


NORMALIZE_CLICK_METADATA_SQL = (
    "SELECT seq, session_id, event_name, event_time, event_id, traffic_source, "
    "CASE WHEN event_metadata IN ('', 'null', 'nan') THEN NULL ELSE event_metadata END AS event_metadata "
    "FROM click_feed")
FILL_BOOKING_NULLS_SQL = ("SELECT seq, booking_id, coalesce(promo_code, '') AS promo_code, "
                          "coalesce(shipment_fee, 0.0) AS shipment_fee FROM booking_feed")
DROP_INCOMPLETE_CUSTOMERS_SQL = ("SELECT seq, customer_id, gender, birthdate FROM customer_feed "
                                 "WHERE customer_id IS NOT NULL AND gender IS NOT NULL AND birthdate IS NOT NULL")
MASK_BOOKING_METADATA_SQL = "SELECT seq, booking_id, 'metadata' AS product_metadata FROM booking_feed"
BOOKING_WIRE_COLUMNS_SQL = f"SELECT {', '.join(TRANSACTIONS.names)} FROM booking_feed"
PRODUCT_WIRE_TYPES_SQL = ("SELECT seq, CAST(id AS DOUBLE) AS id, gender, masterCategory, subCategory, "
                          "articleType, baseColour, season, CAST(year AS DOUBLE) AS year, usage, "
                          "productDisplayName FROM product_feed")
BOOKING_TIMESTAMPS_SQL = (f"SELECT seq, {iso_ts('created_at')} AS created_at_ts, "
                          f"{iso_ts('shipment_date_limit')} AS shipment_date_limit_ts FROM booking_feed")
BOOKING_NULL_PROFILE_SQL = ("UNPIVOT (SELECT " + ", ".join(
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS {c}" for c in ["seq"] + TRANSACTIONS.names)
    + " FROM booking_feed) ON COLUMNS(*) INTO NAME column_name VALUE null_count")
FIRST_CLICK_DELIVERIES_SQL = "SELECT * FROM click_feed ORDER BY seq LIMIT 1000"
