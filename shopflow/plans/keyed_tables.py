"""Keyed tables derived from the typed feeds.

A feed is a stream of writes in delivery order (``seq``). The keyed table of
an entity keeps, per row key, the last write. Text keys that are null or
empty are not keys; numeric keys that are null are not keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.keyed import key_not_blank, latest_by_key
from shopflow.sources.tables import read_table

# Row key of each feed and whether an empty text key is dropped.
FEED_KEYS = {
    "customer_feed": ("customer_id", False),
    "product_feed": ("id", False),
    "booking_feed": ("booking_id", True),
    "click_feed": ("session_id", True),
}


def keyed_from_feed(feed: DataFrame, key: str, text_key: bool,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Reduce a feed to its keyed table, keeping only ``columns`` (plus key).

    Selecting the needed columns first lets the Parquet scan read only them.
    """
    cols = [c for c in (feed.columns if columns is None else columns) if c not in (key, "seq")]
    df = feed.select("seq", key, *cols)
    df = df.filter(key_not_blank(F.col(key)) if text_key else F.col(key).isNotNull())
    return latest_by_key(df, key, "seq").select(key, *cols)


def keyed_table(spark: SparkSession, tables_dir: str, feed: str,
                columns: Sequence[str] | None = None, key: str | None = None) -> DataFrame:
    """Keyed table of a feed table, by its row key or by another ``key``."""
    default_key, text_key = FEED_KEYS[feed]
    k = key or default_key
    if key is not None:
        text_key = True
    return keyed_from_feed(read_table(spark, tables_dir, feed), k, text_key, columns)


def customer_table(spark, tables_dir, columns=None):
    return keyed_table(spark, tables_dir, "customer_feed", columns)


def product_table(spark, tables_dir, columns=None):
    return keyed_table(spark, tables_dir, "product_feed", columns)


def booking_table(spark, tables_dir, columns=None):
    return keyed_table(spark, tables_dir, "booking_feed", columns)


def session_table(spark, tables_dir, columns=None):
    """Click feed keyed by session: each session keeps its last delivered event."""
    return keyed_table(spark, tables_dir, "click_feed", columns)


def event_table(spark, tables_dir, columns=None):
    """Click feed keyed by event_id: every distinct event is kept."""
    return keyed_table(spark, tables_dir, "click_feed", columns, key="event_id")


# DuckDB text of the same reductions, for checking results.
CUSTOMER_TABLE_SQL = ("SELECT * FROM customer_feed WHERE customer_id IS NOT NULL "
                      "QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1")
PRODUCT_TABLE_SQL = ("SELECT * FROM product_feed WHERE id IS NOT NULL "
                     "QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1")
BOOKING_TABLE_SQL = ("SELECT * FROM booking_feed WHERE booking_id IS NOT NULL AND booking_id <> '' "
                     "QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY seq DESC) = 1")
SESSION_TABLE_SQL = ("SELECT * FROM click_feed WHERE session_id IS NOT NULL AND session_id <> '' "
                     "QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq DESC) = 1")
EVENT_TABLE_SQL = ("SELECT * FROM click_feed WHERE event_id IS NOT NULL AND event_id <> '' "
                   "QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq DESC) = 1")
