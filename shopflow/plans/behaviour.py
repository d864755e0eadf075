"""Reports on how customers browse, buy, come back and fail to pay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.json import parse_numbers, parse_product_lines
from shopflow.functions.time import parse_iso_timestamp
from shopflow.operators.graph import connected_components
from shopflow.operators.keyed import key_not_blank
from shopflow.operators.once import with_columns_once
from shopflow.plans import keyed_tables as kt
from shopflow.plans.sales import LINES_SQL, PAID
from shopflow.plans.sql_text import iso_ts
from shopflow.sources.tables import read_table

PAUSE_MINUTES = 30


def whole(number: Column) -> Column:
    """A number as bigint; null if it has a fraction or is out of range."""
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that a session put into its cart and never paid for, with quantity and value."""
    clicks = read_table(spark, tables_dir, "click_feed").select("seq", "session_id", "event_name", "event_metadata")
    added = clicks.where((F.upper(F.trim("event_name")) == "ADD_TO_CART") & key_not_blank(F.col("session_id"))).dropDuplicates(["seq"])
    added = with_columns_once(added, {"line": parse_numbers(F.col("event_metadata"), ["product_id", "quantity", "item_price"])})
    lines = added.select("session_id", whole(F.col("line.product_id")).alias("product_id"), whole(F.col("line.quantity")).alias("quantity"),
                         "line.item_price").dropna()
    carts = lines.groupBy("session_id", "product_id").agg(
        F.sum("quantity").alias("quantity"), F.sum(F.col("quantity") * F.col("item_price")).alias("value"))
    paid = kt.booking_table(spark, tables_dir, ["session_id", "payment_status", "product_metadata"]).where(PAID)
    bought = paid.select("session_id", F.inline(parse_product_lines(F.col("product_metadata")))).select("session_id", "product_id")
    return carts.join(bought, ["session_id", "product_id"], "left_anti")


def click_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of every session: clicks without a pause of more than 30 minutes.

    Clicks are sorted per session and day, so that a crawler's session is spread
    over many tasks; only the visits of each day are put in order per session.
    """
    clicks = read_table(spark, tables_dir, "click_feed").where(key_not_blank(F.col("session_id")))
    clicks = with_columns_once(clicks.select("session_id", "seq", "event_name", "event_time"), {"at": parse_iso_timestamp(F.col("event_time"))})
    clicks = clicks.where(F.unix_micros("at") != 0).withColumn("day", F.floor(F.unix_seconds("at") / 86400))
    pause = F.expr(f"INTERVAL {PAUSE_MINUTES} MINUTES")
    order = Window.partitionBy("session_id", "day").orderBy("at", "seq")
    # Redelivered clicks are equal in time and seq, so they follow each other.
    clicks = clicks.withColumns({"before": F.lag("at").over(order), "seq_before": F.lag("seq").over(order)})
    clicks = clicks.where(~F.col("seq").eqNullSafe(F.col("seq_before")))
    clicks = clicks.withColumn("part", F.count_if(F.col("at") > F.col("before") + pause).over(order))
    place = F.struct("at", "seq")
    parts = clicks.groupBy("session_id", "day", "part").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("events"),
        F.min_by("event_name", place).alias("entry"), F.max_by("event_name", place).alias("exit"))
    order = Window.partitionBy("session_id").orderBy("first")
    new = F.col("first.at") > F.lag("last.at").over(order) + pause
    parts = parts.withColumn("new", new).withColumn("visit", F.count_if("new").over(order) + 1)
    return parts.groupBy("session_id", "visit").agg(
        F.min("first.at").alias("started_at"), F.max("last.at").alias("ended_at"), F.sum("events").alias("events"),
        F.min_by("entry", "first").alias("entry_event"), F.max_by("exit", "last").alias("exit_event"))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each month of first purchase buy again in later months."""
    bookings = kt.booking_table(spark, tables_dir, ["customer_id", "payment_status", "created_at"]).where(PAID)
    at = F.to_utc_timestamp(parse_iso_timestamp(F.col("created_at")), F.current_timezone())
    bought = bookings.select("customer_id", F.trunc(at, "month").alias("month")).dropna().distinct()
    firsts = bought.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = firsts.groupBy("cohort").agg(F.count("*").alias("customers"))
    after = F.months_between("month", "cohort").cast("int")
    active = bought.join(firsts, "customer_id").groupBy("cohort", after.alias("months_after")).agg(F.count("*").alias("active"))
    return active.join(sizes, "cohort").select("cohort", "months_after", "customers", "active", (F.col("active") / F.col("customers")).alias("share"))


def failed_payment_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers connected through sessions in which their payments failed.

    Each session links its customers to the smallest of them, so a session that
    many customers share gives one link for each and not one for every pair.
    """
    failed = read_table(spark, tables_dir, "booking_feed").where("payment_status = 'Failed' AND customer_id IS NOT NULL")
    used = failed.where(key_not_blank(F.col("session_id"))).select("customer_id", "session_id").distinct()
    first = used.groupBy("session_id").agg(F.min("customer_id").alias("first"))
    rings = connected_components(used.join(first, "session_id"), "customer_id", "first")
    sizes = rings.groupBy("component").agg(F.count("*").alias("accounts"))
    return rings.join(sizes, "component").select(F.col("node").alias("customer_id"), F.col("component").alias("ring_id"), "accounts")


# DuckDB text of the same reports, for checking results.
_CLICKS = "(SELECT DISTINCT ON (seq) * FROM click_feed)"
_NUMBER = "json_type(m, '$.{0}') IN ('UBIGINT', 'BIGINT', 'DOUBLE')"
ABANDONED_CARTS_SQL = f"""
WITH {LINES_SQL}, c AS (SELECT session_id, CAST(CASE WHEN json_valid(event_metadata) THEN event_metadata END AS JSON) AS m FROM {_CLICKS}
 WHERE upper(trim(event_name)) = 'ADD_TO_CART' AND session_id <> ''),
k AS (SELECT session_id, CAST(m ->> '$.product_id' AS DOUBLE) AS p, CAST(m ->> '$.quantity' AS DOUBLE) AS q, CAST(m ->> '$.item_price' AS DOUBLE) AS price
 FROM c WHERE json_type(m) = 'OBJECT' AND {" AND ".join(_NUMBER.format(f) for f in ("product_id", "quantity", "item_price"))})
SELECT session_id, CAST(p AS BIGINT) AS product_id, CAST(sum(q) AS BIGINT) AS quantity, sum(q * price) AS value FROM k
WHERE p = floor(p) AND q = floor(q) AND NOT EXISTS (SELECT 1 FROM lines JOIN b USING (booking_id)
 WHERE lines.payment_status = 'Success' AND b.session_id = k.session_id AND lines.product_id = p) GROUP BY session_id, p"""

CLICK_VISITS_SQL = f"""
WITH e AS (SELECT session_id, seq, event_name, {iso_ts('event_time')} AS t FROM {_CLICKS} WHERE session_id <> ''),
g AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL {PAUSE_MINUTES} MINUTES, TRUE) AS n FROM e WHERE epoch_us(t) <> 0 WINDOW w AS (PARTITION BY session_id ORDER BY t, seq)),
v AS (SELECT *, count(*) FILTER (n) OVER (PARTITION BY session_id ORDER BY t, seq) AS visit FROM g)
SELECT session_id, visit, min(t) AS started_at, max(t) AS ended_at, count(*) AS events,
 arg_min_null(event_name, (t, seq)) AS entry_event, arg_max_null(event_name, (t, seq)) AS exit_event FROM v GROUP BY session_id, visit"""

CUSTOMER_RETENTION_SQL = f"""
WITH p AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', {iso_ts('created_at')}) AS DATE) AS m FROM ({kt.BOOKING_TABLE_SQL})
 WHERE payment_status = 'Success' AND customer_id IS NOT NULL AND {iso_ts('created_at')} IS NOT NULL),
c AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS cohort FROM p),
s AS (SELECT cohort, count(DISTINCT customer_id) AS customers FROM c GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_after, customers, count(*) AS active, count(*) / customers AS share
FROM c JOIN s USING (cohort) GROUP BY cohort, m, customers"""

FAILED_PAYMENT_RINGS_SQL = """
WITH RECURSIVE f AS (SELECT DISTINCT customer_id AS c, session_id AS s FROM booking_feed
 WHERE payment_status = 'Failed' AND customer_id IS NOT NULL AND session_id <> ''),
l AS (SELECT DISTINCT x.c AS a, y.c AS b FROM f x JOIN f y ON x.s = y.s AND x.c <> y.c),
r AS (SELECT a AS node, a AS reached FROM l UNION SELECT r.node, l.b FROM r JOIN l ON l.a = r.reached),
m AS (SELECT node, min(reached) AS ring FROM r GROUP BY node)
SELECT node AS customer_id, ring AS ring_id, count(*) OVER (PARTITION BY ring) AS accounts FROM m"""
