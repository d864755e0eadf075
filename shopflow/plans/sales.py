"""Sales reports over bookings and the products, customers and sessions they name.

The product lines of a booking are JSON text in ``product_metadata``. Keys with
a large share of the rows (a heavy buyer, a crawler's session, a best-seller)
are reduced before each shuffle; joins leave the choice between broadcast and
shuffle to adaptive execution, which goes by measured sizes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.json import parse_product_lines
from shopflow.functions.time import parse_iso_timestamp
from shopflow.operators.keyed import key_not_blank
from shopflow.plans import keyed_tables as kt
from shopflow.plans.sql_text import iso_ts
from shopflow.sources.tables import read_table

PAID = "payment_status = 'Success'"
COMPANIONS = 5


def _amount() -> Column:
    return F.coalesce("total_amount", F.lit(0.0))


def customer_purchase_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, amount spent, first and last purchase of every customer.

    Only paid bookings count as purchases. Customers without bookings have
    zeros and no times; unreadable creation times are passed over.
    """
    bookings = kt.booking_table(spark, tables_dir, ["customer_id", "payment_status", "total_amount", "created_at"])
    paid_at = F.when(F.expr(PAID), parse_iso_timestamp(F.col("created_at")))
    bought = bookings.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.count("*").alias("bookings"), F.count_if(F.expr(PAID)).alias("paid"), F.sum(F.when(F.expr(PAID), _amount())).alias("spent"),
        F.min(paid_at).alias("first_paid_at"), F.max(paid_at).alias("last_paid_at"))
    joined = kt.customer_table(spark, tables_dir, []).join(bought, "customer_id", "left")
    return joined.fillna({"bookings": 0, "paid": 0, "spent": 0.0})


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References of bookings to customers, sessions and products that do not exist."""
    bookings = kt.booking_table(spark, tables_dir, ["customer_id", "session_id", "product_metadata"])
    ref = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"))
    products = F.transform(parse_product_lines(F.col("product_metadata")), lambda p: ref("product", p["product_id"]))
    named = F.array(ref("customer", F.col("customer_id")), ref("session", F.col("session_id")))
    every = F.array_distinct(F.concat(named, F.coalesce(products, F.array().cast(bookings.select(products).schema[0].dataType))))
    refs = bookings.select("booking_id", F.inline(every)).where(key_not_blank(F.col("value")))
    known = [read_table(spark, tables_dir, table).select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("value"))
             for kind, table, key in (("customer", "customer_feed", "customer_id"), ("session", "click_feed", "session_id"),
                                      ("product", "product_feed", "id"))]
    known = reduce(DataFrame.unionByName, known).distinct()
    missing = refs.select("kind", "value").distinct().join(known, ["kind", "value"], "left_anti")
    return refs.join(missing, ["kind", "value"], "left_semi").select("booking_id", "kind", "value")


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products most often paid for in the same booking, per product.

    Pairs are counted once, smaller id first, and mirrored afterwards.
    """
    bookings = kt.booking_table(spark, tables_dir, ["payment_status", "product_metadata"]).where(PAID)
    lines = parse_product_lines(F.col("product_metadata"))
    baskets = bookings.select(F.array_sort(F.array_distinct(F.filter(F.transform(lines, lambda p: p["product_id"]),
                                                                   lambda i: i.isNotNull()))).alias("ids"))
    known = read_table(spark, tables_dir, "product_feed").select("id").where("id IS NOT NULL").distinct()
    held = baskets.select(F.explode("ids").alias("id")).groupBy("id").agg(F.count("*").alias("held"))
    pairs = baskets.where(F.size("ids") > 1).select("ids", F.posexplode("ids").alias("at", "a"))
    pairs = pairs.select("a", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.count("*").alias("together"))
    both = F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other_id")),
                   F.struct(F.col("b").alias("id"), F.col("a").alias("other_id")))
    companions = (counted.select("together", F.inline(both)).join(known, "id", "left_semi")
                  .join(known.withColumnRenamed("id", "other_id"), "other_id", "left_semi"))
    order = Window.partitionBy("id").orderBy(F.desc("together"), "other_id")
    best = companions.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= COMPANIONS)
    return best.join(held, "id").select("id", "other_id", "rank", "together", (F.col("together") / F.col("held")).alias("share"))


def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, units and revenue per product category, from the lines of paid bookings.

    A line counts if its product and quantity are whole numbers and its price
    is a number. Unknown products and missing categories are 'Unknown'.
    """
    bookings = kt.booking_table(spark, tables_dir, ["payment_status", "product_metadata"]).where(PAID)
    lines = bookings.select("booking_id", F.inline(parse_product_lines(F.col("product_metadata"))))
    lines = lines.where("product_id IS NOT NULL AND quantity IS NOT NULL AND item_price IS NOT NULL")
    products = kt.product_table(spark, tables_dir, ["masterCategory", "subCategory"]).withColumnRenamed("id", "product_id")
    category = [F.coalesce(c, F.lit("Unknown")).alias(c) for c in ("masterCategory", "subCategory")]
    sold = lines.join(products, "product_id", "left").groupBy(*category, "booking_id").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("item_price")).alias("revenue"))
    return sold.groupBy("masterCategory", "subCategory").agg(
        F.count("*").alias("bookings"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))


def session_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per traffic source: sessions that viewed an item, filled a cart and paid, with revenue.

    A session belongs to the traffic source of its last event.
    """
    clicks = read_table(spark, tables_dir, "click_feed").where(key_not_blank(F.col("session_id")))
    event = F.upper(F.trim("event_name"))
    did = lambda name: F.coalesce(F.max(event == name), F.lit(False))
    sessions = clicks.groupBy("session_id").agg(
        F.coalesce(F.max_by("traffic_source", "seq"), F.lit("Unknown")).alias("traffic_source"),
        did("ITEM_DETAIL").alias("viewed"), did("ADD_TO_CART").alias("carted"))
    paid = kt.booking_table(spark, tables_dir, ["session_id", "payment_status", "total_amount"]).where(PAID)
    paid = paid.groupBy("session_id").agg(F.sum(_amount()).alias("revenue"))
    return sessions.join(paid, "session_id", "left").groupBy("traffic_source").agg(
        F.count("*").alias("sessions"), F.count_if("viewed").alias("viewed"), F.count_if("carted").alias("carted"),
        F.count("revenue").alias("booked"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


# DuckDB text of the same reports, for checking results.
LINES_SQL = (f"b AS ({kt.BOOKING_TABLE_SQL}), e AS (SELECT booking_id, payment_status, unnest(CAST(CASE WHEN json_valid(product_metadata) "
          "AND json_type(product_metadata) = 'ARRAY' THEN product_metadata END AS JSON[])) AS e FROM b), "
          "n AS (SELECT booking_id, payment_status, "
          + ", ".join(f"CASE WHEN json_type(e, '$.{f}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(e ->> '$.{f}' AS DOUBLE) END AS {f}"
                      for f in ("product_id", "quantity", "item_price"))
          + " FROM e), lines AS (SELECT booking_id, payment_status, item_price, "
          + ", ".join(f"CASE WHEN {f} = floor({f}) THEN CAST({f} AS BIGINT) END AS {f}" for f in ("product_id", "quantity")) + " FROM n)")

CUSTOMER_PURCHASE_PROFILE_SQL = f"""
WITH c AS ({kt.CUSTOMER_TABLE_SQL}), b AS ({kt.BOOKING_TABLE_SQL}),
p AS (SELECT *, payment_status IS NOT DISTINCT FROM 'Success' AS ok, {iso_ts('created_at')} AS paid_at FROM b)
SELECT c.customer_id, count(p.booking_id) AS bookings, count(p.booking_id) FILTER (ok) AS paid,
 coalesce(sum(total_amount) FILTER (ok), 0) AS spent, min(paid_at) FILTER (ok) AS first_paid_at, max(paid_at) FILTER (ok) AS last_paid_at
FROM c LEFT JOIN p ON p.customer_id = c.customer_id GROUP BY c.customer_id"""

DANGLING_REFERENCES_SQL = f"""
WITH {LINES_SQL}
SELECT booking_id, 'customer' AS kind, CAST(customer_id AS VARCHAR) AS value FROM b
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL)
UNION ALL SELECT booking_id, 'session', session_id FROM b
WHERE session_id <> '' AND session_id NOT IN (SELECT session_id FROM click_feed WHERE session_id IS NOT NULL)
UNION ALL SELECT DISTINCT booking_id, 'product', CAST(product_id AS VARCHAR) FROM lines
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM product_feed WHERE id IS NOT NULL)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {LINES_SQL}, h AS (SELECT DISTINCT booking_id, product_id AS id FROM lines
 WHERE payment_status = 'Success' AND product_id IN (SELECT id FROM product_feed WHERE id IS NOT NULL)),
t AS (SELECT x.id, y.id AS other_id, count(*) AS together FROM h x JOIN h y ON x.booking_id = y.booking_id AND x.id <> y.id GROUP BY ALL),
r AS (SELECT id, other_id, CAST(row_number() OVER (PARTITION BY id ORDER BY together DESC, other_id) AS INTEGER) AS rank, together FROM t)
SELECT id, other_id, rank, together, together / held AS share
FROM r JOIN (SELECT id, count(*) AS held FROM h GROUP BY id) USING (id) WHERE rank <= {COMPANIONS}"""

SALES_BY_CATEGORY_SQL = f"""
WITH {LINES_SQL}, p AS ({kt.PRODUCT_TABLE_SQL})
SELECT coalesce("masterCategory", 'Unknown') AS "masterCategory", coalesce("subCategory", 'Unknown') AS "subCategory",
 count(DISTINCT booking_id) AS bookings, CAST(sum(quantity) AS BIGINT) AS units, sum(quantity * item_price) AS revenue
FROM lines LEFT JOIN p ON p.id = product_id
WHERE payment_status = 'Success' AND product_id IS NOT NULL AND quantity IS NOT NULL AND item_price IS NOT NULL GROUP BY 1, 2"""

SESSION_CONVERSION_SQL = f"""
WITH s AS (SELECT session_id, coalesce(arg_max_null(traffic_source, seq), 'Unknown') AS traffic_source,
 coalesce(bool_or(upper(trim(event_name)) = 'ITEM_DETAIL'), FALSE) AS v, coalesce(bool_or(upper(trim(event_name)) = 'ADD_TO_CART'), FALSE) AS c
 FROM click_feed WHERE session_id <> '' GROUP BY session_id),
b AS (SELECT session_id, sum(coalesce(total_amount, 0)) AS revenue FROM ({kt.BOOKING_TABLE_SQL}) WHERE payment_status = 'Success' GROUP BY session_id)
SELECT traffic_source, count(*) AS sessions, count(*) FILTER (v) AS viewed, count(*) FILTER (c) AS carted,
 count(revenue) AS booked, coalesce(sum(revenue), 0) AS revenue FROM s LEFT JOIN b USING (session_id) GROUP BY traffic_source"""
