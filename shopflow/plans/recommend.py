"""Products a customer may buy next, from what was bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.json import parse_product_lines
from shopflow.plans import keyed_tables as kt
from shopflow.plans.sales import PAID

OFFERS = 5
COMPANIONS = 20
# Best-sellers to choose from, as a multiple of the offers.
SELLERS = 4


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(booking_id, customer_id, product_id) of paid bookings, each product once a booking; only products on offer."""
    bookings = kt.booking_table(spark, tables_dir, ["customer_id", "payment_status", "product_metadata"]).where(PAID)
    lines = bookings.select("booking_id", "customer_id", F.inline(parse_product_lines(F.col("product_metadata"))))
    known = kt.product_table(spark, tables_dir, []).withColumnRenamed("id", "product_id")
    return lines.select("booking_id", "customer_id", "product_id").distinct().join(known, "product_id", "left_semi")


def companions(bought: DataFrame, per_product: int = COMPANIONS) -> DataFrame:
    """(product_id, other_id, weight): the products bought most specifically with each product.

    The weight is the number of common bookings over the root of both products'
    bookings, so that a best-seller is no companion of everything. Pairs come
    from single bookings, which are short, and never from a customer's whole
    history.
    """
    held = bought.groupBy("product_id").agg(F.count("*").alias("held"))
    other = bought.select("booking_id", F.col("product_id").alias("other_id"))
    pairs = bought.join(other, "booking_id").where("product_id <> other_id").groupBy("product_id", "other_id").agg(F.count("*").alias("together"))
    weighed = pairs.join(held, "product_id").join(held.select(F.col("product_id").alias("other_id"), F.col("held").alias("other_held")), "other_id")
    weighed = weighed.withColumn("weight", F.col("together") / F.sqrt(F.col("held") * F.col("other_held")))
    order = Window.partitionBy("product_id").orderBy(F.desc("weight"), "other_id")
    return weighed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_product).select("product_id", "other_id", "weight")


def recommend(bought: DataFrame, customers: DataFrame, offers: int = OFFERS) -> DataFrame:
    """(customer_id, rank, product_id, score): up to ``offers`` products that each customer has not bought.

    Companions of what a customer bought come first, by their summed weights.
    Best-sellers that the customer does not own fill the remaining places with
    score 0, also for customers who bought nothing yet.
    """
    owned = bought.where("customer_id IS NOT NULL").select("customer_id", "product_id").distinct()
    scored = owned.join(companions(bought), "product_id").groupBy("customer_id", F.col("other_id").alias("product_id")).agg(F.sum("weight").alias("score"))
    scored = scored.join(owned, ["customer_id", "product_id"], "left_anti")
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "place", "product_id")
    best = scored.withColumn("place", F.lit(0)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= offers).drop("rank")
    sellers = bought.groupBy("product_id").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "product_id").limit(SELLERS * offers).collect()
    wanting = customers.select("customer_id").distinct().join(best.groupBy("customer_id").count().where(F.col("count") >= offers), "customer_id", "left_anti")
    popular = F.array(*[F.lit(r["product_id"]) for r in sellers]).cast("array<bigint>")
    fill = wanting.select("customer_id", F.posexplode(popular).alias("place", "product_id")).join(owned, ["customer_id", "product_id"], "left_anti")
    fill = fill.join(best, ["customer_id", "product_id"], "left_anti").select("customer_id", "product_id", F.lit(0.0).alias("score"), (F.col("place") + 1).alias("place"))
    ranked = best.unionByName(fill).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= offers)
    return ranked.select("customer_id", "rank", "product_id", "score")


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products to offer to every buyer, learned from all paid bookings."""
    customers = kt.booking_table(spark, tables_dir, ["customer_id"]).where("customer_id IS NOT NULL")
    return recommend(purchases(spark, tables_dir), customers)
