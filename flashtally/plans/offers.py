"""Demand for titles held against the products that shops list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashtally.operators.history import as_of, open_periods
from flashtally.plans.hits import hit_items
from flashtally.plans.products import LISTED, latest_state, product_history
from flashtally.sources.topics import RECORD_ID
from flashtally.tables import read_table

# Hits meet the states of their title within slots of 10 minutes.
SLOT_US = 600_000_000


def title_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title that was hit, with its hits, its offers and the cheapest of them.

    Offers are listed products whose name is exactly the title. Both sides are
    brought down to one row per title before they meet, so a busy title with many
    offers multiplies nothing.
    """
    demand = hit_items(spark, tables_dir, "topic", "partition", "offset").groupBy("item").agg(
        F.count(F.lit(1)).alias("hits"))
    priced = F.when(F.col("price").isNotNull(), F.struct("price", "id", "shopId"))
    offers = (latest_state(spark, tables_dir).where((F.col("status") == LISTED) & F.col("name").isNotNull())
              .groupBy(F.col("name").alias("item"))
              .agg(F.count(F.lit(1)).alias("offers"), F.min(priced).alias("_best")))
    return demand.join(offers, "item", "left").select(
        "item", "hits", F.coalesce("offers", F.lit(0)).cast("long").alias("offers"),
        F.col("_best.price").alias("lowest_price"), F.col("_best.id").alias("product_id"),
        F.col("_best.shopId").alias("shop_id"))


def price_at_hit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hit with the products that carried its title at that moment, and the cheapest one then listed.

    Later changes of a product never alter the row of an earlier hit.
    """
    spans = product_history(spark, tables_dir).where(F.col("name").isNotNull()).select(
        F.col("name").alias("group"), F.col("id").alias("member"), F.unix_micros("valid_from").alias("since"),
        F.unix_micros("valid_to").alias("until"), F.coalesce(F.col("status") == LISTED, F.lit(False)).alias("counts"),
        F.col("price").alias("value"))
    hits = hit_items(spark, tables_dir, *RECORD_ID).withColumn("_us", F.unix_micros("timestamp"))
    states = open_periods(spans).withColumnRenamed("group", "item")
    stamps = F.unix_micros("timestamp")
    span = read_table(spark, tables_dir, "hit_log").agg(F.min(stamps), F.max(stamps)).first()
    none = lambda column: F.coalesce(column, F.lit(0)).cast("long").alias(column)
    return as_of(hits, states.withColumnsRenamed({"members": "products", "counted": "offers"}), "item", "_us", SLOT_US,
                 (span[0] or 0, span[1] or 0)).select(
        *RECORD_ID, "timestamp", "item", none("products"), none("offers"), F.col("lowest").alias("price"),
        F.col("lowest_member").alias("product_id"))
