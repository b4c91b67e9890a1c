"""What stock and orders tell buyers: slow movers, and SKUs that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .features import SERIES


def slow_moving_stock(sales: DataFrame, inventory: DataFrame, days: int = 365) -> DataFrame:
    """When each SKU stocked at a warehouse last sold, and for how many days its stock will last.

    The days of cover assume the net sales of the last ``days`` days before the
    latest order of all. They are null if nothing was sold, or more came back.
    Repeated inventory rows count once.
    """
    stock = inventory.dropna(subset=list(SERIES)).distinct().groupBy(*SERIES).agg(
        F.sum(F.coalesce("current_inventory_quantity", F.lit(0.0))).alias("stock_on_hand"),
        F.sum(F.coalesce("total_value", F.lit(0.0))).alias("stock_value"))
    # One row per series and day, so that the lines are read once for the latest date and the sums.
    daily = cut_lineage(sales.groupBy(*SERIES, "order_date").agg(
        F.sum("order_quantity").alias("quantity"), F.max(F.col("order_quantity") > 0).alias("sold")))
    latest = daily.agg(F.max("order_date")).first()[0]
    recent = F.col("order_date") > F.date_sub(F.lit(latest).cast("date"), days)
    sold = daily.dropna(subset=list(SERIES)).groupBy(*SERIES).agg(
        F.max(F.when(F.col("sold"), F.col("order_date"))).alias("last_sold"),
        F.round(F.sum(F.when(recent, F.col("quantity"))), 6).alias("recently_sold"))
    quantity = F.coalesce("recently_sold", F.lit(0.0))
    return stock.join(sold, list(SERIES), "left").select(
        *SERIES, "stock_on_hand", "stock_value", "last_sold", quantity.alias("sold_last_year"),
        F.when(quantity > 0, days * F.col("stock_on_hand") / quantity).alias("days_of_cover"))


def ordered_together(order_lines: DataFrame) -> DataFrame:
    """Pairs of SKUs that share orders, with their lift: above 1, they do so more often than chance.

    A SKU counts once per order, however many lines name it. Lines without an order
    number belong to no order.
    """
    # Written first: adaptive execution splits a large order across tasks only if nothing but the join needs its rows together.
    baskets = cut_lineage(order_lines.where(F.col("order_number").isNotNull()).select("order_number", "sku_id").distinct())
    all_orders = baskets.agg(F.count_distinct("order_number")).first()[0]
    named = baskets.where(F.col("sku_id").isNotNull())
    orders = cut_lineage(named.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders")))
    first, second = (named.select("order_number", F.col("sku_id").alias(name)) for name in ("sku_a", "sku_b"))
    pairs = (first.join(second, "order_number").where(F.col("sku_a") < F.col("sku_b"))
             .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_together")))
    for name in ("a", "b"):
        pairs = pairs.join(orders.select(F.col("sku_id").alias(f"sku_{name}"), F.col("orders").alias(f"orders_{name}")), f"sku_{name}")
    lift = F.col("orders_together").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("sku_a", "sku_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
