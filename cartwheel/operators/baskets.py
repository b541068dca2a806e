"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.sales import ORDER_KEYS, orders_view
from cartwheel.session import ensure_checkpoint_dir


def order_baskets(headers: DataFrame, items: DataFrame, revenue_only: bool = False, columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per order with items: ``columns`` of its header and its distinct ``products``, smallest id first."""
    orders = orders_view(headers, revenue_only=revenue_only, columns=["order_date", *columns])
    lines = items.select(*ORDER_KEYS, "product_id").join(orders, ORDER_KEYS)
    baskets = lines.groupBy(*ORDER_KEYS, *columns).agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    return baskets.select(*columns, "products")


def basket_pairs(baskets: DataFrame) -> DataFrame:
    """The result of :func:`products_bought_together` for stored ``baskets``, which are read three times."""
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = baskets.select("products", F.posexplode("products").alias("at", "product_a")).select("product_a", F.explode(later).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders"))
    single = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    for side in "ab":
        pairs = pairs.join(single.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("pair_orders") * F.lit(float(baskets.count())) / expected
    return pairs.select("product_a", "product_b", "pair_orders", "orders_a", "orders_b", lift.alias("lift"))


def products_bought_together(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Every pair of products that shares an order: in how many, in how many each is, and the lift.

    A lift of 2 says that the pair is bought twice as often as if shoppers
    chose both products independently. Pairs are formed within each order and
    added up before they are shuffled, so a product in many orders is no hot
    key.
    """
    ensure_checkpoint_dir(headers.sparkSession)
    return basket_pairs(order_baskets(headers, items, revenue_only=True).checkpoint())
