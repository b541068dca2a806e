"""The eight analytical queries: revenue, seller and product look-ups and rankings.

Each takes DataFrames and parameters and returns a lazy DataFrame. Money
sums are exact ``decimal(18,2)``; counts and unit sums are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import DateLike, in_window, month_start
from cartwheel.functions.money import money
from cartwheel.operators.sales import ORDER_KEYS, items_view, orders_view, per_order_totals, sales_lines

ORDER_COLUMNS = ["order_id", "shopper_id", "order_date", "status", "total_amount"]


def lowest_id(df: DataFrame, column: str) -> Column:
    """The smallest id of a (catalogue) table, as a literal.

    Resolving it first lets the fact scan push an equality filter on a
    literal into Parquet, so clustered copies skip row groups by min/max.
    """
    value = df.agg(F.min(column)).first()[0]
    return F.lit(value).cast("bigint")


def revenue_per_month(headers: DataFrame) -> DataFrame:
    """Sum of stored order totals per month over revenue-status orders, all time."""
    orders = orders_view(headers, revenue_only=True, columns=["order_date", "total_amount"])
    return (
        orders.groupBy(month_start("order_date").alias("month"))
        .agg(money(F.sum("total_amount")).alias("total_revenue"))
        .orderBy("month")
    )


def orders_by_seller(
    headers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    sellers: DataFrame | None = None,
    from_date: DateLike = "2025-03-01",
    to_date: DateLike = "2025-03-31",
    seller_id: int | None = None,
) -> DataFrame:
    """Distinct orders in the window with at least one item of the seller's products, any status.

    A left-semi join replaces join-then-DISTINCT: each order is emitted once
    however many of its items match, and no item columns are carried.
    """
    sid = F.lit(seller_id) if seller_id is not None else lowest_id(sellers, "seller_id")
    seller_products = products.filter(F.col("seller_id") == sid).select("product_id")
    # Existence only: item copies cannot change the answer, so items are not de-duplicated.
    seller_items = items.filter(in_window("order_date", from_date, to_date)).join(
        seller_products, "product_id", "left_semi"
    )
    orders = orders_view(headers, from_date, to_date, windowed=True, columns=ORDER_COLUMNS)
    return (
        orders.join(seller_items.select(*ORDER_KEYS), ORDER_KEYS, "left_semi")
        .select(*ORDER_COLUMNS)
        .orderBy("order_date", "order_id")
    )


def items_by_product(items: DataFrame, products: DataFrame | None = None, product_id: int | None = None,
                     all_columns: bool = False) -> DataFrame:
    """Every distinct item of one product (default: the lowest product id), any status or date."""
    pid = F.lit(product_id) if product_id is not None else lowest_id(products, "product_id")
    cols = (
        list(items.columns)
        if all_columns
        else ["order_item_id", "order_id", "order_date", "quantity", "unit_price", "subtotal"]
    )
    return items_view(items.filter(F.col("product_id") == pid), columns=cols).select(*cols)


def highest_value_order(headers: DataFrame, n: int = 1) -> DataFrame:
    """The n orders with the largest stored total, ties by lower order id, null totals last.

    Copies collapse on two narrow columns before the shuffle and only the best
    ``n`` (total, id) pairs are kept; the other columns are then fetched for
    those orders.
    """
    if n <= 0:
        return headers.select(*ORDER_COLUMNS).limit(0)
    rank = [F.col("total_amount").desc_nulls_last(), F.col("order_id").asc()]
    best = headers.select("order_id", "total_amount").distinct().orderBy(*rank).limit(n)
    rows = headers.select(*ORDER_COLUMNS).join(best.select("order_id"), "order_id", "left_semi")
    return rows.select(*ORDER_COLUMNS).dropDuplicates(["order_id"]).orderBy(*rank).limit(n)


def top_products_by_quantity(items: DataFrame, n: int = 20) -> DataFrame:
    """The n products with the most units over all distinct items, ties by lower product id."""
    lines = items_view(items, columns=["product_id", "quantity"])
    return (
        lines.groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("quantity_sold"))
        .orderBy(F.col("quantity_sold").desc(), F.col("product_id").asc())
        .limit(n)
    )


def seller_sales_in_period(
    headers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    from_date: DateLike = "2025-03-01",
    to_date: DateLike = "2025-03-31",
) -> DataFrame:
    """Distinct orders, units and item revenue per seller in the window, any status."""
    lines = sales_lines(headers, items, products, from_date, to_date, revenue_only=False,
                        product_columns=("seller_id",))
    # Two stages: (seller, order) first, then seller; the distinct count needs no Expand.
    per_order = per_order_totals(lines, ["seller_id"])
    return (
        per_order.groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("units").cast("bigint").alias("units_sold"),
            money(F.sum("revenue")).alias("revenue"),
        )
        .orderBy(F.col("revenue").desc(), "seller_id")
    )


def product_revenue_per_month(items: DataFrame, from_date: DateLike = None, to_date: DateLike = None) -> DataFrame:
    """Item revenue per month and product on the item's own order_date, any status.

    With both dates the items are limited to the window; otherwise all count.
    """
    windowed = from_date is not None or to_date is not None
    lines = items_view(items, from_date, to_date, windowed=windowed, columns=["order_date", "product_id", "subtotal"])
    return (
        lines.groupBy(month_start("order_date").alias("month"), "product_id")
        .agg(money(F.sum("subtotal")).alias("revenue"))
        .orderBy("month", F.col("revenue").desc(), "product_id")
    )


def products_sold_per_seller(items: DataFrame, products: DataFrame) -> DataFrame:
    """All-time distinct products, units and item revenue per seller, any status.

    Items are aggregated per product before the join, so the join sees one
    row per product instead of one per item.
    """
    per_product = items_view(items, columns=["product_id", "quantity", "subtotal"]).groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue")
    )
    return (
        per_product.join(products.select("product_id", "seller_id"), "product_id")
        .groupBy("seller_id")
        .agg(
            F.count("product_id").alias("distinct_products_sold"),
            F.sum("units").cast("bigint").alias("units_sold"),
            money(F.sum("revenue")).alias("revenue"),
        )
        .orderBy(F.col("revenue").desc(), "seller_id")
    )
