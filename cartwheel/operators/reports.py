"""Parameterised revenue reports.

Reports count only revenue-status orders (exact 'PAID', 'SHIPPED',
'DELIVERED') in a window on order_date; id parameters left as ``None`` do not
filter. Product filters select items, not orders: a report limited to a
seller sums only that seller's items and counts the orders having one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import DateLike, day_of, in_window, month_start
from cartwheel.functions.money import exact_ratio, money
from cartwheel.operators.sales import ORDER_KEYS, orders_view, per_order_totals, product_filter, sales_lines


def _period_report(lines: DataFrame, period_col, name: str) -> DataFrame:
    per_order = per_order_totals(lines.withColumn(name, period_col), [name])
    return (
        per_order.groupBy(name)
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("units").cast("bigint").alias("units_sold"),
            money(F.sum("revenue")).alias("revenue"),
        )
        .orderBy(name)
    )


def monthly_revenue_report(
    headers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    from_date: DateLike = "2025-01-01",
    to_date: DateLike = "2025-05-31",
    seller_id: int | None = None,
    brand_id: int | None = None,
    category_id: int | None = None,
    shopper_id: int | None = None,
) -> DataFrame:
    """Distinct orders, units and item revenue per month; months without sales are absent."""
    lines = sales_lines(
        headers, items, products, from_date, to_date,
        seller_id=seller_id, brand_id=brand_id, category_id=category_id, shopper_id=shopper_id,
        product_columns=(),
    )
    return _period_report(lines, month_start("order_date"), "month_start")


def daily_revenue_report(
    headers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    from_date: DateLike,
    to_date: DateLike,
    seller_id: int | None = None,
    brand_id: int | None = None,
    category_id: int | None = None,
) -> DataFrame:
    """As the monthly report, per calendar day; both dates are required."""
    lines = sales_lines(
        headers, items, products, from_date, to_date,
        seller_id=seller_id, brand_id=brand_id, category_id=category_id, product_columns=(),
    )
    return _period_report(lines, day_of("order_date"), "report_date")


def seller_performance_report(
    headers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    from_date: DateLike = "2025-01-01",
    to_date: DateLike = "2025-05-31",
    seller_id: int | None = None,
) -> DataFrame:
    """Per seller: revenue-status orders, shoppers, products sold, units, revenue, revenue per order.

    The product count covers every item of the seller in the window whatever
    its order's status (and whether its order exists); a seller without a
    revenue-status order is left out by the inner join of the two parts.
    """
    lines = sales_lines(
        headers, items, products, from_date, to_date,
        seller_id=seller_id, order_columns=("shopper_id",), product_columns=("seller_id",),
    )
    per_order = lines.groupBy("seller_id", *ORDER_KEYS, "shopper_id").agg(
        F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue")
    )
    sellers = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.countDistinct("shopper_id").alias("customer_count"),
        F.sum("units").cast("bigint").alias("units_sold"),
        money(F.sum("revenue")).alias("revenue"),
    )
    # Copies do not change a set of product ids, so no item de-duplication is needed here.
    window_products = (
        items.filter(in_window("order_date", from_date, to_date))
        .select("product_id")
        .distinct()
        .join(products.filter(product_filter(seller_id=seller_id)).select("product_id", "seller_id"), "product_id")
        .groupBy("seller_id")
        .agg(F.count("product_id").alias("distinct_products_sold"))
    )
    return (
        sellers.join(window_products, "seller_id", "inner")
        .select(
            "seller_id",
            "order_count",
            "customer_count",
            "distinct_products_sold",
            "units_sold",
            "revenue",
            exact_ratio(F.col("revenue"), F.col("order_count")).alias("average_revenue_per_order"),
        )
        .orderBy(F.col("revenue").desc(), "seller_id")
    )


def _ranked_products(lines: DataFrame, group: str, top_n: int | None, rank_name: str) -> DataFrame:
    per_product = lines.groupBy(group, "product_id").agg(
        F.sum("quantity").cast("bigint").alias("quantity_sold"), money(F.sum("subtotal")).alias("revenue")
    )
    # Dense rank with no tie-breaker beyond (units, revenue): equal pairs share a rank.
    w = Window.partitionBy(group).orderBy(F.col("quantity_sold").desc(), F.col("revenue").desc())
    keep = max(top_n if top_n is not None else 1, 1)
    return (
        per_product.withColumn(rank_name, F.dense_rank().over(w).cast("bigint"))
        .filter(F.col(rank_name) <= F.lit(keep))
        .orderBy(group, rank_name, "product_id")
    )


def top_products_per_brand(
    headers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    from_date: DateLike = "2025-01-01",
    to_date: DateLike = "2025-05-31",
    brand_id: int | None = None,
    top_n: int | None = 10,
) -> DataFrame:
    """Best sellers within each brand by units then revenue, ties kept, ranks up to max(top_n, 1)."""
    lines = sales_lines(headers, items, products, from_date, to_date, brand_id=brand_id, product_columns=("brand_id",))
    return _ranked_products(lines, "brand_id", top_n, "rank_in_brand")


def top_products_per_category(
    headers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    from_date: DateLike = "2025-01-01",
    to_date: DateLike = "2025-05-31",
    top_n: int | None = 10,
) -> DataFrame:
    """Best sellers within each product's own category (no roll-up), ties kept."""
    lines = sales_lines(headers, items, products, from_date, to_date, product_columns=("category_id",))
    return _ranked_products(lines, "category_id", top_n, "rank_in_category")


def orders_status_summary(
    headers: DataFrame,
    from_date: DateLike = "2025-01-01",
    to_date: DateLike = "2025-05-31",
    shopper_id: int | None = None,
) -> DataFrame:
    """Order count, amount and share of the count per stored status (untrimmed, case-sensitive)."""
    orders = orders_view(headers, from_date, to_date, windowed=True, shopper_id=shopper_id,
                         columns=["status", "total_amount"])
    per_status = orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("order_count"), money(F.sum("total_amount")).alias("total_amount")
    )
    # One row per distinct stored status: the window total runs over a handful of rows.
    all_orders = F.sum("order_count").over(Window.partitionBy())
    return per_status.select(
        "status",
        "order_count",
        "total_amount",
        exact_ratio(F.col("order_count") * 100, all_orders, precision=7).alias("percentage"),
    ).orderBy(F.col("order_count").desc(), F.col("status").asc_nulls_last())


def brand_category_month_revenue(
    headers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    from_date: DateLike = "2025-01-01",
    to_date: DateLike = "2025-05-31",
) -> DataFrame:
    """Units and revenue by month, brand and category with brand, month and overall subtotals.

    Lines are summed per (month, brand, category) first; one ``rollup`` over
    that short table gives all four levels. ``grouping_id`` names the level, so
    null ids in the data are never mistaken for subtotal rows.
    """
    lines = sales_lines(headers, items, products, from_date, to_date, product_columns=("brand_id", "category_id"))
    rolled = (
        lines.groupBy(month_start("order_date").alias("month"), "brand_id", "category_id")
        .agg(F.sum("quantity").alias("quantity"), F.sum("subtotal").alias("subtotal"))
        .rollup("month", "brand_id", "category_id")
        .agg(
            F.grouping_id("month", "brand_id", "category_id").alias("_gid"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            money(F.sum("subtotal")).alias("revenue"),
        )
    )
    level = (
        F.when(F.col("_gid") == 0, "detail")
        .when(F.col("_gid") == 1, "brand")
        .when(F.col("_gid") == 3, "month")
        .otherwise("all")
    )
    return rolled.select(level.alias("level"), "month", "brand_id", "category_id", "units_sold", "revenue").orderBy(
        F.col("month").asc_nulls_last(), F.col("brand_id").asc_nulls_last(), F.col("category_id").asc_nulls_last()
    )
