"""Building blocks shared by the sales queries.

Every sales figure comes from items joined to their order on both
``order_id`` and ``order_date`` and to their product on ``product_id``.
Filters are applied before de-duplication (copies are identical, so the
result is the same) so that they reach the Parquet scan, and the window
predicate is applied to both fact tables so each side is pruned.

Joins are left to Spark's planner: the product catalogue is broadcast when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive
execution converts a shuffled join at run time when a side turns out small);
otherwise the join shuffles, with adaptive skew splitting for hot products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import DateLike, in_window
from cartwheel.functions.status import is_revenue_status
from cartwheel.schema import ORDER_HEADERS, ORDER_ITEMS
from cartwheel.sources.tables import distinct_rows

ORDER_KEYS = ["order_id", "order_date"]


def orders_view(
    headers: DataFrame,
    from_date: DateLike = None,
    to_date: DateLike = None,
    *,
    windowed: bool = False,
    revenue_only: bool = False,
    shopper_id: int | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Distinct order headers, optionally restricted to a window, revenue statuses and a shopper."""
    df = headers
    if windowed:
        df = df.filter(in_window("order_date", from_date, to_date))
    if revenue_only:
        df = df.filter(is_revenue_status("status"))
    if shopper_id is not None:
        df = df.filter(F.col("shopper_id") == F.lit(shopper_id))
    if columns is not None:
        df = df.select(*dict.fromkeys(["order_id", *columns]))
    # Copies are removed on order_id alone. The item join then shuffles the
    # distinct headers on (order_id, order_date) itself, so both join inputs are
    # plain shuffles, which is what lets adaptive execution split a hot order.
    return distinct_rows(df, ORDER_HEADERS)


def items_view(
    items: DataFrame,
    from_date: DateLike = None,
    to_date: DateLike = None,
    *,
    windowed: bool = False,
    columns: list[str] | None = None,
) -> DataFrame:
    """Distinct order items, optionally restricted to a window on their own order_date."""
    df = items
    if windowed:
        df = df.filter(in_window("order_date", from_date, to_date))
    if columns is not None:
        df = df.select(*dict.fromkeys(["order_item_id", *columns]))
    return distinct_rows(df, ORDER_ITEMS)


def product_filter(
    seller_id: int | None = None, brand_id: int | None = None, category_id: int | None = None
) -> Column:
    """Exact id filters on the product; ``None`` means no filter (0 is a real id)."""
    cond = F.lit(True)
    for name, value in (("seller_id", seller_id), ("brand_id", brand_id), ("category_id", category_id)):
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    return cond


def sales_lines(
    headers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    from_date: DateLike = None,
    to_date: DateLike = None,
    *,
    windowed: bool = True,
    revenue_only: bool = True,
    seller_id: int | None = None,
    brand_id: int | None = None,
    category_id: int | None = None,
    shopper_id: int | None = None,
    order_columns: tuple[str, ...] = (),
    product_columns: tuple[str, ...] = ("seller_id", "brand_id", "category_id"),
) -> DataFrame:
    """Distinct items joined to their order (both keys) and to an existing product.

    Columns: order_id, order_date, product_id, quantity, subtotal, the
    requested order columns and the requested product columns.
    """
    orders = orders_view(
        headers,
        from_date,
        to_date,
        windowed=windowed,
        revenue_only=revenue_only,
        shopper_id=shopper_id,
        columns=["order_date", *order_columns],
    )
    lines = items.filter(in_window("order_date", from_date, to_date)) if windowed else items
    lines = lines.select("order_item_id", *ORDER_KEYS, "product_id", "quantity", "subtotal")
    prods = products.filter(product_filter(seller_id, brand_id, category_id)).select(
        "product_id", *dict.fromkeys(product_columns)
    )
    # Items meet their orders before item copies are removed: a shuffled join
    # already clusters items on the order keys, so de-duplicating on (order
    # keys, item id) afterwards needs no second shuffle of the item table.
    return (
        lines.join(orders, ORDER_KEYS, "inner")
        .join(prods, "product_id", "inner")
        .dropDuplicates([*ORDER_KEYS, "order_item_id"])
        .select("order_id", "order_date", "product_id", "quantity", "subtotal", *order_columns, *dict.fromkeys(product_columns))
    )


def per_order_totals(lines: DataFrame, group: list[str]) -> DataFrame:
    """Units and revenue per (group, order): the first of two aggregation stages.

    Grouping on the order keys keeps the join's partitioning, so this stage
    needs no new shuffle; the next stage aggregates the much smaller result.
    """
    return lines.groupBy(*group, *ORDER_KEYS).agg(
        F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue")
    )
