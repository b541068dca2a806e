"""A small hand-computed shop: six orders around the March 2025 boundaries.

Every row here is made up for the tests.

Products are (product_id, seller_id, brand_id, category_id, price); orders carry
their items as (product_id, quantity). The expected figures in the tests were
worked out by hand from these rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schema import ORDER_HEADERS, ORDER_ITEMS, PRODUCTS, SELLERS
from cartwheel.sources.tables import ShopTables

D = Decimal
T = dt.datetime

PRODUCTS_ROWS = [
    (1, 1, 1, 1, D("10.00")),
    (2, 1, 1, 2, D("10.00")),
    (3, 2, 1, 1, D("5.00")),
    (4, 2, 2, 2, D("7.25")),
    (5, 1, 2, 1, D("3.00")),
]

ORDERS = [
    # order_id, shopper_id, order_date, status, items, total_amount
    (1, 1, T(2025, 2, 28, 23, 59, 59), "PAID", [(1, 1), (3, 2)], D("20.00")),
    (2, 1, T(2025, 3, 1, 0, 0, 0), "DELIVERED", [(1, 2), (2, 2), (3, 1)], D("45.00")),
    (3, 2, T(2025, 3, 31, 23, 59, 59), "SHIPPED", [(3, 1), (4, 1)], D("12.25")),
    (4, 2, T(2025, 3, 15, 12, 0, 0), "CANCELLED", [(4, 2), (5, 5)], D("29.50")),
    (5, 3, T(2025, 4, 1, 0, 0, 0), "PLACED", [(1, 1), (2, 1)], D("20.00")),
    (6, 3, T(2025, 6, 1, 0, 0, 0), "PAID", [(1, 4), (3, 1)], D("45.00")),
]


def product_rows(keep: int | None = None) -> list[tuple]:
    rows = []
    for pid, sid, bid, cid, price in PRODUCTS_ROWS[:keep]:
        rows.append((pid, f"Product {pid}", cid, bid, sid, price, price, 10, D("4.0"), T(2024, 1, 1), True))
    return rows


def header_rows(orders=ORDERS) -> list[tuple]:
    return [(oid, sid, when, status, total, when) for oid, sid, when, status, _, total in orders]


def item_rows(orders=ORDERS) -> list[tuple]:
    prices = {p[0]: p[4] for p in PRODUCTS_ROWS}
    rows = []
    for oid, _, when, _, items, _ in orders:
        for k, (pid, qty) in enumerate(items, start=1):
            rows.append((oid * 10 + k, oid, pid, when, qty, prices[pid], prices[pid] * qty, when))
    return rows


def seller_rows() -> list[tuple]:
    return [(1, "Seller 1", dt.date(2024, 1, 1), "Official", D("4.5"), "Vietnam"),
            (2, "Seller 2", dt.date(2024, 1, 1), "Marketplace", D("4.0"), "Vietnam")]


def shop(spark: SparkSession, headers: list[tuple] | None = None, items: list[tuple] | None = None,
         products: list[tuple] | None = None) -> ShopTables:
    frames: dict[str, DataFrame] = {
        "order_headers": spark.createDataFrame(headers if headers is not None else header_rows(), ORDER_HEADERS.schema),
        "order_items": spark.createDataFrame(items if items is not None else item_rows(), ORDER_ITEMS.schema),
        "products": spark.createDataFrame(products if products is not None else product_rows(), PRODUCTS.schema),
        "sellers": spark.createDataFrame(seller_rows(), SELLERS.schema),
    }
    return ShopTables(spark, "unused", frames)
