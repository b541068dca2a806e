"""Layout jobs for the fact tables: monthly partitions, lookup clustering and total back-fill.

Each writes new table folders and leaves its input untouched, so readers of
the old copy are never disturbed and a failed write changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.money import money
from cartwheel.operators.profiles import orders_with_item_totals
from cartwheel.operators.sales import ORDER_KEYS
from cartwheel.sources import storage
from cartwheel.sources.tables import ShopTables, distinct_rows, table_path

FACT_TABLES = ("order_headers", "order_items")


def partition_facts_by_month(
    tables: ShopTables,
    folder: str,
    first_month: str = storage.DEFAULT_FIRST_MONTH,
    last_month: str = storage.DEFAULT_LAST_MONTH,
) -> dict[str, int]:
    """Copy both fact tables, every stored row, into monthly partitions under ``folder``."""
    return {
        name: storage.partition_by_month(tables.table(name), table_path(folder, name), first_month, last_month)
        for name in FACT_TABLES
    }


def partition_row_counts(spark: SparkSession, tables: ShopTables, folder: str, table: str = "order_headers",
                         first_month: str = storage.DEFAULT_FIRST_MONTH,
                         last_month: str = storage.DEFAULT_LAST_MONTH) -> DataFrame:
    """Rows per non-empty monthly partition of one fact table, named '<table>_YYYY_MM' or '<table>_default'."""
    path = table_path(folder, table)
    if not storage.path_exists(spark, path):
        storage.partition_by_month(tables.table(table), path, first_month, last_month)
    copy = spark.read.parquet(path)
    return (
        copy.groupBy("order_month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(storage.partition_names(copy, table).alias("partition_name"), "row_count")
        .orderBy("partition_name")
    )


def cluster_facts_for_lookup(tables: ShopTables, folder: str) -> dict[str, int]:
    """Rewrite the facts for lookups: items by (product_id, order_id), headers by (status, total_amount).

    Bloom filters on the order keys serve order look-ups on both copies.
    Column statistics of each copy are written beside it.
    """
    spark = tables.spark
    written = {
        "order_items": storage.cluster_table(tables.order_items, table_path(folder, "order_items"),
                                             ["product_id", "order_id"], bloom_columns=["order_id", "order_item_id"]),
        "order_headers": storage.cluster_table(tables.order_headers, table_path(folder, "order_headers"),
                                               ["status", "total_amount"], bloom_columns=["order_id"]),
    }
    stat_columns = {
        "order_items": ["product_id", "order_id", "order_date"],
        "order_headers": ["status", "total_amount", "order_id", "order_date"],
    }
    for name, cols in stat_columns.items():
        copy = spark.read.parquet(table_path(folder, name))
        storage.write_table(storage.table_statistics(copy, cols), os.path.join(folder, f"{name}_stats.parquet"))
    return written


def backfill_order_totals(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct orders with total_amount set to their exact item subtotal sum.

    Orders without items keep their stored total, null included. A sum that
    does not fit ``decimal(12,2)`` raises (ANSI cast), never truncates.
    """
    orders = distinct_rows(headers, key=ORDER_KEYS)
    joined = orders_with_item_totals(orders, items, "left")
    return joined.select(
        "order_id",
        "shopper_id",
        "order_date",
        "status",
        F.when(F.col("item_total").isNotNull(), money("item_total", 12)).otherwise(F.col("total_amount"))
        .alias("total_amount"),
        "created_at",
    )


def write_backfilled_orders(tables: ShopTables, path: str) -> int:
    """Write the back-filled orders as a new table version; the input stays readable throughout."""
    return storage.write_table(backfill_order_totals(tables.order_headers, tables.order_items), path)
