"""Generating the whole shop data set into a table folder.

Dimensions first (parents before children, each written and read back so
children draw from stored parent ids), then orders, items and back-filled
totals, then the precheck and load profiles.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import generate as gen
from cartwheel.operators import profiles
from cartwheel.plans.layout import backfill_order_totals
from cartwheel.sources import storage
from cartwheel.sources.tables import ShopTables, table_path


@dataclass(frozen=True)
class DatasetSize:
    brands: int = 20
    sellers: int = 25
    shoppers: int = 10_000
    products: int = 2_000
    promotions: int = 10
    promotion_products: int = 100
    orders: int = 5_000_000
    order_days: int = 151
    order_start: dt.date = dt.date(2025, 1, 1)


def write_and_read(spark: SparkSession, df: DataFrame, folder: str, table: str, mode: str = "replace") -> DataFrame:
    """Store generated rows and return the table as stored, under the types it was generated with."""
    path = table_path(folder, table)
    storage.write_table(df, path, mode=mode)
    return spark.read.parquet(path)


def write_categories(spark: SparkSession, folder: str, as_of: dt.datetime, taxonomy=None,
                     seed: int = gen.DEFAULT_SEED) -> DataFrame:
    """Level-1 rows are written first; level-2 parents resolve against them as stored."""
    level1, level2 = gen.category_levels(spark, taxonomy, as_of, seed)
    path = table_path(folder, "categories")
    storage.write_table(level1, path, mode="replace")
    stored = spark.read.parquet(path)
    storage.write_table(gen.resolve_parents(level2, stored), path, mode="append")
    return spark.read.parquet(path)


def generate_synthetic_dataset(spark: SparkSession, folder: str, size: DatasetSize = DatasetSize(),
                               seed: int = gen.DEFAULT_SEED, as_of: dt.datetime = dt.datetime(2025, 6, 1)
                               ) -> DataFrame:
    """Generate every table into ``folder``; returns the stored row count of each table."""
    brands = write_and_read(spark, gen.generate_brands(spark, size.brands, seed, as_of), folder, "brands")
    categories = write_categories(spark, folder, as_of, seed=seed)
    sellers = write_and_read(spark, gen.generate_sellers(spark, size.sellers, seed, as_of), folder, "sellers")
    shoppers = write_and_read(spark, gen.generate_shoppers(spark, size.shoppers, seed, as_of), folder, "shoppers")
    products = write_and_read(
        spark, gen.generate_products(spark, categories, brands, sellers, size.products, seed, as_of), folder, "products"
    )
    promotions = write_and_read(spark, gen.generate_promotions(spark, size.promotions, seed, as_of), folder, "promotions")
    write_and_read(
        spark, gen.generate_promotion_products(spark, promotions, products, size.promotion_products, seed, as_of),
        folder, "promotion_products",
    )
    profiles.precheck_inputs(spark, folder, strict=True)
    staged = table_path(folder, "order_headers_unfilled")
    storage.write_table(gen.generate_orders(spark, shoppers, size.orders, size.order_start, size.order_days), staged)
    orders = spark.read.parquet(staged)
    items = write_and_read(spark, gen.generate_order_items(orders, products), folder, "order_items")
    write_and_read(spark, backfill_order_totals(orders, items), folder, "order_headers")
    return profiles.table_row_counts(ShopTables(spark, folder))
