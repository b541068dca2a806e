"""Validation and profiling: the precheck, load profiles and closing data checks.

The checks report; they do not correct. Most count identical repeated rows
once; the load-check counts (``table_row_counts``, ``post_load_profile``)
count stored rows, repeats included, because they check what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.dates import DateLike, month_start
from cartwheel.functions.money import exact_ratio, money
from cartwheel.operators.sales import ORDER_KEYS, items_view, orders_view
from cartwheel.schema import ALL_TABLES
from cartwheel.sources.tables import ShopTables, table_path

PRECHECK_TABLES = ("shoppers", "products", "sellers", "brands", "categories")
PRECHECK_COLUMNS = (
    ("shoppers", "shopper_id"),
    ("products", "product_id"),
    ("products", "seller_id"),
    ("products", "brand_id"),
    ("products", "category_id"),
    ("products", "price"),
    ("sellers", "seller_id"),
    ("brands", "brand_id"),
    ("categories", "category_id"),
)
MIN_PRICED_PRODUCTS = 5

PRECHECK_SCHEMA = T.StructType(
    [T.StructField("check", T.StringType()), T.StructField("passed", T.BooleanType()), T.StructField("detail", T.StringType())]
)


class PrecheckFailed(RuntimeError):
    pass


def precheck_inputs(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Four staged checks: tables readable, columns present, a shopper exists, five priced products.

    A later stage whose inputs are missing fails. With ``strict`` the first
    failing stage raises, naming everything missing in it.
    """
    schemas: dict[str, list[str]] = {}
    for name in PRECHECK_TABLES:
        try:
            schemas[name] = [f.name for f in spark.read.parquet(table_path(folder, name)).schema.fields]
        except Exception:
            pass
    results: list[tuple[str, bool, str]] = []
    missing_tables = [t for t in PRECHECK_TABLES if t not in schemas]
    results.append(
        ("tables_present", not missing_tables,
         "missing tables: " + ", ".join(missing_tables) if missing_tables else "all tables readable")
    )
    missing_cols = [f"{t}.{c}" for t, c in PRECHECK_COLUMNS if c not in schemas.get(t, [])]
    results.append(
        ("columns_present", not missing_cols,
         "missing columns: " + ", ".join(missing_cols) if missing_cols else "all columns present")
    )
    if "shopper_id" in schemas.get("shoppers", []):
        shoppers = spark.read.parquet(table_path(folder, "shoppers")).count()
        results.append(("shoppers_present", shoppers > 0, f"{shoppers} shoppers"))
    else:
        results.append(("shoppers_present", False, "shoppers table or shopper_id column missing"))
    if "price" in schemas.get("products", []):
        priced = spark.read.parquet(table_path(folder, "products")).filter(F.col("price") > 0).count()
        results.append(
            ("priced_products", priced >= MIN_PRICED_PRODUCTS,
             f"{priced} products with price > 0, {MIN_PRICED_PRODUCTS} needed")
        )
    else:
        results.append(("priced_products", False, "products table or price column missing"))
    if strict:
        for check, passed, detail in results:
            if not passed:
                raise PrecheckFailed(f"{check} failed: {detail}")
    return spark.createDataFrame(results, PRECHECK_SCHEMA)


def table_row_counts(tables: ShopTables, names: tuple[str, ...] | None = None) -> DataFrame:
    """Stored rows per table, repeats included."""
    names = names or tuple(s.name for s in ALL_TABLES)
    frames = [tables.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), F.col("row_count").cast("bigint")) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _two_counts(items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row (items, orders) without a cross join: union the two counts and sum."""
    a = items.agg(F.count(F.lit(1)).alias("items")).withColumn("orders", F.lit(0).cast("bigint"))
    b = orders.agg(F.count(F.lit(1)).alias("orders")).withColumn("items", F.lit(0).cast("bigint"))
    return a.unionByName(b).agg(F.sum("items").alias("items"), F.sum("orders").alias("orders"))


def avg_items_per_order(headers: DataFrame, items: DataFrame) -> DataFrame:
    """All distinct items over all distinct orders, rounded once to two places; null with no orders."""
    counts = _two_counts(items_view(items, columns=[]), orders_view(headers, columns=[]))
    return counts.select(exact_ratio(F.col("items"), F.col("orders")).alias("avg_items_per_order"))


def item_group_sizes(items: DataFrame) -> DataFrame:
    return items_view(items, columns=ORDER_KEYS).groupBy(*ORDER_KEYS).agg(F.count(F.lit(1)).alias("n"))


def items_per_order_stats(items: DataFrame) -> DataFrame:
    """Smallest, largest and mean item count over (order_id, order_date) groups of distinct items."""
    return item_group_sizes(items).agg(
        F.min("n").cast("bigint").alias("min_items"),
        F.max("n").cast("bigint").alias("max_items"),
        exact_ratio(F.sum("n"), F.count(F.lit(1))).alias("avg_items"),
    )


def orphan_items(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct items with no header of equal order_id and order_date.

    The anti-join runs first; its shuffle already clusters items on the order
    keys, so removing copies afterwards on (order keys, item id) adds none.
    """
    return items.join(headers.select(*ORDER_KEYS), ORDER_KEYS, "left_anti").dropDuplicates(
        [*ORDER_KEYS, "order_item_id"]
    )


def orphan_order_items(headers: DataFrame, items: DataFrame) -> DataFrame:
    return orphan_items(headers, items).agg(F.count(F.lit(1)).cast("bigint").alias("orphan_order_items"))


def orders_with_item_totals(orders: DataFrame, items: DataFrame, how: str = "left") -> DataFrame:
    """Each (distinct) order with the exact subtotal sum of its distinct items.

    The join on the order keys comes first; item copies are then removed and
    summed in the join's own partitioning, so the item table is shuffled once.
    ``item_total`` is null for an order without items (with ``how='left'``).
    """
    order_cols = [c for c in orders.columns if c not in ORDER_KEYS]
    joined = orders.join(items.select("order_item_id", *ORDER_KEYS, "subtotal"), ORDER_KEYS, how)
    return (
        joined.dropDuplicates([*ORDER_KEYS, "order_item_id"])
        .groupBy(*ORDER_KEYS)
        .agg(*[F.first(c).alias(c) for c in order_cols], F.sum("subtotal").alias("item_total"))
    )


def mismatched_orders(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct orders with items whose non-null stored total differs from the item sum."""
    orders = orders_view(headers, columns=["order_date", "total_amount"])
    return orders_with_item_totals(orders, items, "inner").filter(F.col("total_amount") != F.col("item_total"))


def mismatched_totals(headers: DataFrame, items: DataFrame) -> DataFrame:
    return mismatched_orders(headers, items).agg(F.count(F.lit(1)).cast("bigint").alias("mismatched_totals"))


def monthly_order_distribution(headers: DataFrame, with_value: bool = True) -> DataFrame:
    """Distinct orders and gross stored value per month, any status."""
    orders = orders_view(headers, columns=["order_date", "total_amount"])
    aggs = [F.count(F.lit(1)).alias("orders")]
    if with_value:
        aggs.append(money(F.sum("total_amount")).alias("gross_value"))
    return orders.groupBy(month_start("order_date").alias("month")).agg(*aggs).orderBy("month")


def order_range_profile(headers: DataFrame) -> DataFrame:
    """Extremes of order date and stored total; copies cannot change an extreme."""
    return headers.agg(
        F.min("order_date").alias("min_order_date"),
        F.max("order_date").alias("max_order_date"),
        F.min("total_amount").alias("min_total"),
        F.max("total_amount").alias("max_total"),
    )


def count_orders_in_period(headers: DataFrame, from_date: DateLike = "2025-03-01",
                           to_date: DateLike = "2025-03-31") -> DataFrame:
    """Distinct orders whose order_date is in the window, any status."""
    return orders_view(headers, from_date, to_date, windowed=True, columns=[]).agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count")
    )


def side_by_side(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Columns of several one-row results in one row, without a join.

    Each further result becomes an uncorrelated scalar subquery over a struct
    of its columns, evaluated once.
    """
    cols = [F.col(c) for c in first.columns]
    for i, other in enumerate(others):
        cols.append(other.select(F.struct(*other.columns)).scalar().alias(f"_part{i}"))
    wide = first.select(*cols)
    return wide.select(*first.columns, *[f"_part{i}.*" for i in range(len(others))])


def post_load_profile(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Stored order and item counts, items per order and extremes, in one row."""
    counts = _two_counts(items, headers).select(
        F.col("orders").cast("bigint").alias("order_count"),
        F.col("items").cast("bigint").alias("order_item_count"),
        exact_ratio(F.col("items"), F.col("orders")).alias("avg_items_per_order"),
    )
    return side_by_side(counts, order_range_profile(headers))


def stored_orders_per_month(headers: DataFrame) -> DataFrame:
    """The loader's side output: stored rows per month of order_date."""
    return headers.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders")
    ).orderBy("month")


def final_validation_report(headers: DataFrame, items: DataFrame, month_from: DateLike = "2025-03-01",
                            month_to: DateLike = "2025-03-31") -> DataFrame:
    """The closing checks in one row: counts, item spread, orphans, mismatches and one month's orders."""
    counts = _two_counts(items, headers).select(
        F.col("orders").cast("bigint").alias("order_count"), F.col("items").cast("bigint").alias("order_item_count")
    )
    return side_by_side(
        counts,
        items_per_order_stats(items),
        orphan_order_items(headers, items),
        mismatched_totals(headers, items),
        count_orders_in_period(headers, month_from, month_to).withColumnRenamed("order_count", "march_order_count"),
    )
