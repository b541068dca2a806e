"""Runnable jobs: one function per query, taking a session and a table folder.

Each job reads the shop's tables from ``data_dir`` (``<table>.parquet`` per
table), applies the operator with its standard parameters and returns a lazy
DataFrame. Jobs that write tables put them in a fresh folder under the
cluster's shared ``spark.checkpoint.dir`` and return what they read back.
Queries and reports with ``**parameters`` pass them to their operator, such as
``from_date``, ``to_date``, ``seller_id`` or ``n``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import (
    approx, audits, baskets, demand, fulfilment, hierarchy, insights, numbering, profiles, queries,
    recommendations, reports, shopper_groups,
)
from cartwheel.operators import generate as gen
from cartwheel.plans import generation, layout, loading, refresh, report_requests
from cartwheel.session import fresh_dir
from cartwheel.sources import storage
from cartwheel.sources.tables import ShopTables, table_path


def _t(spark: SparkSession, data_dir: str) -> ShopTables:
    return ShopTables(spark, data_dir)


# Analytical queries -------------------------------------------------------


def revenue_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of stored order totals per month over revenue-status orders, all time."""
    return queries.revenue_per_month(_t(spark, data_dir).order_headers)


def orders_by_seller(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Distinct orders in the window with at least one item of the seller's products, any status."""
    t = _t(spark, data_dir)
    return queries.orders_by_seller(t.order_headers, t.order_items, t.products, t.sellers, **parameters)


def items_by_product(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Every distinct item of one product (default: the lowest product id), any status or date."""
    t = _t(spark, data_dir)
    return queries.items_by_product(t.order_items, t.products, **parameters)


def highest_value_order(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """The n orders with the largest stored total, ties by lower order id, null totals last."""
    return queries.highest_value_order(_t(spark, data_dir).order_headers, **parameters)


def top_products_by_quantity(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """The n products with the most units over all distinct items, ties by lower product id."""
    return queries.top_products_by_quantity(_t(spark, data_dir).order_items, **parameters)


def seller_sales_in_period(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Distinct orders, units and item revenue per seller in the window, any status."""
    t = _t(spark, data_dir)
    return queries.seller_sales_in_period(t.order_headers, t.order_items, t.products, **parameters)


def product_revenue_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item revenue per month and product on the item's own order_date, any status."""
    return queries.product_revenue_per_month(_t(spark, data_dir).order_items)


def products_sold_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time distinct products, units and item revenue per seller, any status."""
    t = _t(spark, data_dir)
    return queries.products_sold_per_seller(t.order_items, t.products)


# Reports --------------------------------------------------------------------


def monthly_revenue_report(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Distinct orders, units and item revenue per month; months without sales are absent."""
    t = _t(spark, data_dir)
    return reports.monthly_revenue_report(t.order_headers, t.order_items, t.products, **parameters)


def daily_revenue_report(spark: SparkSession, data_dir: str, from_date: str = "2025-01-01", to_date: str = "2025-05-31",
                         **parameters) -> DataFrame:
    """As the monthly report, per calendar day; both dates are required."""
    t = _t(spark, data_dir)
    return reports.daily_revenue_report(t.order_headers, t.order_items, t.products, from_date, to_date, **parameters)


def seller_performance_report(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Per seller: revenue-status orders, shoppers, products sold, units, revenue, revenue per order."""
    t = _t(spark, data_dir)
    return reports.seller_performance_report(t.order_headers, t.order_items, t.products, **parameters)


def top_products_per_brand(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Best sellers within each brand by units then revenue, ties kept, ranks up to max(top_n, 1)."""
    t = _t(spark, data_dir)
    return reports.top_products_per_brand(t.order_headers, t.order_items, t.products, **parameters)


def top_products_per_category(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Best sellers within each product's own category (no roll-up), ties kept."""
    t = _t(spark, data_dir)
    return reports.top_products_per_category(t.order_headers, t.order_items, t.products, **parameters)


def orders_status_summary(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Order count, amount and share of the count per stored status (untrimmed, case-sensitive)."""
    return reports.orders_status_summary(_t(spark, data_dir).order_headers, **parameters)


def brand_category_month_revenue(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Units and revenue by month, brand and category with brand, month and overall subtotals."""
    t = _t(spark, data_dir)
    return reports.brand_category_month_revenue(t.order_headers, t.order_items, t.products, **parameters)


# Validation and profiles ------------------------------------------------------


def precheck_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four staged checks: tables readable, columns present, a shopper exists, five priced products."""
    return profiles.precheck_inputs(spark, data_dir)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows per table, repeats included."""
    return profiles.table_row_counts(_t(spark, data_dir))


def avg_items_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct items over all distinct orders, rounded once to two places; null with no orders."""
    t = _t(spark, data_dir)
    return profiles.avg_items_per_order(t.order_headers, t.order_items)


def items_per_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest, largest and mean item count over (order_id, order_date) groups of distinct items."""
    return profiles.items_per_order_stats(_t(spark, data_dir).order_items)


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return profiles.orphan_order_items(t.order_headers, t.order_items)


def mismatched_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return profiles.mismatched_totals(t.order_headers, t.order_items)


def monthly_order_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and gross stored value per month, any status."""
    return profiles.monthly_order_distribution(_t(spark, data_dir).order_headers)


def order_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extremes of order date and stored total; copies cannot change an extreme."""
    return profiles.order_range_profile(_t(spark, data_dir).order_headers)


def count_orders_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted on a month-partitioned copy, reading only the partitions the window touches."""
    t = _t(spark, data_dir)
    copy = os.path.join(fresh_dir(spark, "count-orders"), "order_headers.parquet")
    storage.partition_by_month(t.order_headers, copy)
    frm, to = "2025-03-01", "2025-03-31"
    return profiles.count_orders_in_period(storage.read_month_window(spark, copy, frm, to), frm, to)


def post_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closing load profile; table statistics and orders per month are written as side outputs."""
    t = _t(spark, data_dir)
    side = fresh_dir(spark, "post-load-profile")
    storage.write_table(profiles.stored_orders_per_month(t.order_headers), os.path.join(side, "orders_per_month.parquet"))
    for name, cols in (("order_headers", ["order_id", "order_date", "total_amount"]),
                       ("order_items", ["order_item_id", "order_id", "product_id", "order_date"])):
        storage.write_table(storage.table_statistics(t.table(name), cols), os.path.join(side, f"{name}_stats.parquet"))
    return profiles.post_load_profile(t.order_headers, t.order_items)


def final_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closing checks; orders per month and the lowest product's items are written as side outputs."""
    t = _t(spark, data_dir)
    side = fresh_dir(spark, "final-validation")
    storage.write_table(profiles.monthly_order_distribution(t.order_headers),
                        os.path.join(side, "orders_per_month.parquet"))
    storage.write_table(queries.items_by_product(t.order_items, t.products, all_columns=True),
                        os.path.join(side, "lowest_product_items.parquet"))
    return profiles.final_validation_report(t.order_headers, t.order_items)


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per monthly partition of the order headers after partitioning them by month."""
    return layout.partition_row_counts(spark, _t(spark, data_dir), fresh_dir(spark, "partition-counts"),
                                       "order_headers")


# Constraint audits ------------------------------------------------------------


def check_row_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each NOT NULL, length and CHECK rule, counting identical repeated rows once."""
    return audits.check_row_constraints(_t(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one stored row, per primary or unique key; null parts are ignored."""
    return audits.check_unique_keys(_t(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct child rows with no parent, per reference; a reference with a null part passes."""
    return audits.check_foreign_keys(_t(spark, data_dir))


# Insights ---------------------------------------------------------------------


def revenue_reconciliation_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, revenue from stored totals against revenue from item subtotals for revenue-status orders."""
    t = _t(spark, data_dir)
    return insights.revenue_reconciliation_by_month(t.order_headers, t.order_items)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per seller: products listed and sold, units, revenue, and cancelled or returned units."""
    t = _t(spark, data_dir)
    return insights.seller_scorecard(t.sellers, t.products, t.order_items, t.order_headers)


def shopper_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper who ordered: orders, revenue-status orders, amount spent on them, first and last order."""
    t = _t(spark, data_dir)
    return insights.shopper_order_summary(t.order_headers, t.shoppers)


def promotion_window_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue-status sales of each promoted product within its promotion's dates, inclusive."""
    t = _t(spark, data_dir)
    return insights.promotion_window_sales(t.promotions, t.promotion_products, t.order_headers, t.order_items)


def status_mix_by_seller_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and item revenue per seller, month and stored status (null its own group)."""
    t = _t(spark, data_dir)
    return insights.status_mix_by_seller_month(t.order_headers, t.order_items, t.products)


def shopper_monthly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers by month of first paid order, and how many order again in each later month."""
    return insights.shopper_monthly_cohorts(_t(spark, data_dir).order_headers)


def hourly_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue-status orders by ISO weekday (1 = Monday) and hour of the stored order time."""
    return insights.hourly_order_profile(_t(spark, data_dir).order_headers)


def duplicate_email_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses shared by two or more shoppers once surrounding spaces and case are ignored."""
    return insights.duplicate_email_report(_t(spark, data_dir).shoppers)


def late_item_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: items, items recorded over a day late, items recorded before their order, longest delay."""
    return insights.late_item_report(_t(spark, data_dir).order_items)


def price_drift_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, distinct items sold at a unit price other than the list price."""
    t = _t(spark, data_dir)
    return insights.price_drift_items(t.order_items, t.products)


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, distinct orders with no item on (order_id, order_date), and the totals they carry."""
    t = _t(spark, data_dir)
    return insights.orders_without_items(t.order_headers, t.order_items)


def status_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored statuses outside the declared six, with the declared value each matches once trimmed and upper-cased."""
    return insights.status_spelling_report(_t(spark, data_dir).order_headers)


# Category tree ----------------------------------------------------------------


def category_ancestor_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root, depth, readable path from the root down, and whether the chain was broken."""
    return hierarchy.category_ancestor_paths(_t(spark, data_dir).categories)


def category_rollup_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue-status units and revenue per category, own and including all descendants."""
    t = _t(spark, data_dir)
    return hierarchy.category_rollup_revenue(t.categories, t.products, t.order_items, t.order_headers)


# Approximate aggregates -------------------------------------------------------


def approx_distinct_shoppers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct shoppers with a revenue-status order per month; copies cannot change it."""
    return approx.approx_distinct_shoppers_per_month(_t(spark, data_dir).order_headers)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products carrying at least ``share`` of all units, every stored row counted."""
    return approx.approx_top_products(_t(spark, data_dir).order_items)


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of stored order totals per month, every stored row counted."""
    return approx.approx_order_amount_quantiles(_t(spark, data_dir).order_headers)


def approx_seller_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller in the window: estimated distinct orders, exact units and item revenue, any status."""
    t = _t(spark, data_dir)
    return approx.approx_seller_distinct_orders(t.order_headers, t.order_items, t.products)


# Key numbering ----------------------------------------------------------------


def dense_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shopper and priced-product key maps: distinct keys numbered 1..N in id order."""
    t = _t(spark, data_dir)
    return numbering.dense_key_map(t.shoppers, t.products)


# Layouts and sinks ------------------------------------------------------------


def partition_facts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both facts copied into monthly partitions; returns the order headers copy read back."""
    folder = fresh_dir(spark, "monthly-partitions")
    layout.partition_facts_by_month(_t(spark, data_dir), folder)
    return spark.read.parquet(table_path(folder, "order_headers")).select(
        "order_id", "shopper_id", "order_date", "status", "total_amount", "created_at", "order_month"
    )


def cluster_facts_for_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both facts rewritten clustered for look-ups; returns the order items copy read back."""
    folder = fresh_dir(spark, "clustered")
    layout.cluster_facts_for_lookup(_t(spark, data_dir), folder)
    return spark.read.parquet(table_path(folder, "order_items"))


def backfill_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with back-filled totals, written as a new table version and read back."""
    path = table_path(fresh_dir(spark, "backfill"), "order_headers")
    layout.write_backfilled_orders(_t(spark, data_dir), path)
    return spark.read.parquet(path)


def write_table_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace an empty target with the order items, then append them again, counting each call."""
    items = _t(spark, data_dir).order_items
    target = table_path(fresh_dir(spark, "bulk-load"), "order_items")
    rows = []
    for call, mode in ((1, "replace"), (2, "append")):
        written = storage.write_table(items, target, mode=mode, table="order_items")
        rows.append((call, mode, written, storage.count_rows(spark, target)))
    return spark.createDataFrame(rows, "call int, mode string, rows_written bigint, rows_in_table bigint")


FIRST_SNAPSHOT = dt.datetime(2025, 6, 1, 8, 0, 0)
SECOND_SNAPSHOT = dt.datetime(2025, 6, 2, 8, 0, 0)


def _take_snapshot(tables: ShopTables, path: str, snapshot_at: dt.datetime, from_date: str, to_date: str) -> int:
    report = reports.monthly_revenue_report(tables.order_headers, tables.order_items, tables.products, from_date, to_date)
    return storage.append_snapshot(report, path, snapshot_at)


def _two_snapshots(spark: SparkSession, data_dir: str) -> str:
    t = _t(spark, data_dir)
    path = table_path(fresh_dir(spark, "snapshots"), "monthly_revenue_snapshot")
    _take_snapshot(t, path, FIRST_SNAPSHOT, "2025-01-01", "2025-05-31")
    _take_snapshot(t, path, SECOND_SNAPSHOT, "2025-02-01", "2025-05-31")
    return path


def snapshot_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One snapshot of the unfiltered monthly report appended to an empty snapshot table."""
    path = table_path(fresh_dir(spark, "snapshot"), "monthly_revenue_snapshot")
    _take_snapshot(_t(spark, data_dir), path, FIRST_SNAPSHOT, "2025-01-01", "2025-05-31")
    return storage.snapshot_history(spark, path)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two snapshots (2025-06-01 over Jan-May, 2025-06-02 over Feb-May), then every stored row, newest first."""
    return storage.snapshot_history(spark, _two_snapshots(spark, data_dir))


def snapshot_revenue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's revenue and order count moved between two stored snapshots."""
    return storage.snapshot_changes(spark, _two_snapshots(spark, data_dir), FIRST_SNAPSHOT, SECOND_SNAPSHOT)


# Generation -------------------------------------------------------------------
# Generated tables take their size and as-of time from the given tables, so
# the work grows with them; each is written to an empty folder and read back.


def _as_of(df: DataFrame, column: str) -> dt.datetime:
    value = df.agg(F.max(column)).first()[0]
    if value is None:
        return dt.datetime(2025, 6, 1)
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return value


def _distinct_count(df: DataFrame, key: str) -> int:
    return df.select(key).distinct().count()


def generate_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """n brands with ids 1..n: company name, country, created between 2020-01-01 and as_of."""
    given = _t(spark, data_dir).brands
    df = gen.generate_brands(spark, as_of=_as_of(given, "created_at"))
    return generation.write_and_read(spark, df, fresh_dir(spark, "gen-brands"), "brands")


def generate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-1 rows are written first; level-2 parents resolve against them as stored."""
    as_of = _as_of(_t(spark, data_dir).categories, "created_at")
    return generation.write_categories(spark, fresh_dir(spark, "gen-categories"), as_of)


def generate_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """n sellers: company name, joined in the 5 years before as_of, type, rating 3.0-5.0, in Vietnam."""
    given = _t(spark, data_dir).sellers
    df = gen.generate_sellers(spark, as_of=_as_of(given, "join_date"))
    return generation.write_and_read(spark, df, fresh_dir(spark, "gen-sellers"), "sellers")


def generate_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """n shoppers with unique addresses 'customer_<id, 7+ digits>@example.com'; about 95% active."""
    given = _t(spark, data_dir).shoppers
    df = gen.generate_shoppers(spark, as_of=_as_of(given, "created_at"))
    return generation.write_and_read(spark, df, fresh_dir(spark, "gen-shoppers"), "shoppers")


def generate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """n products, each with one existing category (either level), brand and seller drawn uniformly."""
    t = _t(spark, data_dir)
    df = gen.generate_products(spark, t.categories, t.brands, t.sellers, as_of=_as_of(t.products, "created_at"))
    return generation.write_and_read(spark, df, fresh_dir(spark, "gen-products"), "products")


def generate_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """n promotions cycling through ten campaign names, lasting 30 to 50 days, started in the last 2 years."""
    given = _t(spark, data_dir).promotions
    df = gen.generate_promotions(spark, as_of=_as_of(given, "start_date"))
    return generation.write_and_read(spark, df, fresh_dir(spark, "gen-promotions"), "promotions")


def generate_promotion_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly n distinct (promotion, product) pairs."""
    t = _t(spark, data_dir)
    df = gen.generate_promotion_products(spark, t.promotions, t.products, as_of=_as_of(t.promotion_products, "created_at"))
    return generation.write_and_read(spark, df, fresh_dir(spark, "gen-promotion-links"), "promotion_products")


def generate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders g = 1..n spread evenly over ``days`` days from ``start``, each for an existing shopper."""
    t = _t(spark, data_dir)
    df = gen.generate_orders(spark, t.shoppers)
    return generation.write_and_read(spark, df, fresh_dir(spark, "gen-orders"), "order_headers")


def generate_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two to five distinct priced products per order at list price, with the order's date copied."""
    t = _t(spark, data_dir)
    folder = fresh_dir(spark, "gen-items")
    orders = generation.write_and_read(
        spark, gen.generate_orders(spark, t.shoppers), folder, "order_headers")
    return generation.write_and_read(spark, gen.generate_order_items(orders, t.products), folder, "order_items")


def generate_synthetic_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate every table into ``folder``; returns the stored row count of each table."""
    t = _t(spark, data_dir)
    size = generation.DatasetSize(
        brands=_distinct_count(t.brands, "brand_id"),
        sellers=_distinct_count(t.sellers, "seller_id"),
        shoppers=_distinct_count(t.shoppers, "shopper_id"),
        products=_distinct_count(t.products, "product_id"),
        promotions=_distinct_count(t.promotions, "promotion_id"),
        promotion_products=t.promotion_products.select("promotion_id", "product_id").distinct().count(),
        orders=_distinct_count(t.order_headers, "order_id"),
    )
    return generation.generate_synthetic_dataset(spark, fresh_dir(spark, "synthetic"), size,
                                                 as_of=_as_of(t.order_headers, "created_at"))


# Loading and refresh ----------------------------------------------------------


def load_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue and shopper tables in parent-first order; one count row per table."""
    run = fresh_dir(spark, "load-catalog")
    return loading.load_catalog_tables(spark, data_dir, os.path.join(run, "tables"), os.path.join(run, "quarantine"),
                                       os.path.join(run, "staging"))


def load_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts checked against the given shoppers and products, written month-partitioned."""
    run = fresh_dir(spark, "load-facts")
    return loading.load_order_facts(spark, data_dir, data_dir, os.path.join(run, "tables"),
                                    os.path.join(run, "quarantine"), os.path.join(run, "staging"))


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precheck, load, back-fill, partition and snapshot in order, resumable; one status row per step."""
    return refresh.end_to_end_refresh(spark, data_dir, fresh_dir(spark, "refresh"), FIRST_SNAPSHOT)


def seller_reversal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and month: units sold in any status, units in cancelled or returned orders, and their share."""
    t = _t(spark, data_dir)
    return insights.seller_reversal_rate(t.order_headers, t.order_items, t.products)


def late_items_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and ISO week (Monday) of the order: distinct items, items recorded over a day late, longest delay."""
    t = _t(spark, data_dir)
    return insights.late_items_by_seller(t.order_items, t.products)


def shopper_repeat_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper with two or more paid orders: paid orders, gaps between consecutive ones, approximate median gap."""
    return insights.shopper_repeat_interval(_t(spark, data_dir).order_headers)


# Requests and upkeep ------------------------------------------------------------


def run_report_requests(spark: SparkSession, data_dir: str, requests: str | list[dict] | None = None,
                        folder: str | None = None) -> DataFrame:
    """Run requested reports, save each and say why a request failed.

    ``requests`` is a list, JSON text or the path of a JSON file. By default
    every report is run once for 2025-01-01 to 2025-05-31 or for March 2025,
    together with two faulty requests that show how failures are told.
    """
    t = _t(spark, data_dir)
    if isinstance(requests, str):
        requests = report_requests.read_requests(spark, requests)
    elif requests is None:
        whole = {"from_date": "2025-01-01", "to_date": "2025-05-31"}
        march = {"from_date": "2025-03-01", "to_date": "2025-03-31"}
        seller = t.sellers.agg(F.min("seller_id")).first()[0]
        requests = [
            {"report": "monthly_revenue_report", **whole},
            {"report": "seller_performance_report", **whole},
            {"report": "top_products_per_brand", "top_n": 5, **whole},
            {"report": "orders_status_summary", **whole},
            {"report": "daily_revenue_report", **march},
            {"report": "seller_performance_report", "seller_id": seller, **march},
            {"report": "weekly_revenue_report", **march},
            {"report": "daily_revenue_report"},
        ]
    return report_requests.run_report_requests(t, requests, folder or fresh_dir(spark, "reports"))


def merge_duplicate_shoppers(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Accounts that share an e-mail address or phone number, united; orders and remaining shoppers are written to ``folder``."""
    t, folder = _t(spark, data_dir), folder or fresh_dir(spark, "merged-shoppers")
    path = table_path(folder, "shopper_groups")
    storage.write_table(shopper_groups.shopper_groups(t.shoppers), path)
    groups = spark.read.parquet(path)
    storage.write_table(shopper_groups.merged_orders(t.order_headers, groups), table_path(folder, "order_headers"))
    stay = groups.filter("shopper_id = kept_shopper_id").select("shopper_id")
    storage.write_table(t.shoppers.distinct().join(stay, "shopper_id", "left_semi"), table_path(folder, "shoppers"))
    return shopper_groups.group_report(t.order_headers, groups)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of products bought in one order, how often, and how much more often than chance."""
    t = _t(spark, data_dir)
    return baskets.products_bought_together(t.order_headers, t.order_items)


def order_status_by_day(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Orders standing in each stored status at the end of each day of a window."""
    return fulfilment.order_status_by_day(_t(spark, data_dir).order_status_history, **parameters)


def seller_weekly_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and seller, the orders and the share delivered within a week of their order time."""
    t = _t(spark, data_dir)
    return fulfilment.seller_weekly_fulfilment(t.order_headers, t.order_items, t.products, t.order_status_history)


def forecast_product_demand(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Units each product is expected to sell in each of the next four weeks."""
    t = _t(spark, data_dir)
    return demand.forecast_product_demand(t.products, t.order_items, **parameters)


def recommend_products_to_shoppers(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Ten products for every shopper that they have not ordered yet."""
    t = _t(spark, data_dir)
    return recommendations.recommend_products(t.shoppers, t.products, t.order_headers, t.order_items, **parameters)
