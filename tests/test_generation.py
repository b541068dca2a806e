"""Generated tables pass their own rules, keys and references, and do not depend on the partitioning."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel.operators import audits, profiles
from cartwheel.plans import generation
from cartwheel.sources.tables import ShopTables

AS_OF = dt.datetime(2025, 6, 1)


def violations(frame):
    return {(r.table_name, r.rule): r.violation_count for r in frame.collect() if r.violation_count}


@pytest.fixture(scope="module")
def generated(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    size = generation.DatasetSize(brands=6, sellers=7, shoppers=300, products=120, promotions=10,
                                  promotion_products=40, orders=3_000)
    counts = {r.table_name: r.row_count for r in generation.generate_synthetic_dataset(spark, folder, size).collect()}
    return folder, counts, size


def test_sizes(generated):
    _, counts, size = generated
    assert counts["brands"] == size.brands and counts["sellers"] == size.sellers
    assert counts["categories"] == 10 and counts["promotion_products"] == size.promotion_products
    assert counts["order_headers"] == size.orders
    assert 2 * size.orders <= counts["order_items"] <= 5 * size.orders


def test_generated_tables_pass_every_rule(spark, generated):
    folder, _, _ = generated
    t = ShopTables(spark, folder)
    assert violations(audits.check_row_constraints(t)) == {}
    assert violations(audits.check_unique_keys(t)) == {}
    assert violations(audits.check_foreign_keys(t)) == {}
    assert profiles.mismatched_totals(t.order_headers, t.order_items).first()[0] == 0
    stats = profiles.items_per_order_stats(t.order_items).first()
    assert (stats.min_items, stats.max_items) == (2, 5)


def test_orders_spread_evenly_over_days(spark, generated):
    folder, _, size = generated
    t = ShopTables(spark, folder)
    days = {r[0]: r[1] for r in t.order_headers.groupBy(t.order_headers.order_date.cast("date")).count().collect()}
    assert len(days) == size.order_days
    assert max(days.values()) - min(days.values()) <= 1


def test_header_and_item_revenue_agree_after_backfill(spark, generated):
    from cartwheel.operators import queries, reports
    folder, _, _ = generated
    t = ShopTables(spark, folder)
    by_header = {r.month: r.total_revenue for r in queries.revenue_per_month(t.order_headers).collect()}
    by_items = {r.month_start: r.revenue
                for r in reports.monthly_revenue_report(t.order_headers, t.order_items, t.products).collect()}
    assert by_items and by_header == by_items


def test_column_types_and_discount_bounds(spark, generated):
    folder, _, _ = generated
    stored = {n: dict(spark.read.parquet(f"{folder}/{n}.parquet").dtypes) for n in ("brands", "products", "order_headers", "order_items")}
    assert stored["brands"]["brand_id"] == "int" and stored["products"]["seller_id"] == "int"
    assert stored["order_headers"]["order_id"] == "int" and stored["order_headers"]["total_amount"] == "decimal(12,2)"
    assert stored["order_items"]["order_item_id"] == "bigint" and stored["order_items"]["product_id"] == "int"
    products = spark.read.parquet(f"{folder}/products.parquet")
    assert products.filter("discount_price * 100 < price * 70 or discount_price > price").isEmpty()
