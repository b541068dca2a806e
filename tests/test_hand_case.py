"""Boundaries, ties, rounding and status rules on the hand-computed shop."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from cartwheel.operators import audits, profiles, queries, reports
from cartwheel.plans import layout
from cartwheel.sources import storage
from cartwheel.sources.tables import ShopTables

import shop_case
from shop_case import ORDERS, header_rows, item_rows, shop

MARCH = ("2025-03-01", "2025-03-31")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_revenue_per_month_filters_status_and_skips_empty_months(spark):
    t = shop(spark)
    assert rows(queries.revenue_per_month(t.order_headers)) == [
        (dt.date(2025, 2, 1), D("20.00")), (dt.date(2025, 3, 1), D("57.25")), (dt.date(2025, 6, 1), D("45.00"))]


def test_orders_by_seller_counts_each_order_once_any_status(spark):
    t = shop(spark)
    got = queries.orders_by_seller(t.order_headers, t.order_items, t.products, t.sellers, *MARCH, seller_id=1)
    assert [r.order_id for r in got.collect()] == [2, 4]
    default = queries.orders_by_seller(t.order_headers, t.order_items, t.products, t.sellers, *MARCH)
    assert [r.order_id for r in default.collect()] == [2, 4]


def test_highest_value_order_breaks_ties_by_lower_id(spark):
    t = shop(spark)
    assert [r.order_id for r in queries.highest_value_order(t.order_headers).collect()] == [2]
    assert [r.order_id for r in queries.highest_value_order(t.order_headers, 3).collect()] == [2, 6, 4]


def test_highest_value_order_ignores_copies_and_ranks_null_last(spark):
    headers = header_rows() + header_rows()[:2] + [(7, 1, dt.datetime(2025, 1, 5), "PAID", None, dt.datetime(2025, 1, 5))]
    t = shop(spark, headers=headers)
    got = [r.order_id for r in queries.highest_value_order(t.order_headers, 7).collect()]
    assert got == [2, 6, 4, 1, 5, 3, 7]


def test_seller_sales_has_no_status_filter(spark):
    t = shop(spark)
    got = rows(queries.seller_sales_in_period(t.order_headers, t.order_items, t.products, *MARCH))
    assert got == [(1, 2, 9, D("55.00")), (2, 3, 5, D("31.75"))]


def test_monthly_report_keeps_both_window_boundaries(spark):
    t = shop(spark)
    got = rows(reports.monthly_revenue_report(t.order_headers, t.order_items, t.products, *MARCH))
    assert got == [(dt.date(2025, 3, 1), 2, 7, D("57.25"))]


def test_monthly_report_product_filters_select_items(spark):
    t = shop(spark)
    got = rows(reports.monthly_revenue_report(t.order_headers, t.order_items, t.products, *MARCH, seller_id=2))
    assert got == [(dt.date(2025, 3, 1), 2, 3, D("17.25"))]
    assert rows(reports.monthly_revenue_report(t.order_headers, t.order_items, t.products, *MARCH, brand_id=99)) == []
    assert rows(reports.monthly_revenue_report(t.order_headers, t.order_items, t.products, "2025-03-31", "2025-03-01")) == []
    assert rows(reports.monthly_revenue_report(t.order_headers, t.order_items, t.products, None, "2025-03-31")) == []


def test_daily_report_sums_to_monthly(spark):
    t = shop(spark)
    daily = reports.daily_revenue_report(t.order_headers, t.order_items, t.products, "2025-01-01", "2025-06-30").collect()
    monthly = reports.monthly_revenue_report(t.order_headers, t.order_items, t.products, "2025-01-01", "2025-06-30").collect()
    per_month = {}
    for r in daily:
        key = r.report_date.replace(day=1)
        u, v = per_month.get(key, (0, D(0)))
        per_month[key] = (u + r.units_sold, v + r.revenue)
    assert per_month == {r.month_start: (r.units_sold, r.revenue) for r in monthly}


def test_seller_performance_counts_cancelled_products_and_rounds_half_up(spark):
    t = shop(spark)
    got = rows(reports.seller_performance_report(t.order_headers, t.order_items, t.products, *MARCH))
    assert got == [(1, 1, 1, 3, 4, D("40.00"), D("40.00")), (2, 2, 2, 2, 3, D("17.25"), D("8.63"))]


@pytest.mark.parametrize("top_n", [1, 0, -3, None])
def test_top_products_per_brand_keeps_ties(spark, top_n):
    t = shop(spark)
    got = rows(reports.top_products_per_brand(t.order_headers, t.order_items, t.products, *MARCH, top_n=top_n))
    assert got == [(1, 1, 2, D("20.00"), 1), (1, 2, 2, D("20.00"), 1), (2, 4, 1, D("7.25"), 1)]


def test_status_summary_shares_round_once(spark):
    t = shop(spark)
    got = rows(reports.orders_status_summary(t.order_headers, *MARCH))
    assert got == [("CANCELLED", 1, D("29.50"), D("33.33")), ("DELIVERED", 1, D("45.00"), D("33.33")),
                   ("SHIPPED", 1, D("12.25"), D("33.33"))]


def test_partition_counts_use_default_partition(spark, tmp_path):
    t = shop(spark)
    path = str(tmp_path / "order_headers.parquet")
    storage.partition_by_month(t.order_headers, path)
    got = rows(layout.partition_row_counts(spark, ShopTables(spark, str(tmp_path)), str(tmp_path), "order_headers"))
    assert got == [("order_headers_2025_02", 1), ("order_headers_2025_03", 3), ("order_headers_2025_04", 1),
                   ("order_headers_default", 1)]


def test_clean_case_has_no_defects(spark):
    t = shop(spark)
    assert profiles.orphan_order_items(t.order_headers, t.order_items).first()[0] == 0
    assert profiles.mismatched_totals(t.order_headers, t.order_items).first()[0] == 0


# Seeded defects ---------------------------------------------------------------


def _fk_count(t, table, rule):
    tables = {"order_headers": t.order_headers, "order_items": t.order_items, "products": t.products}
    out = {(r.table_name, r.rule): r.violation_count for r in audits.check_foreign_keys(tables).collect()}
    return out[(table, rule)]


def test_deleting_an_order_orphans_its_items(spark):
    t = shop(spark, headers=[h for h in header_rows() if h[0] != 2])
    assert profiles.orphan_order_items(t.order_headers, t.order_items).first()[0] == 3
    assert _fk_count(t, "order_items", "fk:order_id,order_date") == 3


def test_an_item_a_second_off_is_an_orphan(spark):
    items = item_rows()
    first = list(items[0])
    first[3] = first[3] + dt.timedelta(seconds=1)
    items[0] = tuple(first)
    t = shop(spark, items=items)
    assert profiles.orphan_order_items(t.order_headers, t.order_items).first()[0] == 1


def test_a_cent_off_is_a_mismatch(spark):
    headers = [h if h[0] != 3 else (*h[:4], h[4] + D("0.01"), h[5]) for h in header_rows()]
    t = shop(spark, headers=headers)
    assert profiles.mismatched_totals(t.order_headers, t.order_items).first()[0] == 1


def test_an_order_without_items_keeps_its_total(spark):
    extra = (7, 1, dt.datetime(2025, 3, 2, 10, 0, 0), "PAID", D("9.00"), dt.datetime(2025, 3, 2, 10, 0, 0))
    t = shop(spark, headers=header_rows() + [extra])
    assert profiles.mismatched_totals(t.order_headers, t.order_items).first()[0] == 0
    filled = {r.order_id: r.total_amount for r in layout.backfill_order_totals(t.order_headers, t.order_items).collect()}
    assert filled[7] == D("9.00")
    assert profiles.avg_items_per_order(t.order_headers, t.order_items).first()[0] == D("1.86")
    assert profiles.items_per_order_stats(t.order_items).first().avg_items == D("2.17")


@pytest.mark.parametrize("status,rule_counts", [
    ("UNKNOWN", {"status_domain": 1, "not_null:status": 0}),
    (None, {"status_domain": 0, "not_null:status": 1}),
])
def test_status_rules(spark, status, rule_counts):
    headers = [h if h[0] != 5 else (*h[:3], status, *h[4:]) for h in header_rows()]
    t = shop(spark, headers=headers)
    got = {r.rule: r.violation_count for r in audits.check_row_constraints({"order_headers": t.order_headers}).collect()}
    for rule, n in rule_counts.items():
        assert got[rule] == n


def test_a_copied_order_repeats_its_key(spark):
    t = shop(spark, headers=header_rows() + header_rows()[:1])
    got = {r.rule: r.violation_count for r in audits.check_unique_keys({"order_headers": t.order_headers}).collect()}
    assert got == {"unique:order_id,order_date": 1}
    # Copies do not change the revenue figures.
    assert rows(queries.revenue_per_month(t.order_headers))[0] == (dt.date(2025, 2, 1), D("20.00"))


def test_backfill_clears_every_mismatch(spark):
    headers = [(*h[:4], D("0.00"), h[5]) for h in header_rows()]
    t = shop(spark, headers=headers)
    assert profiles.mismatched_totals(t.order_headers, t.order_items).first()[0] == len(ORDERS)
    filled = layout.backfill_order_totals(t.order_headers, t.order_items)
    assert profiles.mismatched_totals(filled, t.order_items).first()[0] == 0


def test_highest_value_order_with_a_hot_group_of_copies(spark):
    base = dt.datetime(2025, 3, 1)
    rows = [(i, 1, base, "PAID", D(i), base) for i in range(1, 5001)]
    rows += [(5000, 1, base, "PAID", D(5000), base)] * 2000  # copies of the top order
    rows += [(5001, 2, base, "PAID", None, base)]
    t = shop(spark, headers=rows)
    got = [(r.order_id, r.total_amount) for r in queries.highest_value_order(t.order_headers, 3).collect()]
    assert got == [(5000, D(5000)), (4999, D(4999)), (4998, D(4998))]
    everything = queries.highest_value_order(t.order_headers, 6000).collect()
    assert len(everything) == 5001 and everything[-1].order_id == 5001


def test_audits_return_offending_rows_on_request(spark):
    from cartwheel.schema import ORDER_HEADERS, ORDER_ITEMS
    headers = [h if h[0] != 5 else (*h[:3], "UNKNOWN", *h[4:]) for h in header_rows()] + header_rows()[:1]
    t = shop(spark, headers=headers, items=item_rows() + [(999, 42, 1, dt.datetime(2025, 3, 3), 1, D("10.00"),
                                                            D("10.00"), dt.datetime(2025, 3, 3))])
    broken = audits.row_rule_violations(t.order_headers, ORDER_HEADERS).collect()
    assert [(r.order_id, r.broken_rules) for r in broken] == [(5, ["status_domain"])]
    repeated = audits.repeated_keys(t.order_headers, ("order_id", "order_date")).collect()
    assert [(r.order_id, r.occurrences) for r in repeated] == [(1, 2)]
    fk = ORDER_ITEMS.references[0]
    orphans = audits.orphan_rows(t.order_items, t.order_headers, ORDER_ITEMS, fk).collect()
    assert [r.order_item_id for r in orphans] == [999]
