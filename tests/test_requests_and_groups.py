"""Requested reports, united shopper accounts and products bought together, on small made-up cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cartwheel import __main__ as command
from cartwheel import jobs
from cartwheel.operators import baskets, shopper_groups
from cartwheel.plans.report_requests import run_report_requests
from cartwheel.schema import ORDER_HEADERS, ORDER_ITEMS

from shop_case import shop
from support import scale_dir

MARCH = {"from_date": "2025-03-01", "to_date": "2025-03-31"}


def test_each_request_is_saved_or_refused_by_itself(spark, tmp_path):
    requests = [
        {"report": "monthly_revenue_report", **MARCH},
        {"report": "monthly_revenue_report", **MARCH, "seller_id": "2"},
        {"report": "monthly_revenue_report", "from_date": "2025-13-01"},
        {"report": "orders_status_summary", **MARCH, "brand_id": 1},
        {"report": "seller_performance_report", **MARCH, "seller_id": 1.5},
        {"report": "daily_revenue_report", "from_date": "2025-03-01"},
        {"report": "daily_revenue_report", "from_date": "2025-03-31", "to_date": "2025-03-01"},
        {"report": "monthly_revenue_report", "items": 3},
        {"report": None},
        {"report": "orders_status_summary", **MARCH},
    ]
    rows = run_report_requests(shop(spark), requests, str(tmp_path)).collect()
    assert [r.request_no for r in rows if r.status == "done"] == [1, 2, 7, 10]
    assert [(r.row_count, float(r.total)) for r in rows if r.status == "done"] == [(1, 57.25), (1, 17.25), (0, 0), (3, 86.75)]
    for number, fault in ((3, "from_date"), (4, "brand_id"), (5, "seller_id"), (6, "to_date"), (8, "items"), (9, "None")):
        assert fault in rows[number - 1].reason and rows[number - 1].row_count is None
    assert spark.read.parquet(f"{tmp_path}/request_no=2").count() == 1


def test_requests_from_a_file_and_from_text(spark, tmp_path, capsys):
    wanted = json.dumps([{"report": "orders_status_summary", **MARCH}], indent=1)
    (tmp_path / "requests.json").write_text(wanted)
    results = [jobs.run_report_requests(spark, scale_dir("sf0.001"), requests=r).collect() for r in (wanted, f"{tmp_path}/requests.json")]
    assert results[0] == results[1] and results[0][0].status == "done"
    assert command.parameter(f"requests={wanted}") == ("requests", wanted)


def accounts(spark, rows):
    return spark.createDataFrame(rows, "shopper_id long, email string, phone string")


def groups(spark, rows):
    return {r.shopper_id: r.kept_shopper_id for r in shopper_groups.shopper_groups(accounts(spark, rows)).collect()}


def test_chains_of_any_length_are_one_group(spark):
    # Neighbours share an address or a number in turn, in shuffled order of ids.
    ids = [(k * 37) % 101 + 1 for k in range(101)]
    chain = [(i, f" Mail{(k + 1) // 2}@example.com".upper() if k % 2 else f"mail{(k + 1) // 2}@example.com", str(k // 2)) for k, i in enumerate(ids)]
    assert groups(spark, chain) == dict.fromkeys(ids, 1)
    assert groups(spark, [(1, None, None), (2, " ", ""), (3, "", None), (4, "5", None), (5, None, "5")]) == {i: i for i in range(1, 6)}


def test_a_shared_number_links_very_many_accounts(spark):
    many = [(i, f"{i}@example.com", "0") for i in range(2, 3000)] + [(1, "7@example.com", None)]
    assert set(groups(spark, many).values()) == {1}


def test_orders_move_to_the_account_that_stays(spark):
    found = shopper_groups.shopper_groups(accounts(spark, [(1, "a", None), (2, "A ", None), (3, "c", None)]))
    headers = shop(spark).order_headers.replace(3, 77, "shopper_id")
    moved = shopper_groups.merged_orders(headers, found)
    assert sorted(r.shopper_id for r in moved.collect()) == [1, 1, 1, 1, 77, 77] and moved.columns == headers.columns
    assert sorted(map(tuple, shopper_groups.group_report(headers, found).collect())) == [(1, 1, 2, 2), (2, 1, 2, 2), (3, 3, 1, 0)]


def test_pairs_counted_by_hand(spark):
    t = shop(spark)
    found = {tuple(r)[:5]: r.lift for r in baskets.products_bought_together(t.order_headers, t.order_items.union(t.order_items)).collect()}
    # Paid baskets: {1, 3}, {1, 2, 3}, {3, 4}, {1, 3}.
    assert found == pytest.approx({(1, 2, 1, 3, 1): 4 / 3, (1, 3, 3, 3, 4): 1.0, (2, 3, 1, 1, 4): 1.0, (3, 4, 1, 4, 1): 1.0})


def test_one_huge_basket_and_a_product_in_every_basket(spark):
    at = dt.datetime(2025, 3, 1)
    headers = spark.range(1, 2001).selectExpr("id order_id", "1L shopper_id", "timestamp_ntz'2025-03-01 00:00:00' order_date", "'PAID' status")
    items = [(k, 1, k, at) for k in range(1, 301)] + [(1000 + k, k, 1, at) for k in range(2, 2001)]
    items = spark.createDataFrame(items, "order_item_id long, order_id long, product_id long, order_date timestamp_ntz")
    found = baskets.products_bought_together(headers, items)
    assert found.count() == 300 * 299 // 2
    assert found.filter("product_a = 1 and product_b = 2").first()[2:5] == (1, 2000, 1)
    assert set(headers.columns) < set(ORDER_HEADERS.columns) and set(items.columns) < set(ORDER_ITEMS.columns)
