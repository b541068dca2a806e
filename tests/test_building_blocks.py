"""Exact rounding, gap-free numbering, the category tree and approximate aggregates."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.functions.money import exact_ratio
from cartwheel.operators import hierarchy, numbering
from cartwheel.sources.tables import ShopTables

from support import duck, scale_dir


def test_exact_ratio_rounds_once_half_away_from_zero(spark):
    cases = [(Decimal("17.25"), 2), (Decimal("100.00"), 20001), (Decimal("-17.25"), 2), (Decimal("0.05"), 10),
             (Decimal("1.00"), 3), (Decimal("2.00"), 3), (Decimal("0.00"), 7), (Decimal("99999999.99"), 999983),
             (Decimal("17.25"), -2), (Decimal("-17.25"), -2)]
    df = spark.createDataFrame(cases, "n decimal(18,2), d long")
    got = [r[0] for r in df.select(exact_ratio(F.col("n"), F.col("d"))).collect()]
    want = []
    for n, d in cases:
        q = (abs(n) / abs(Decimal(d))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        want.append(q if (n >= 0) == (d > 0) or n == 0 else -q)
    assert got == want
    assert df.select(exact_ratio(F.col("n"), F.lit(0))).first()[0] is None


@pytest.mark.parametrize("per_bucket", [7, 1_000_000])
def test_numbering_is_gap_free_in_order(spark, per_bucket):
    keys = random.Random(3).sample(range(1, 10_000), 500)
    df = spark.createDataFrame([(k, k % 3) for k in keys], "key long, tie long")
    got = numbering.number_rows(df, ["key"], "rn", rows_per_bucket=per_bucket).collect()
    assert sorted(r.rn for r in got) == list(range(1, 501))
    assert [r.key for r in sorted(got, key=lambda r: r.rn)] == sorted(keys)


def test_numbering_keeps_ties_consecutive(spark):
    df = spark.createDataFrame([(i % 5, i) for i in range(100)], "g long, v long")
    got = numbering.number_rows(df, ["g"], "rn", rows_per_bucket=9).collect()
    for g in range(5):
        ranks = sorted(r.rn for r in got if r.g == g)
        assert ranks == list(range(ranks[0], ranks[0] + 20))


def test_append_with_ids_continues_after_the_largest_id(spark):
    existing = spark.createDataFrame([(3, "a"), (10, "b")], "id long, name string")
    new = spark.createDataFrame([(None, "d"), (None, "c"), (42, "e")], "id long, name string")
    got = sorted(tuple(r) for r in numbering.append_with_ids(existing, new, "id", ["name"]).collect())
    assert got == [(3, "a"), (10, "b"), (11, "c"), (12, "d"), (42, "e")]


def _categories(spark, rows):
    return spark.createDataFrame(
        [(cid, name, parent, 1, dt.datetime(2024, 1, 1)) for cid, name, parent in rows],
        "category_id long, category_name string, parent_category_id long, level short, created_at timestamp_ntz",
    )


def test_ancestor_paths_stop_at_roots_missing_parents_and_cycles(spark):
    cats = _categories(spark, [
        (1, "Root", None), (2, "Mid", 1), (3, "Leaf", 2), (4, "Deep", 3), (5, "Lost", 99),
        (6, "A", 7), (7, "B", 6), (8, "Self", 8), (9, "Below lost", 5),
    ])
    got = {r.category_id: (r.root_category_id, r.depth, r.path, r.broken)
           for r in hierarchy.category_ancestor_paths(cats).collect()}
    assert got == {
        1: (1, 0, "Root", False),
        2: (1, 1, "Root > Mid", False),
        3: (1, 2, "Root > Mid > Leaf", False),
        4: (1, 3, "Root > Mid > Leaf > Deep", False),
        5: (5, 0, "Lost", True),
        6: (7, 1, "B > A", True),
        7: (6, 1, "A > B", True),
        8: (8, 0, "Self", True),
        9: (5, 1, "Lost > Below lost", True),
    }


def test_long_chains_take_few_rounds(spark):
    n = 300
    cats = _categories(spark, [(1, "c1", None)] + [(i, f"c{i}", i - 1) for i in range(2, n + 1)])
    got = {r.category_id: (r.root_category_id, r.depth) for r in hierarchy.category_ancestor_paths(cats).collect()}
    assert got[n] == (1, n - 1) and got[1] == (1, 0)


def test_rollup_is_own_plus_children(spark):
    path = scale_dir("sf0.01")
    rolled = {r.category_id: r for r in jobs.category_rollup_revenue(spark, path).collect()}
    cats = ShopTables(spark, path).categories.collect()
    children = {}
    for c in cats:
        children.setdefault(c.parent_category_id, []).append(c.category_id)
    for cid, r in rolled.items():
        kids = [k for k in children.get(cid, []) if k != cid]
        assert r.rolled_units == r.own_units + sum(rolled[k].rolled_units for k in kids)
        assert r.rolled_revenue == r.own_revenue + sum(rolled[k].rolled_revenue for k in kids)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_counts_within_five_percent(spark, folder):
    path = scale_dir(folder)
    con = duck(path)
    exact = dict(con.execute(
        "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT shopper_id) FROM order_headers "
        "WHERE status IN ('PAID','SHIPPED','DELIVERED') AND shopper_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.month: r.approx_shoppers for r in jobs.approx_distinct_shoppers_per_month(spark, path).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    sellers = dict(con.execute(
        "WITH o AS (SELECT DISTINCT * FROM order_headers), i AS (SELECT DISTINCT * FROM order_items) "
        "SELECT p.seller_id, count(DISTINCT i.order_id) FROM i JOIN o USING (order_id, order_date) "
        "JOIN products p USING (product_id) WHERE o.order_date >= '2025-03-01' AND o.order_date < '2025-04-01' "
        "GROUP BY 1").fetchall())
    est = {r.seller_id: r.approx_order_count for r in jobs.approx_seller_distinct_orders(spark, path).collect()}
    assert est.keys() == sellers.keys()
    assert all(abs(est[s] - sellers[s]) <= 0.05 * sellers[s] for s in sellers)


def test_quantiles_lie_within_the_rank_band(spark):
    path = scale_dir("sf0.01")
    con = duck(path)
    totals = {}
    for month, amount in con.execute(
            "SELECT CAST(date_trunc('month', order_date) AS DATE), CAST(total_amount AS DOUBLE) FROM order_headers "
            "WHERE total_amount IS NOT NULL").fetchall():
        totals.setdefault(month, []).append(amount)
    for r in jobs.approx_order_amount_quantiles(spark, path).collect():
        values = sorted(totals[r.month])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = values[max(int((q - 0.01) * n) - 1, 0)]
            hi = values[min(int((q + 0.01) * n), n - 1)]
            assert lo <= v <= hi


def test_heavy_products_are_all_listed(spark):
    path = scale_dir("sf0.01")
    con = duck(path)
    total = con.execute("SELECT sum(quantity) FROM order_items").fetchall()[0][0]
    units = dict(con.execute("SELECT product_id, sum(quantity) FROM order_items GROUP BY 1").fetchall())
    got = {r.product_id: r.est_units for r in jobs.approx_top_products(spark, path).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * total} <= got.keys()
    assert all(units[p] >= 0.009 * total and abs(v - units[p]) <= 0.01 * units[p] for p, v in got.items())


def test_data_root_has_all_scales():
    for name in ("sf0.001", "sf0.01", "sf0.1"):
        assert os.path.isdir(scale_dir(name))


def test_repeat_intervals_match_a_brute_force_median(spark):
    from cartwheel.operators import insights
    path = scale_dir("odd")
    con = duck(path)
    rows = con.execute(
        "SELECT DISTINCT order_id, shopper_id, order_date FROM order_headers "
        "WHERE status IN ('PAID','SHIPPED','DELIVERED') AND shopper_id IS NOT NULL").fetchall()
    by_shopper = {}
    for order_id, shopper, when in rows:
        by_shopper.setdefault(shopper, []).append((when, order_id))
    got = {r.shopper_id: r for r in insights.shopper_repeat_interval(ShopTables(spark, path).order_headers).collect()}
    expected = {s for s, v in by_shopper.items() if len(v) >= 2}
    assert set(got) == expected
    for shopper in expected:
        times = sorted(by_shopper[shopper])
        gaps = sorted(int((b[0] - a[0]).total_seconds()) / 86_400.0 for a, b in zip(times, times[1:]))
        r = got[shopper]
        assert (r.paid_orders, r.repeat_gaps) == (len(times), len(gaps))
        below = sum(g <= r.median_gap_days + 1e-9 for g in gaps)
        above = sum(g >= r.median_gap_days - 1e-9 for g in gaps)
        assert below >= len(gaps) / 2 and above >= len(gaps) / 2 - 1
