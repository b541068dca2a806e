"""Order statuses over time, demand forecasts and recommendations, on small made-up cases."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import demand, fulfilment, recommendations
from cartwheel.schema import ORDER_HEADERS, ORDER_ITEMS, ORDER_STATUS_HISTORY
from cartwheel.streaming import jobs as streams

from shop_case import shop
from support import spark_rows

T = dt.datetime


def history(spark, rows):
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], ORDER_STATUS_HISTORY.schema)


def test_each_day_counts_the_status_at_its_end(spark):
    changes = history(spark, [
        (1, "PLACED", T(2025, 2, 20, 8)), (1, "PAID", T(2025, 3, 2, 9)), (1, None, T(2025, 3, 2, 9)),  # the greater id counts
        (2, "PLACED", T(2025, 3, 1, 23, 59, 59)), (2, "PAID", T(2025, 3, 3)), (3, "PLACED", T(2025, 3, 4)),
    ])
    d = lambda day: dt.date(2025, 3, day)
    expected = [(d(1), "PLACED", 2), (d(2), "PLACED", 1), (d(2), None, 1), (d(3), "PAID", 1), (d(3), None, 1)]
    found = fulfilment.order_status_by_day(changes.union(changes), "2025-03-01", "2025-03-03")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert fulfilment.order_status_by_day(changes, "2025-03-03", "2025-03-01").count() == 0
    assert fulfilment.order_status_by_day(changes, None, "2025-03-01").count() == 0


def test_an_order_with_very_many_changes(spark):
    hot = spark.range(20_000).selectExpr(
        "id change_id", "1L order_id", "if(id % 2 = 0, 'PAID', 'PLACED') status", "timestamp_ntz'2025-03-01 00:00:00' + make_dt_interval(0, 0, id) changed_at")
    found = fulfilment.order_status_by_day(hot, "2025-03-01", "2025-03-31")
    assert found.count() == 31 and found.agg(F.max("order_count")).first()[0] == 1


def test_delivered_within_seven_days_to_the_second(spark):
    t = shop(spark)  # order 2 is of 1 March, with products of both sellers; order 4 of 15 March
    changes = history(spark, [
        (2, "DELIVERED", T(2025, 3, 8)), (2, "DELIVERED", T(2025, 3, 20)), (3, "DELIVERED", T(2025, 4, 8)),
        (4, "DELIVERED", T(2025, 3, 15, 11, 59, 59)), (4, "delivered", T(2025, 3, 16)),
    ])
    found = fulfilment.seller_weekly_fulfilment(t.order_headers, t.order_items, t.products, changes)
    found = {(r.week_start, r.seller_id): (r.order_count, r.delivered_count, float(r.delivered_percentage)) for r in found.collect()}
    assert found[dt.date(2025, 2, 24), 1] == (2, 1, 50.0) and found[dt.date(2025, 2, 24), 2] == (2, 1, 50.0)
    assert found[dt.date(2025, 3, 31), 2] == (1, 0, 0.0) and found[dt.date(2025, 3, 10), 1] == (1, 0, 0.0)


def test_status_stream_in_any_order_and_after_a_restart(spark, tmp_path):
    rng = random.Random(4)
    rows = [(rng.randrange(20), rng.choice(["PLACED", "PAID", None]), T(2025, 3, rng.randrange(1, 20))) for _ in range(200)]
    changes = history(spark, rows)
    expected = spark_rows(fulfilment.current_order_status(changes))
    for seed in (1, 2):
        source, target, checkpoint = (f"{tmp_path}/{name}{seed}" for name in ("source", "target", "checkpoint"))
        changes.union(changes.limit(50)).orderBy(F.rand(seed)).repartition(5).write.parquet(source)
        streams.run_order_status(spark, source, target, checkpoint, files_per_batch=1, stop_after_batches=2)
        streams.run_order_status(spark, source, target, checkpoint, files_per_batch=1)
        assert spark_rows(streams.stored_order_status(spark, target)) == expected


def test_forecasts_use_nothing_later_and_follow_a_change_of_level(spark):
    """Product 1 sells 10 a week, then 50 for ten weeks; product 2 always 5; product 3 nothing."""
    as_of, rows = dt.date(2025, 4, 28), []
    for k in range(1, 17):
        at = T(2025, 4, 28, 12) - dt.timedelta(weeks=k)
        rows += [(2 * k, 1, 1, at, 50 if k <= 10 else 10, None, None, at), (2 * k + 1, 1, 2, at, 5, None, None, at)]
    late = [(99, 1, 2, T(2025, 4, 20), 900, None, None, T(2025, 4, 28)), (98, 1, 1, T(2025, 4, 28), 900, None, None, T(2025, 4, 28))]
    products = spark.range(1, 4).withColumnRenamed("id", "product_id")
    forecast = lambda r: sorted(map(tuple, demand.forecast_product_demand(products, spark.createDataFrame(r, ORDER_ITEMS.schema), as_of).collect()))
    found = forecast(rows)
    assert found == forecast(rows + late + rows[:5]) and len(found) == 12
    level = {p: units for p, _, units in found}
    assert level[1] == pytest.approx(50, abs=5) and level[2] == pytest.approx(5) and level[3] == 0
    assert all(u == 0 for _, _, u in forecast([]))
    with pytest.raises(ValueError, match="Monday"):
        demand.forecast_product_demand(products, spark.createDataFrame(rows, ORDER_ITEMS.schema), "2025-04-29")


def test_recommendations_beat_popularity_on_held_out_purchases(spark):
    """Shoppers of two tastes buy from 20 products each, and everybody buys some of 5 popular ones."""
    rng = random.Random(6)
    headers, items, held_out = [], [], {}
    for shopper in range(1, 201):
        own = range(100, 120) if shopper % 2 else range(200, 220)
        wanted = rng.sample(own, 8)
        held_out[shopper] = wanted.pop()
        for k in range(3):
            order, at = shopper * 10 + k, T(2025, 3, 1)
            headers.append((order, shopper, at, "PAID", None, at))
            items += [(len(items) + j, order, p, at, 1, None, None, at) for j, p in enumerate({*wanted[k * 2 : k * 2 + 3], rng.randrange(1, 6)})]
    products = spark.createDataFrame([(p, p != 3) for p in (*range(1, 6), *range(100, 120), *range(200, 220))], "product_id long, is_active boolean")
    frames = spark.range(1, 203).withColumnRenamed("id", "shopper_id"), products, spark.createDataFrame(headers, ORDER_HEADERS.schema), spark.createDataFrame(items, ORDER_ITEMS.schema)
    rows = recommendations.recommend_products(*frames, n=10).collect()
    shopper_of = {h[0]: h[1] for h in headers}
    bought = {(shopper_of[i[1]], i[2]) for i in items}
    found = {(r.shopper_id, r.product_id) for r in rows}
    assert not found & bought and 3 not in {p for _, p in found} and len(rows) == 202 * 10
    buyers = {p: sum(1 for _, q in bought if q == p) for _, p in bought}
    popular = lambda s: [p for p in sorted(buyers, key=buyers.get, reverse=True) if (s, p) not in bought and p != 3][:10]
    hits = sum((s, p) in found for s, p in held_out.items())
    assert hits > 1.3 * sum(p in popular(s) for s, p in held_out.items())
