"""Streaming jobs give the batch answer once the input has arrived, across a stop and restart."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import reports
from cartwheel.schema import ORDER_HEADERS, ORDER_ITEMS
from cartwheel.sources import storage
from cartwheel.streaming import jobs as streams

from shop_case import header_rows, item_rows, shop


def _arrivals(spark, rows, schema, folder, chunks):
    size = -(-len(rows) // chunks)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], schema).coalesce(1).write.mode("append").parquet(folder)


def test_monthly_revenue_stream_matches_report_after_restart(spark, tmp_path):
    t = shop(spark)
    items = item_rows()
    source = str(tmp_path / "items")
    _arrivals(spark, items + items[:3], ORDER_ITEMS.schema, source, 4)  # the first three rows are re-sent last
    result, ckpt = str(tmp_path / "result"), str(tmp_path / "ckpt")
    streams.run_monthly_revenue(spark, source, t.order_headers, t.products, result, ckpt, 1, stop_after_batches=2)
    streams.run_monthly_revenue(spark, source, t.order_headers, t.products, result, ckpt, 1)
    got = sorted(tuple(r) for r in spark.read.parquet(result).collect())
    want = sorted(tuple(r) for r in reports.monthly_revenue_report(t.order_headers, t.order_items, t.products).collect())
    assert got == want


def test_status_counts_stream_counts_copies_once(spark, tmp_path):
    headers = header_rows()
    source = str(tmp_path / "headers")
    _arrivals(spark, headers + headers[:2], ORDER_HEADERS.schema, source, 3)
    result, ckpt = str(tmp_path / "result"), str(tmp_path / "ckpt")
    streams.run_status_counts(spark, source, result, ckpt, 1, stop_after_batches=1)
    streams.run_status_counts(spark, source, result, ckpt, 1)
    got = {r.status: (r.order_count, r.amount) for r in spark.read.parquet(result).collect()}
    assert got == {"PAID": (2, D("65.00")), "DELIVERED": (1, D("45.00")), "SHIPPED": (1, D("12.25")),
                   "CANCELLED": (1, D("29.50")), "PLACED": (1, D("20.00"))}


def test_item_ingest_writes_each_row_once(spark, tmp_path):
    items = item_rows()
    source = str(tmp_path / "items")
    _arrivals(spark, items + items[:4], ORDER_ITEMS.schema, source, 3)
    target, ckpt = str(tmp_path / "target"), str(tmp_path / "ckpt")
    streams.run_item_ingest(spark, source, target, ckpt, 1, stop_after_batches=1)
    spark.createDataFrame(items[5:7], ORDER_ITEMS.schema).coalesce(1).write.mode("append").parquet(source)
    streams.run_item_ingest(spark, source, target, ckpt, 1)
    stored = spark.read.parquet(target)
    assert sorted(tuple(r) for r in stored.drop("order_month", "arrival_batch").collect()) == sorted(items)
    assert {r.order_month for r in stored.select("order_month").distinct().collect()} == {"2025-02", "2025-03",
                                                                                          "2025-04", None}


def test_a_replayed_ingest_batch_adds_nothing(spark, tmp_path):
    rows = spark.createDataFrame(item_rows(), ORDER_ITEMS.schema)
    target = str(tmp_path / "target")
    write = streams.ingest_batch(target)
    for batch in (0, 1, 1):
        write(rows.filter(F.col("order_item_id") % 2 == batch), batch)
    assert sorted(tuple(r) for r in spark.read.parquet(target).select(*rows.columns).collect()) == sorted(item_rows())
    with pytest.raises(storage.WriteRefused):
        streams.run_item_ingest(spark, str(tmp_path / "more"), target, str(tmp_path / "new-checkpoint"))


def test_a_stream_past_its_time_limit_raises(spark, tmp_path):
    source = str(tmp_path / "items")
    _arrivals(spark, item_rows(), ORDER_ITEMS.schema, source, 3)
    stream = streams.daily_units_on_time_stream(streams.read_stream(spark, source, ORDER_ITEMS.schema, 1))
    writer = stream.writeStream.outputMode("complete").format("noop").option("checkpointLocation", str(tmp_path / "ckpt"))
    with pytest.raises(streams.StreamUnfinished):
        streams.run_to_end(spark, writer, timeout_s=0.01)


def test_on_time_units_drop_late_and_early_items(spark, tmp_path):
    base = dt.datetime(2025, 3, 1, 10, 0, 0)
    rows = [
        (1, 1, 1, base, 2, D("1.00"), D("2.00"), base + dt.timedelta(minutes=5)),
        (2, 1, 2, base, 3, D("1.00"), D("3.00"), base + dt.timedelta(hours=24)),
        (3, 1, 3, base, 4, D("1.00"), D("4.00"), base + dt.timedelta(hours=24, seconds=1)),
        (4, 1, 4, base, 5, D("1.00"), D("5.00"), base - dt.timedelta(seconds=1)),
        (5, 1, 5, base, 6, D("1.00"), D("6.00"), None),
        (1, 1, 1, base, 2, D("1.00"), D("2.00"), base + dt.timedelta(minutes=5)),
    ]
    source = str(tmp_path / "items")
    _arrivals(spark, rows, ORDER_ITEMS.schema, source, 3)
    result, ckpt = str(tmp_path / "result"), str(tmp_path / "ckpt")
    streams.run_daily_units_on_time(spark, source, result, ckpt, 1)
    assert [tuple(r) for r in spark.read.parquet(result).collect()] == [(dt.date(2025, 3, 1), 2, 5)]


def test_hourly_windows_close_once_the_watermark_passes(spark, tmp_path):
    t = shop(spark)
    start = dt.datetime(2025, 3, 1, 10, 15)
    rows = [
        (1, 1, 1, start, 2, D("10.00"), D("20.00"), start + dt.timedelta(minutes=1)),
        (2, 1, 4, start, 1, D("7.25"), D("7.25"), start + dt.timedelta(hours=6, minutes=44)),
        (3, 1, 4, start, 1, D("7.25"), D("7.25"), start + dt.timedelta(hours=6, minutes=46)),
        (4, 2, 99, start, 1, D("1.00"), D("1.00"), start),
    ]
    later = dt.datetime(2025, 3, 2, 12, 0)
    source = str(tmp_path / "items")
    _arrivals(spark, rows, ORDER_ITEMS.schema, source, 1)
    _arrivals(spark, [(9, 9, 99, later, 1, D("1.00"), D("1.00"), later)], ORDER_ITEMS.schema, source, 1)
    result, ckpt = str(tmp_path / "result"), str(tmp_path / "ckpt")
    streams.run_seller_hourly_revenue(spark, source, t.products, result, ckpt, 1, arrival_limit="8 hours")
    got = sorted(tuple(r) for r in spark.read.parquet(result).collect())
    assert got == [(dt.datetime(2025, 3, 1, 10, 0), 1, 2, D("20.00")), (dt.datetime(2025, 3, 1, 10, 0), 2, 1, D("7.25"))]


def test_streams_match_batch_on_shuffled_input(spark, tmp_path):
    t = shop(spark)
    items = list(reversed(item_rows()))
    late = [(77, 3, 1, dt.datetime(2025, 3, 31, 23, 59, 59), 1, D("10.00"), D("10.00"),
             dt.datetime(2025, 4, 1, 0, 30, 0))]
    source = str(tmp_path / "items")
    _arrivals(spark, items[:8] + late + items[8:], ORDER_ITEMS.schema, source, 5)
    daily, hourly = str(tmp_path / "daily"), str(tmp_path / "hourly")
    streams.run_daily_units_on_time(spark, source, daily, str(tmp_path / "c1"), 1)
    streams.run_seller_hourly_revenue(spark, source, t.products, hourly, str(tmp_path / "c2"), 1)
    days = {r.order_day: (r.items, r.units_sold) for r in spark.read.parquet(daily).collect()}
    assert days[dt.date(2025, 3, 31)] == (3, 3) and sum(v[0] for v in days.values()) == len(items) + 1
    hours = {(r.window_start, r.seller_id): r.units_sold for r in spark.read.parquet(hourly).collect()}
    assert hours[(dt.datetime(2025, 3, 31, 23, 0), 1)] == 1 and hours[(dt.datetime(2025, 3, 31, 23, 0), 2)] == 2
