"""Layouts keep every row and prune reads; loads obey their laws; refreshes resume; snapshots never repeat."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.__main__ import main
from cartwheel.operators import profiles, reports
from cartwheel.plans import layout, loading, refresh
from cartwheel.sources import storage
from cartwheel.sources.tables import ShopTables, table_path

from support import duck, scale_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def partitioned(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("monthly"))
    t = ShopTables(spark, scale_dir("odd"))
    layout.partition_facts_by_month(t, folder)
    return t, folder


def test_partitioned_copy_holds_the_same_rows(spark, partitioned):
    t, folder = partitioned
    for name in ("order_headers", "order_items"):
        copy = spark.read.parquet(table_path(folder, name)).drop("order_month")
        assert copy.count() == t.table(name).count()
        assert copy.exceptAll(t.table(name).select(*copy.columns)).isEmpty()


@pytest.mark.parametrize("window", [("2025-03-01", "2025-03-31"), ("2024-12-15", "2025-01-10"),
                                    ("2025-05-20", "2025-06-30"), ("2025-02-10", "2025-04-20")])
def test_pruned_reads_match_plain_reads(spark, partitioned, window):
    t, folder = partitioned
    copy = storage.read_month_window(spark, table_path(folder, "order_headers"), *window)
    got = profiles.count_orders_in_period(copy, *window).first()[0]
    assert got == profiles.count_orders_in_period(t.order_headers, *window).first()[0]
    plan = plan_text(copy)
    assert "PartitionFilters: [" in plan and "order_month" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_month_predicate_reads_only_touched_partitions(spark, partitioned):
    _, folder = partitioned
    copy = storage.read_month_window(spark, table_path(folder, "order_headers"), "2025-03-01", "2025-03-31")
    months = {r[0] for r in copy.select("order_month").distinct().collect()}
    assert months == {"2025-03"}
    reaching_out = storage.read_month_window(spark, table_path(folder, "order_headers"), "2025-05-01", "2025-06-30")
    assert {r[0] for r in reaching_out.select("order_month").distinct().collect()} == {"2025-05", None}


def test_reports_agree_on_plain_and_partitioned_tables(spark, partitioned):
    t, folder = partitioned
    copy = ShopTables(spark, folder, {"products": t.products})
    plain = reports.monthly_revenue_report(t.order_headers, t.order_items, t.products).collect()
    moved = reports.monthly_revenue_report(copy.order_headers.drop("order_month"),
                                           copy.order_items.drop("order_month"), t.products).collect()
    assert sorted(plain) == sorted(moved)


def test_clustered_copy_is_unchanged_and_sorted(spark, tmp_path):
    t = ShopTables(spark, scale_dir("sf0.01"))
    layout.cluster_facts_for_lookup(t, str(tmp_path))
    items = spark.read.parquet(table_path(str(tmp_path), "order_items"))
    assert items.exceptAll(t.order_items).isEmpty() and t.order_items.exceptAll(items).isEmpty()
    assert os.path.isdir(os.path.join(str(tmp_path), "order_items_stats.parquet"))
    lookup = items.filter(F.col("product_id") == 7)
    assert "PushedFilters: [IsNotNull(product_id), EqualTo(product_id,7)]" in plan_text(lookup)


def row_group_ranges(path: str, column: str) -> list[tuple]:
    """Smallest and largest value of a column in every row group of a stored table."""
    groups = []
    for file in glob.glob(os.path.join(path, "*.parquet")):
        meta = pq.ParquetFile(file).metadata
        at = meta.schema.to_arrow_schema().get_field_index(column)
        found = [meta.row_group(i).column(at).statistics for i in range(meta.num_row_groups)]
        groups += [(s.min, s.max) for s in found if s is not None and s.has_min_max]
    return groups


def test_lookups_on_clustered_copies_touch_few_row_groups(spark, tmp_path):
    t = ShopTables(spark, scale_dir("sf0.01"))
    items, headers = str(tmp_path / "items"), str(tmp_path / "headers")
    storage.cluster_table(t.order_items, items, ["product_id", "order_id"], files=40)
    storage.cluster_table(t.order_headers, headers, ["status", "total_amount"], files=40)
    sold = t.order_items.groupBy("product_id").count().orderBy("count").collect()
    usual = sold[len(sold) // 2]["product_id"]
    groups = row_group_ranges(items, "product_id")
    assert len(groups) >= 30 and sum(low <= usual <= high for low, high in groups) <= 2
    groups = row_group_ranges(headers, "status")
    statuses = [r["status"] for r in t.order_headers.filter("status is not null").groupBy("status").count().orderBy("count").collect()]
    assert sum(low <= statuses[0] <= high for low, high in groups) <= 3
    largest = t.order_headers.agg(F.max("total_amount")).first()[0]
    groups = row_group_ranges(headers, "total_amount")
    assert sum(high >= largest for _, high in groups) <= 2


def test_a_report_for_one_seller_and_month_from_the_command_line(spark, tmp_path):
    source, out = scale_dir("sf0.01"), str(tmp_path / "report.parquet")
    chosen = {"from_date": "2025-03-01", "to_date": "2025-03-31", "seller_id": 3}
    options = [part for name, value in chosen.items() for part in ("--set", f"{name}={value}")]
    assert main(["monthly_revenue_report", source, "--show", "0", "--out", out, *options]) == 0
    t = ShopTables(spark, source)
    want = reports.monthly_revenue_report(t.order_headers, t.order_items, t.products, **chosen).collect()
    assert len(want) == 1 and spark.read.parquet(out).collect() == want
    with pytest.raises(SystemExit):
        main(["revenue_per_month", source, "--set", "seller_id=3"])


def test_reports_do_not_depend_on_the_session_time_zone(spark):
    path = scale_dir("sf0.01")
    before = sorted(jobs.monthly_revenue_report(spark, path).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = sorted(jobs.monthly_revenue_report(spark, path).collect())
        hours = sorted(jobs.hourly_order_profile(spark, path).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert hours == sorted(jobs.hourly_order_profile(spark, path).collect())


def test_no_python_udfs_or_cartesian_products(spark):
    path = scale_dir("sf0.001")
    for name in ("monthly_revenue_report", "seller_performance_report", "check_row_constraints",
                 "promotion_window_sales", "final_validation_report", "category_rollup_revenue"):
        plan = plan_text(getattr(jobs, name)(spark, path))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_loads_account_for_every_distinct_row(spark, tmp_path):
    source = scale_dir("odd")
    base = str(tmp_path)
    dims = loading.load_catalog_tables(spark, source, f"{base}/tables", f"{base}/quarantine", f"{base}/staging")
    facts = loading.load_order_facts(spark, source, f"{base}/tables", f"{base}/facts", f"{base}/quarantine",
                                     f"{base}/staging")
    con = duck(source)
    for r in dims.collect() + facts.collect():
        distinct = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {r.table_name})").fetchall()[0][0]
        assert r.rows_written + r.rows_quarantined == distinct, r.table_name
    loaded = ShopTables(spark, f"{base}/facts")
    assert profiles.orphan_order_items(loaded.order_headers, loaded.order_items).first()[0] == 0
    q = spark.read.parquet(table_path(f"{base}/quarantine", "order_headers"))
    assert q.filter(F.array_contains("broken_rules", "status_domain")).count() > 0
    # A rerun replaces instead of appending.
    again = loading.load_catalog_tables(spark, source, f"{base}/tables2", f"{base}/quarantine2", f"{base}/staging2")
    assert sorted(again.collect()) == sorted(dims.collect())


def test_dimension_replace_refused_while_facts_exist(spark, tmp_path):
    t = ShopTables(spark, scale_dir("sf0.001"))
    storage.write_table(t.order_headers, table_path(str(tmp_path), "order_headers"))
    with pytest.raises(storage.WriteRefused):
        storage.write_table(t.shoppers, table_path(str(tmp_path), "shoppers"), table="shoppers")
    assert not os.path.exists(table_path(str(tmp_path), "shoppers"))


def test_snapshot_rejects_a_repeated_key(spark, tmp_path):
    t = ShopTables(spark, scale_dir("sf0.001"))
    path = table_path(str(tmp_path), "monthly_revenue_snapshot")
    report = reports.monthly_revenue_report(t.order_headers, t.order_items, t.products)
    at = dt.datetime(2025, 6, 1, 8)
    n = storage.append_snapshot(report, path, at)
    with pytest.raises(storage.SnapshotExists):
        storage.append_snapshot(report, path, at)
    assert spark.read.parquet(path).count() == n
    storage.append_snapshot(report, path, at + dt.timedelta(days=1))
    assert spark.read.parquet(path).count() == 2 * n


def test_refresh_resumes_without_redoing_or_doubling(spark, tmp_path):
    run = str(tmp_path / "run")
    first = {r.step: r.status for r in refresh.end_to_end_refresh(spark, scale_dir("sf0.001"), run).collect()}
    assert set(first.values()) == {"done"}
    snap = table_path(os.path.join(run, "snapshots"), "monthly_revenue_snapshot")
    rows = spark.read.parquet(snap).count()
    ledger = spark.read.parquet(os.path.join(run, "_steps.parquet")).count()
    second = {r.step: r.status for r in refresh.end_to_end_refresh(spark, scale_dir("sf0.001"), run).collect()}
    assert set(second.values()) == {"done"}
    assert spark.read.parquet(snap).count() == rows
    assert spark.read.parquet(os.path.join(run, "_steps.parquet")).count() == ledger
    assert os.path.isdir(os.path.join(run, "final_validation.parquet"))


def test_refresh_stops_at_a_failed_step(spark, tmp_path):
    source = str(tmp_path / "source")
    t = ShopTables(spark, scale_dir("sf0.001"))
    for name in ("brands", "categories", "sellers", "products"):
        t.table(name).write.parquet(table_path(source, name))
    statuses = [r.status for r in refresh.end_to_end_refresh(spark, source, str(tmp_path / "run")).collect()]
    assert statuses == ["failed"] + ["skipped"] * 5


def test_item_copies_prune_like_headers(spark, partitioned):
    t, folder = partitioned
    window = ("2025-04-01", "2025-04-30")
    copy = storage.read_month_window(spark, table_path(folder, "order_items"), *window)
    assert {r[0] for r in copy.select("order_month").distinct().collect()} == {"2025-04"}
    from cartwheel.functions.dates import in_window
    assert copy.count() == t.order_items.filter(in_window("order_date", *window)).count()


def test_delays_ignore_daylight_saving_in_the_session_zone(spark):
    from decimal import Decimal as Dec
    from cartwheel.operators import insights
    from cartwheel.schema import ORDER_ITEMS
    gap = dt.datetime(2025, 3, 9, 2, 30)  # inside the spring-forward gap of America/Los_Angeles
    rows = [(1, 1, 1, gap, 1, Dec("1.00"), Dec("1.00"), gap + dt.timedelta(days=1, seconds=1)),
            (2, 2, 1, gap - dt.timedelta(hours=1), 1, Dec("1.00"), Dec("1.00"), gap + dt.timedelta(hours=23))]
    items = spark.createDataFrame(rows, ORDER_ITEMS.schema)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = insights.late_item_report(items).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(r.items, r.late_items, r.max_delay_seconds) for r in got] == [(2, 1, 86_401)]


def test_a_hot_order_is_split_and_counted_right(spark):
    from cartwheel.functions.dates import ntz_literal
    t = ShopTables(spark, scale_dir("sf0.1"))
    hot = t.order_headers.filter("status = 'PAID'").orderBy("order_id").first()
    third = F.pmod(F.xxhash64("order_item_id"), F.lit(3)) == 0  # a third of all items moved onto one order
    skewed = t.order_items.select(
        "order_item_id", F.when(third, F.lit(hot.order_id)).otherwise(F.col("order_id")).alias("order_id"),
        "product_id", F.when(third, ntz_literal(hot.order_date)).otherwise(F.col("order_date")).alias("order_date"),
        "quantity", "unit_price", "subtotal", "created_at")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = reports.monthly_revenue_report(t.order_headers, skewed, t.products, "2024-01-01", "2026-12-31")
        split = sorted(tuple(r) for r in df.collect())
        assert "skew=true" in plan_text(df)
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
        whole = sorted(tuple(r) for r in
                       reports.monthly_revenue_report(t.order_headers, skewed, t.products, "2024-01-01", "2026-12-31")
                       .collect())
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert split == whole
