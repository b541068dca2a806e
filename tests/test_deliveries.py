"""Facts that grow by deliveries: late headers, repeated deliveries, stops, and the law of one full load."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import layout, loading
from cartwheel.plans.deliveries import FactStore
from cartwheel.schema import ORDER_HEADERS, ORDER_ITEMS
from cartwheel.sources import storage
from cartwheel.sources.tables import ShopTables, table_path

from shop_case import header_rows, item_rows, shop
from support import scale_dir, spark_rows


def contents(store: FactStore) -> tuple:
    headers, items = store.facts()
    return spark_rows(headers), spark_rows(items)


@pytest.fixture()
def parents(spark):
    """Shoppers 1 to 3 and the products of the small shop."""
    return spark.range(1, 4).withColumnRenamed("id", "shopper_id"), shop(spark).products


def test_late_headers_and_items_are_joined_and_totals_follow(spark, tmp_path, parents):
    headers, items = header_rows(), item_rows()
    give = lambda h, i: (spark.createDataFrame(h, ORDER_HEADERS.schema), spark.createDataFrame(i, ORDER_ITEMS.schema))
    store = FactStore(spark, str(tmp_path))
    # Order 1 comes without its second item, order 2 without its header.
    store.apply(1, *give([headers[0]], [i for i in items if i[1] <= 2 and i[0] != 12]), *parents)
    h, i = store.facts()
    assert {r.order_id: r.total_amount for r in h.collect()} == {1: Decimal("10.00")} and [r.order_item_id for r in i.collect()] == [11]
    assert store.ledger().first().items_waiting == 3
    bad = (99, 3, 1, headers[2][2], 0, Decimal("1.00"), Decimal("0.00"), headers[2][2])  # no quantity
    store.apply(2, *give(headers[1:3], [i for i in items if i[0] == 12 or i[1] == 3] + [bad]), *parents)
    h, i = store.facts()
    assert {r.order_id: r.total_amount for r in h.collect()} == {1: Decimal("20.00"), 2: Decimal("45.00"), 3: Decimal("12.25")}
    assert i.count() == 7
    refused = spark.read.parquet(table_path(f"{tmp_path}/quarantine", "rows")).collect()
    assert [(r.table_name, r.broken_rules) for r in refused] == [("order_items", ["quantity_positive"])]
    before = contents(store)
    store.apply(3, *give(headers[:3], [i for i in items if i[1] <= 3]), *parents)  # everything again
    assert contents(store) == before
    with pytest.raises(ValueError, match="comes after"):
        store.apply(0, *give([], []), *parents)


def test_a_stopped_delivery_is_invisible_and_can_be_repeated(spark, tmp_path, parents, monkeypatch):
    t = shop(spark)
    store = FactStore(spark, str(tmp_path))
    first = t.order_headers.filter("order_id < 3"), t.order_items.filter("order_id < 3")
    store.apply(1, *first, *parents)
    before, write = contents(store), storage.write_table

    def stop_at_ledger(df, path, **options):
        if path == table_path(str(tmp_path), "deliveries"):
            raise RuntimeError("stopped")
        return write(df, path, **options)

    monkeypatch.setattr(storage, "write_table", stop_at_ledger)
    with pytest.raises(RuntimeError, match="stopped"):
        store.apply(2, t.order_headers, t.order_items, *parents)
    assert contents(store) == before
    monkeypatch.undo()
    store.apply(2, t.order_headers, t.order_items, *parents)
    after = contents(store)
    assert len(after[0]) == 6 and len(after[1]) == len(item_rows())
    store.apply(2, t.order_headers, t.order_items, *parents)
    assert contents(store) == after


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_deliveries_equal_one_full_load(spark, tmp_path, folder):
    source, base = scale_dir(folder), str(tmp_path)
    t, store = ShopTables(spark, source), FactStore(spark, f"{base}/store")
    for number in range(3):  # dealt out without regard to time, so headers and items often come apart
        part = lambda rows, key: rows.filter(F.pmod(F.xxhash64(key), F.lit(3)) == number)
        store.apply(number, part(t.order_headers, "order_id"), part(t.order_items, "order_item_id"), t.shoppers, t.products)
    loading.load_order_facts(spark, source, source, f"{base}/facts", f"{base}/quarantine", f"{base}/work")
    loaded = [spark.read.parquet(table_path(f"{base}/facts", s.name)).select(*s.columns) for s in (ORDER_HEADERS, ORDER_ITEMS)]
    assert contents(store) == (spark_rows(layout.backfill_order_totals(*loaded)), spark_rows(loaded[1]))


def test_stored_rows_are_worked_out_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    headers = shop(spark).order_headers
    stored, written = FactStore(spark, str(tmp_path))._write(headers.mapInArrow(watched, headers.schema), "facts", "order_headers", 1, by_month=True)
    assert seen.value == written == headers.count() and spark_rows(stored.drop("order_month")) == spark_rows(headers)
