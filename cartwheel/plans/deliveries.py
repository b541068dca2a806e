"""Fact tables that grow with every delivery of orders and items.

A delivery adds the rows that are new, holds back items whose order header has
not come yet, and sets the totals of the orders it touches. After it, the
stored facts hold what one load of all deliveries so far would have written.

Every delivery writes folders of its own (``delivery=<number>``) and never
changes those of an earlier one; a line in a ledger then publishes it. Items
are only ever added. Headers are stored anew for the months in which an order
is new or its total changes, and the latest copy of a month counts. A delivery
that stopped half-way is therefore invisible, and running it again overwrites
its own folders only.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.money import money
from cartwheel.operators.sales import ORDER_KEYS
from cartwheel.plans.loading import ITEMS_BY_PRODUCT, NO_HEADER, flag_repeated_keys, flag_rows, quarantine_rows
from cartwheel.schema import ORDER_HEADERS, ORDER_ITEMS, TableSpec
from cartwheel.sources import storage
from cartwheel.sources.tables import table_path

LEDGER = "delivery int, months array<string>, headers_added bigint, items_added bigint, items_waiting bigint, rows_quarantined bigint"


def _in_months(months: list[str | None]) -> Column:
    """Rows of these month partitions; null is the partition outside the declared months."""
    inside = F.col("order_month").isin([m for m in months if m is not None])
    return inside | F.col("order_month").isNull() if None in months else inside


def _months(rows: DataFrame) -> list[str | None]:
    """The month partitions that hold the orders of ``rows``: a handful, however many rows there are."""
    starts = rows.select(F.trunc("order_date", "MM").cast("timestamp_ntz").alias("order_date")).distinct()
    return [r[0] for r in starts.select(storage.order_month()).distinct().collect()]


@dataclass
class FactStore:
    """Facts in ``folder``, kept up to date by :meth:`apply`.

    The shop's tables promise that rows equal in ``order_id`` or
    ``order_item_id`` are copies, so a key that is stored already is not new.
    """

    spark: SparkSession
    folder: str

    def ledger(self) -> DataFrame:
        """One row per published delivery: its number, the months whose headers it stored, and what it did."""
        path = table_path(self.folder, "deliveries")
        if not storage.path_exists(self.spark, path):
            return self.spark.createDataFrame([], LEDGER)
        return self.spark.read.schema(LEDGER).parquet(path)

    def _rows(self, kind: str, spec: TableSpec, published: Column | None) -> DataFrame:
        path = table_path(os.path.join(self.folder, kind), spec.name)
        columns = [*spec.columns, "order_month"]
        if published is None or not storage.path_exists(self.spark, path):
            # Known to be empty before it runs, so that nothing is shuffled to look it up.
            return self.spark.createDataFrame([], spec.schema).withColumn("order_month", F.lit(None).cast("string")).limit(0)
        fields = [f"{f.name} {f.dataType.simpleString()}" for f in spec.schema.fields]
        rows = self.spark.read.schema(", ".join([*fields, "order_month string", "delivery int"])).parquet(path)
        return rows.filter(published).select(*columns)

    def _stored(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        done = [(r["delivery"], r["months"]) for r in self.ledger().select("delivery", "months").collect()]
        latest = {month: number for number, months in sorted(done) for month in months}
        numbers = [number for number, _ in done]
        headers = None
        for number in sorted(set(latest.values())):
            part = (F.col("delivery") == number) & _in_months([m for m, n in latest.items() if n == number])
            headers = part if headers is None else headers | part
        return (
            self._rows("facts", ORDER_HEADERS, headers),
            self._rows("facts", ORDER_ITEMS, F.col("delivery").isin(numbers) if numbers else None),
            self._rows("waiting", ORDER_ITEMS, F.col("delivery") == max(numbers) if numbers else None),
        )

    def facts(self) -> tuple[DataFrame, DataFrame]:
        """The published order headers and items."""
        headers, items, _ = self._stored()
        return headers.drop("order_month"), items.drop("order_month")

    def _path(self, kind: str, name: str, number: int) -> str:
        return os.path.join(table_path(os.path.join(self.folder, kind), name), f"delivery={number}")

    def _write(self, rows: DataFrame, kind: str, name: str, number: int, by_month: bool = False) -> tuple[DataFrame, int]:
        """A table of this delivery, written and read back, with its number of rows.

        By month, every task writes its rows into the folders of their months:
        they are worked out once and not shuffled again.
        """
        path = self._path(kind, name, number)
        if by_month:
            written = storage.write_table(rows.withColumn("order_month", storage.order_month()), path, partition_by=["order_month"])
        else:
            written = storage.write_table(rows, path)
        if not written:
            return rows.limit(0), 0
        stored = self.spark.read.schema(rows.schema).parquet(path)
        return stored, written

    def apply(self, number: int, headers: DataFrame, items: DataFrame, shoppers: DataFrame, products: DataFrame) -> None:
        """Add delivery ``number``. Applied already, it changes nothing; an earlier number than the last is refused.

        Invalid rows go to ``quarantine`` with the rules they break. An item
        that only lacks a valid header waits and is tried again with every delivery.
        """
        applied = [r[0] for r in self.ledger().select("delivery").collect()]
        if number in applied:
            return
        if applied and number < max(applied):
            raise ValueError(f"delivery {number} comes after delivery {max(applied)}")
        old_headers, old_items, waiting = self._stored()

        new = headers.select(*ORDER_HEADERS.columns)
        new = new.join(old_headers.filter(_in_months(_months(headers))).select("order_id"), "order_id", "left_anti")
        judged, _ = self._write(flag_rows(new, ORDER_HEADERS, {"shoppers": shoppers}).distinct(), "judged", "order_headers", number)
        judged = flag_repeated_keys(judged, ORDER_HEADERS)
        valid = judged.filter(F.size("broken_rules") == 0).drop("broken_rules")

        new = items.select(*ORDER_ITEMS.columns).unionByName(waiting.drop("order_month"))
        months = list(set(_months(items)) | set(_months(waiting)))
        new = new.join(old_items.filter(_in_months(months)).select("order_item_id"), "order_item_id", "left_anti")
        keys = old_headers.filter(_in_months(months)).select(*ORDER_KEYS).unionByName(valid.select(*ORDER_KEYS))
        # Copies are removed where the header was looked up, which takes no shuffle of its own.
        flagged = flag_rows(new, ITEMS_BY_PRODUCT, {"products": products}, {NO_HEADER: (keys, tuple(ORDER_KEYS))})
        judged_items, _ = self._write(flagged.dropDuplicates([*ORDER_KEYS, "order_item_id", "broken_rules"]), "judged", "order_items", number)
        only_header = F.col("broken_rules") == F.array(F.lit(NO_HEADER))
        added, n_added = self._write(
            judged_items.filter(F.size("broken_rules") == 0).drop("broken_rules"), "facts", "order_items", number, by_month=True)
        held = judged_items.filter(only_header).drop("broken_rules").withColumn("order_month", storage.order_month())
        _, n_waiting = self._write(held, "waiting", "order_items", number)
        refused = quarantine_rows(judged, "order_headers").unionByName(quarantine_rows(judged_items.filter(~only_header), "order_items"))
        _, n_refused = self._write(refused, "quarantine", "rows", number)

        touched = valid.select(*ORDER_KEYS).unionByName(added.select(*ORDER_KEYS))
        months, touched = _months(touched), touched.distinct()
        totals = (
            old_items.filter(_in_months(months)).select(*ORDER_KEYS, "subtotal").unionByName(added.select(*ORDER_KEYS, "subtotal"))
            .join(touched, ORDER_KEYS, "left_semi").groupBy(*ORDER_KEYS).agg(money(F.sum("subtotal"), 12).alias("_total"))
        )
        current = old_headers.filter(_in_months(months)).drop("order_month").unionByName(valid).join(totals, ORDER_KEYS, "left")
        current = current.withColumn("total_amount", F.coalesce("_total", "total_amount")).select(*ORDER_HEADERS.columns)
        self._write(current, "facts", "order_headers", number, by_month=True)

        row = (number, months, valid.count(), n_added, n_waiting, n_refused)
        storage.write_table(self.spark.createDataFrame([row], LEDGER), table_path(self.folder, "deliveries"), mode="append")
        for name in ("order_headers", "order_items"):
            storage.discard(self.spark, self._path("judged", name, number))
