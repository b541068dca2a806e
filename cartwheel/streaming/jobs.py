"""Structured Streaming versions of the running reports and the exactly-once item ingest.

Sources are folders of Parquet files that arrive over time (``readStream``
with the declared schema). Every query keeps its progress and state in a
checkpoint folder, so a restart after a stop resumes at the first
unprocessed file without losing or double-counting rows. Results are
published after every micro-batch through ``foreachBatch`` into a table
folder; a re-run of a batch rewrites the same content.

Results do not depend on the order in which rows arrive. What a stream has to
remember about rows seen (keys for de-duplication, windows still open) is kept
in the RocksDB state store: on disk and checkpointed, with only a cache in
memory. The on-time daily units and the seller hourly revenue take an
``arrival_limit`` from callers who know how late a row can arrive; they then
forget what is older.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.dates import DateLike, day_of, in_window, instant_wall_clock, month_start, wall_clock_instant
from cartwheel.functions.money import money
from cartwheel.operators.fulfilment import latest_change
from cartwheel.operators.sales import ORDER_KEYS, orders_view
from cartwheel.schema import ORDER_HEADERS, ORDER_ITEMS, ORDER_STATUS_HISTORY
from cartwheel.sources import storage

STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside use the RocksDB state store, unless the session names a provider of its own."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    if before not in (None, "", _DEFAULT_PROVIDER):
        yield
        return
    spark.conf.set(key, STATE_STORE_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(key)


def read_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files arriving in ``source_dir``, under the declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def publish_complete(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink for complete-mode results: each batch replaces the published table."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        storage.write_table(batch, path, mode="replace")

    return sink


class StreamUnfinished(RuntimeError):
    """A stream was stopped by its time limit before its input was processed."""


def run_to_end(spark: SparkSession, writer, stop_after_batches: int | None = None, timeout_s: float | None = None) -> StreamingQuery:
    """Start a query; without a stop point, process everything available and finish.

    With ``stop_after_batches`` the query is stopped once that many batches
    have completed, as an operator stopping a job would. There is no time
    limit by default; past ``timeout_s`` the query is stopped and the call
    raises, since its result is incomplete.
    """
    if stop_after_batches is None:
        with _state_on_disk(spark):
            q = writer.trigger(availableNow=True).start()
        ended = q.awaitTermination(timeout_s) if timeout_s is not None else q.awaitTermination()
        if ended is False:
            q.stop()
            raise StreamUnfinished(f"input left after {timeout_s} seconds")
        if q.exception() is not None:
            raise q.exception()
        return q
    # A short trigger interval leaves the query idle between batches, where it is stopped.
    with _state_on_disk(spark):
        q = writer.trigger(processingTime="500 milliseconds").start()
    deadline = time.time() + (timeout_s if timeout_s is not None else float("inf"))
    while True:
        done = sum(1 for p in q.recentProgress if p.get("numInputRows", 0) > 0)
        if done >= stop_after_batches or q.exception() is not None:
            break
        if time.time() > deadline:
            q.stop()
            raise StreamUnfinished(f"fewer than {stop_after_batches} batches after {timeout_s} seconds")
        time.sleep(0.1)
    # Stop between batches rather than interrupting one; both are safe, this one is quieter.
    while time.time() < deadline and q.isActive and q.status.get("isTriggerActive"):
        time.sleep(0.05)
    q.stop()
    return q


# Monthly revenue ------------------------------------------------------------------


def monthly_revenue_stream(items: DataFrame, headers: DataFrame, products: DataFrame,
                           from_date: DateLike = "2025-01-01", to_date: DateLike = "2025-05-31") -> DataFrame:
    """The monthly revenue report over a stream of items joined to static headers and products.

    Items are de-duplicated across the stream on order_item_id; a second
    de-duplication on the order keys marks each order's first counted item,
    so the distinct order count becomes a plain sum in one aggregation.
    """
    orders = orders_view(headers, from_date, to_date, windowed=True, revenue_only=True, columns=["order_date"])
    counted = (
        items.filter(in_window("order_date", from_date, to_date))
        .dropDuplicates(["order_item_id"])
        .join(orders, ORDER_KEYS)
        .join(products.select("product_id"), "product_id")
        .withColumn("month_start", month_start("order_date"))
    )
    firsts = counted.dropDuplicates(ORDER_KEYS).select(
        "month_start", F.lit(1).alias("o"), F.lit(0).alias("u"), F.lit(0).cast("decimal(12,2)").alias("r")
    )
    lines = counted.select("month_start", F.lit(0).alias("o"), F.col("quantity").alias("u"), F.col("subtotal").alias("r"))
    return firsts.unionByName(lines).groupBy("month_start").agg(
        F.sum("o").cast("bigint").alias("order_count"),
        F.sum("u").cast("bigint").alias("units_sold"),
        money(F.sum("r")).alias("revenue"),
    )


def run_monthly_revenue(spark: SparkSession, source_dir: str, headers: DataFrame, products: DataFrame,
                        result_path: str, checkpoint: str, files_per_batch: int | None = None,
                        stop_after_batches: int | None = None) -> StreamingQuery:
    stream = monthly_revenue_stream(read_stream(spark, source_dir, ORDER_ITEMS.schema, files_per_batch), headers, products)
    writer = (stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish_complete(result_path)))
    return run_to_end(spark, writer, stop_after_batches)


# On-time daily units ------------------------------------------------------------------


def _first_copies(items: DataFrame, arrival_limit: str | None) -> DataFrame:
    """Each item once; with a limit, keys are forgotten once the newest order time is that far ahead."""
    if arrival_limit is None:
        return items.dropDuplicates(["order_item_id"])
    return items.withWatermark("event_time", arrival_limit).dropDuplicatesWithinWatermark(["order_item_id"])


def daily_units_on_time_stream(items: DataFrame, arrival_limit: str | None = None) -> DataFrame:
    """Daily items and units counting only items recorded within a day of their order time.

    Every such item counts once, however late it arrives. With
    ``arrival_limit`` (such as ``"25 hours"``) the caller states how far an
    item's order time can lie behind the newest one seen when it arrives; the
    state is then bounded, and later arrivals are dropped.
    """
    on_time = (
        items.filter(F.col("created_at").isNotNull() & F.col("order_date").isNotNull())
        .filter((F.col("created_at") >= F.col("order_date"))
                & (F.col("created_at") <= F.timestamp_add("HOUR", F.lit(24), F.col("order_date"))))
        .withColumn("event_time", wall_clock_instant("order_date"))
    )
    return _first_copies(on_time, arrival_limit).groupBy(day_of("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("items"), F.sum("quantity").cast("bigint").alias("units_sold")
    )


def run_daily_units_on_time(spark: SparkSession, source_dir: str, result_path: str, checkpoint: str,
                            files_per_batch: int | None = None, stop_after_batches: int | None = None,
                            arrival_limit: str | None = None) -> StreamingQuery:
    stream = daily_units_on_time_stream(read_stream(spark, source_dir, ORDER_ITEMS.schema, files_per_batch), arrival_limit)
    writer = (stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish_complete(result_path)))
    return run_to_end(spark, writer, stop_after_batches)


# Status counts ---------------------------------------------------------------------


def status_counts_stream(headers: DataFrame) -> DataFrame:
    """Running distinct orders and stored amount per stored status (null its own group)."""
    return headers.dropDuplicates(["order_id"]).groupBy("status").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"), money(F.sum("total_amount")).alias("amount")
    )


def run_status_counts(spark: SparkSession, source_dir: str, result_path: str, checkpoint: str,
                      files_per_batch: int | None = None, stop_after_batches: int | None = None) -> StreamingQuery:
    stream = status_counts_stream(read_stream(spark, source_dir, ORDER_HEADERS.schema, files_per_batch))
    writer = (stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish_complete(result_path)))
    return run_to_end(spark, writer, stop_after_batches)


# Exactly-once item ingest -------------------------------------------------------------


def ingest_batch(target: str) -> Callable[[DataFrame, int], None]:
    """Add a batch of new rows to the month-partitioned target, in folders of the batch's own.

    A batch that runs again after a stop replaces those folders, so nothing is
    written twice, and no stored row is read.
    """

    def sink(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.withColumn("order_month", storage.order_month("order_date")).withColumn("arrival_batch", F.lit(epoch_id))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("order_month", "arrival_batch").parquet(target))

    return sink


def run_item_ingest(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                    files_per_batch: int | None = None, stop_after_batches: int | None = None) -> StreamingQuery:
    """Add every distinct arriving item row to ``target`` exactly once.

    Rows seen are remembered in the checkpoint, so the cost of a batch does not
    grow with the target. A target belongs to its checkpoint: a filled one is
    refused under a new checkpoint, whose batch numbers would start again.
    """
    if storage.path_exists(spark, target) and not storage.path_exists(spark, checkpoint):
        raise storage.WriteRefused(f"{target} was filled under another checkpoint than {checkpoint}")
    stream = read_stream(spark, source_dir, ORDER_ITEMS.schema, files_per_batch).dropDuplicates()
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest_batch(target))
    return run_to_end(spark, writer, stop_after_batches)


# Seller hourly revenue ------------------------------------------------------------------

LATENESS_LIMIT = 6


def seller_hourly_revenue_stream(items: DataFrame, products: DataFrame, arrival_limit: str | None = None) -> DataFrame:
    """Hourly tumbling-window units and item revenue per seller, counting items recorded
    at most 6 hours after their window ends, however late they arrive.

    ``arrival_limit`` (such as ``"8 hours"``) bounds the state as in
    :func:`daily_units_on_time_stream`.
    """
    unique = _first_copies(items.withColumn("event_time", wall_clock_instant("order_date")), arrival_limit)
    windowed = (
        unique.withColumn("w", F.window("event_time", "1 hour"))
        .filter(F.col("created_at").isNotNull()
                & (F.col("created_at") <= F.timestamp_add("HOUR", F.lit(LATENESS_LIMIT), instant_wall_clock("w.end"))))
        .join(products.select("product_id", "seller_id"), "product_id")
    )
    return (
        windowed.groupBy(F.col("w"), "seller_id")
        .agg(F.sum("quantity").cast("bigint").alias("units_sold"), money(F.sum("subtotal")).alias("revenue"))
        .select(instant_wall_clock("w.start").alias("window_start"), "seller_id", "units_sold", "revenue")
    )


def run_seller_hourly_revenue(spark: SparkSession, source_dir: str, products: DataFrame, result_path: str,
                              checkpoint: str, files_per_batch: int | None = None,
                              stop_after_batches: int | None = None, arrival_limit: str | None = None) -> StreamingQuery:
    """Publish the windows after every batch, with corrections; under an ``arrival_limit``, each once it is final."""
    stream = seller_hourly_revenue_stream(read_stream(spark, source_dir, ORDER_ITEMS.schema, files_per_batch), products,
                                          arrival_limit)
    if arrival_limit is None:
        writer = (stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                  .foreachBatch(publish_complete(result_path)))
    else:
        writer = (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                  .format("parquet").option("path", result_path))
    return run_to_end(spark, writer, stop_after_batches)


# Current order status --------------------------------------------------------------------


def order_status_stream(changes: DataFrame) -> DataFrame:
    """Every order's latest change and number of changes so far; a change counts once, in any arrival order."""
    return changes.dropDuplicates(["change_id"]).groupBy("order_id").agg(
        latest_change("status").alias("last"), F.count(F.lit(1)).alias("change_count")
    ).select("order_id", "last.status", "last.changed_at", "change_count")


def run_order_status(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                     files_per_batch: int | None = None, stop_after_batches: int | None = None) -> StreamingQuery:
    """Keep the table that :func:`stored_order_status` reads up to date.

    Each batch adds the orders it changes, in a folder of its own that a
    repeated batch replaces, so its cost does not grow with the table.
    """
    if storage.path_exists(spark, target) and not storage.path_exists(spark, checkpoint):
        raise storage.WriteRefused(f"{target} was filled under another checkpoint than {checkpoint}")

    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/arrival_batch={epoch_id}")

    stream = order_status_stream(read_stream(spark, source_dir, ORDER_STATUS_HISTORY.schema, files_per_batch))
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    return run_to_end(spark, writer, stop_after_batches)


def stored_order_status(spark: SparkSession, target: str) -> DataFrame:
    """One row per order: its status, since when, and its number of changes, as of the latest batch that changed it."""
    rows = spark.read.parquet(target)
    columns = [c for c in rows.columns if c not in ("order_id", "arrival_batch")]
    return rows.groupBy("order_id").agg(F.max_by(F.struct(*columns), "arrival_batch").alias("r")).select("order_id", "r.*")
