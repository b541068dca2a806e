"""How orders move through their statuses, from the history of status changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import DateLike, day_of, ntz_literal, window_bounds
from cartwheel.functions.money import exact_ratio
from cartwheel.operators.sales import ORDER_KEYS, orders_view
from cartwheel.schema import ORDER_STATUS_HISTORY
from cartwheel.sources.tables import distinct_rows

DELIVERY_HOURS = 7 * 24


def latest_change(*columns: str) -> Column:
    """The change that counts among several: the last one, and at equal times the one with the greatest id."""
    return F.max(F.struct("changed_at", "change_id", *columns))


def order_status_by_day(history: DataFrame, from_date: DateLike = "2025-01-01", to_date: DateLike = "2025-05-31") -> DataFrame:
    """Orders standing in each status at the end of each day of the window, in any status they had so far.

    A change moves one order from a status to another on one day. Such moves
    are added up per day and status, and running totals over the days give the
    counts, so the work grows with the changes and not with orders times days.
    """
    bounds = window_bounds(from_date, to_date)
    schema = "day date, status string, order_count bigint"
    if bounds is None:
        return history.sparkSession.createDataFrame([], schema)
    first, end = bounds[0].date(), bounds[1].date()
    # Only an order's last status of a day matters, which also keeps an order with very many changes short.
    ends = history.filter(F.col("changed_at") < ntz_literal(bounds[1])).groupBy("order_id", day_of("changed_at").alias("day"))
    ends = ends.agg(latest_change("status").alias("last")).select("order_id", "day", "last.status")
    following = F.lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    stays = ends.withColumn("until", F.coalesce(following, F.lit(end))).withColumn("since", F.greatest("day", F.lit(first))).filter("until > since")
    moves = stays.select("status", F.explode(F.array(
        F.struct(F.col("since").alias("day"), F.lit(1).alias("orders")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("orders")))).alias("m"))
    moves = moves.groupBy("status", "m.day").agg(F.sum("m.orders").alias("orders"))
    days = F.sequence(F.lit(first), F.lit(end - dt.timedelta(days=1)))
    every_day = moves.select("status").distinct().select("status", F.explode(days).alias("day"), F.lit(0).cast("bigint").alias("orders"))
    per_day = moves.unionByName(every_day).groupBy("status", "day").agg(F.sum("orders").alias("orders"))
    so_far = F.sum("orders").over(Window.partitionBy("status").orderBy("day"))
    return per_day.select("day", "status", so_far.alias("order_count")).filter((F.col("order_count") > 0) & (F.col("day") < F.lit(end)))


def seller_weekly_fulfilment(headers: DataFrame, items: DataFrame, products: DataFrame, history: DataFrame) -> DataFrame:
    """Per week of the order and seller: orders, those delivered within 7 days of their order time, and their share.

    An order with products of several sellers counts once for each.
    """
    orders = orders_view(headers, columns=["order_date"])
    deliveries = history.filter(F.col("status") == "DELIVERED").select("order_id", "changed_at")
    in_time = (F.col("changed_at") >= F.col("order_date")) & (F.col("changed_at") <= F.timestamp_add("HOUR", F.lit(DELIVERY_HOURS), "order_date"))
    delivered = orders.join(deliveries, "order_id").filter(in_time).select("order_id").distinct()
    orders = orders.join(delivered.withColumn("delivered", F.lit(1)), "order_id", "left")
    sold = items.select(*ORDER_KEYS, "product_id").join(orders, ORDER_KEYS).join(products.select("product_id", "seller_id"), "product_id")
    sold = sold.groupBy("seller_id", *ORDER_KEYS).agg(F.max("delivered").alias("delivered"))
    week = F.date_trunc("week", F.col("order_date")).cast("date").alias("week_start")
    per_week = sold.groupBy(week, "seller_id").agg(F.count(F.lit(1)).alias("order_count"), F.count("delivered").alias("delivered_count"))
    return per_week.withColumn("delivered_percentage", exact_ratio(100 * F.col("delivered_count"), F.col("order_count"), 2, 7))


def current_order_status(history: DataFrame) -> DataFrame:
    """Every order's latest status, when it was set, and how many changes the order had."""
    last = distinct_rows(history, ORDER_STATUS_HISTORY).groupBy("order_id").agg(latest_change("status").alias("last"), F.count(F.lit(1)).alias("change_count"))
    return last.select("order_id", "last.status", "last.changed_at", "change_count")
