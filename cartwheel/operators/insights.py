"""Seller, shopper, promotion and data-quality insights over the shop's facts.

All count identical repeated rows once and compare statuses exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import month_start, seconds_between
from cartwheel.functions.money import exact_ratio, money
from cartwheel.functions.status import DECLARED_STATUSES, REVERSED_STATUSES, is_revenue_status
from cartwheel.operators.numbering import number_rows
from cartwheel.operators.profiles import orders_with_item_totals
from cartwheel.operators.sales import ORDER_KEYS, items_view, orders_view, sales_lines
from cartwheel.schema import SHOPPERS
from cartwheel.sources.tables import distinct_rows


def _zero() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def seller_scorecard(sellers: DataFrame, products: DataFrame, items: DataFrame, headers: DataFrame) -> DataFrame:
    """One line per seller: products listed and sold, units, revenue, and cancelled or returned units.

    Items meet their order's status with a left join (items without a header
    still count as sold), copies are removed on (order keys, item id) in the
    join's own partitioning, and one aggregation per product yields all three
    sums, so the item table is shuffled once. The per-seller steps then see
    catalogue-sized inputs.
    """
    catalogue = products.select("product_id", "seller_id").filter(F.col("product_id").isNotNull()).distinct()
    listed = catalogue.groupBy("seller_id").agg(F.count("product_id").alias("products_listed"))
    statuses = orders_view(headers, columns=["order_date", "status"])
    lines = (
        items.select("order_item_id", *ORDER_KEYS, "product_id", "quantity", "subtotal")
        .join(statuses, ORDER_KEYS, "left")
        .dropDuplicates([*ORDER_KEYS, "order_item_id"])
    )
    reversed_qty = F.when(F.col("status").isin(*REVERSED_STATUSES), F.col("quantity")).otherwise(F.lit(0))
    per_product = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("u"), F.sum("subtotal").alias("r"), F.sum(reversed_qty).alias("x")
    )
    sold = (
        per_product.join(catalogue, "product_id")
        .groupBy("seller_id")
        .agg(F.count("product_id").alias("products_sold"), F.sum("u").alias("units_sold"), F.sum("r").alias("revenue"),
             F.sum("x").alias("cancelled_or_returned_units"))
    )
    base = distinct_rows(sellers.select("seller_id", "seller_name"), key=["seller_id"])
    return (
        base.join(listed, "seller_id", "left")
        .join(sold, "seller_id", "left")
        .select(
            "seller_id",
            "seller_name",
            F.coalesce("products_listed", F.lit(0)).cast("bigint").alias("products_listed"),
            F.coalesce("products_sold", F.lit(0)).cast("bigint").alias("products_sold"),
            F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
            money(F.coalesce("revenue", _zero())).alias("revenue"),
            F.coalesce("cancelled_or_returned_units", F.lit(0)).cast("bigint").alias("cancelled_or_returned_units"),
        )
        .orderBy("seller_id")
    )


def shopper_order_summary(headers: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per shopper who ordered: orders, revenue-status orders, amount spent on them, first and last order."""
    orders = orders_view(headers, columns=["shopper_id", "order_date", "status", "total_amount"])
    paid = is_revenue_status("status")
    per_shopper = orders.groupBy("shopper_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(paid).alias("paid_order_count"),
        F.sum(F.when(paid, F.col("total_amount"))).alias("spent"),
        F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"),
    )
    names = distinct_rows(shoppers.select("shopper_id", "shopper_name"), SHOPPERS)
    return per_shopper.join(names, "shopper_id", "left").select(
        "shopper_id",
        "shopper_name",
        F.col("order_count").cast("bigint"),
        F.col("paid_order_count").cast("bigint"),
        money(F.coalesce("spent", _zero())).alias("total_spent"),
        "first_order_at",
        "last_order_at",
    )


def promotion_window_sales(promotions: DataFrame, promotion_products: DataFrame, headers: DataFrame,
                           items: DataFrame) -> DataFrame:
    """Revenue-status sales of each promoted product within its promotion's dates, inclusive.

    The (small) promoted pairs meet the items first, on product_id, so only
    promoted items reach the join with the order headers. Both scans skip what
    lies outside the dates of all promotions. A reversed or null date range
    matches nothing.
    """
    first_day = promotions.agg(F.min("start_date").cast("timestamp_ntz")).scalar()
    day_after = promotions.agg(F.date_add(F.max("end_date"), 1).cast("timestamp_ntz")).scalar()
    promoted_time = (F.col("order_date") >= first_day) & (F.col("order_date") < day_after)
    headers, items = headers.filter(promoted_time), items.filter(promoted_time)
    pairs = (
        promotion_products.select("promotion_id", "product_id")
        .filter(F.col("product_id").isNotNull())
        .distinct()
        .join(promotions.select("promotion_id", "start_date", "end_date").dropDuplicates(["promotion_id"]),
              "promotion_id")
    )
    lines = items.select("order_item_id", *ORDER_KEYS, "product_id", "quantity", "subtotal")
    promoted = lines.join(pairs, "product_id").filter(
        F.to_date("order_date").between(F.col("start_date"), F.col("end_date"))
    )
    orders = orders_view(headers, revenue_only=True, columns=["order_date"])
    # Copies are removed after the semi-join, in the partitioning it already has.
    counted = promoted.join(orders, ORDER_KEYS, "left_semi").dropDuplicates(
        ["promotion_id", *ORDER_KEYS, "order_item_id"]
    )
    per_order = counted.groupBy("promotion_id", "product_id", *ORDER_KEYS).agg(
        F.sum("quantity").alias("u"), F.sum("subtotal").alias("r")
    )
    sales = per_order.groupBy("promotion_id", "product_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("u").alias("units_sold"), F.sum("r").alias("revenue")
    )
    return (
        pairs.select("promotion_id", "product_id")
        .join(sales, ["promotion_id", "product_id"], "left")
        .select(
            "promotion_id",
            "product_id",
            F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
            F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
            money(F.coalesce("revenue", _zero())).alias("revenue"),
        )
        .orderBy("promotion_id", "product_id")
    )


def status_mix_by_seller_month(headers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and item revenue per seller, month and stored status (null its own group)."""
    lines = sales_lines(headers, items, products, windowed=False, revenue_only=False,
                        order_columns=("status",), product_columns=("seller_id",))
    per_order = lines.withColumn("month", month_start("order_date")).groupBy(
        "seller_id", "month", "status", *ORDER_KEYS
    ).agg(F.sum("quantity").alias("u"), F.sum("subtotal").alias("r"))
    return (
        per_order.groupBy("seller_id", "month", "status")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("u").cast("bigint").alias("units_sold"),
            money(F.sum("r")).alias("revenue"),
        )
        .orderBy("seller_id", "month", F.col("status").asc_nulls_last())
    )


def shopper_monthly_cohorts(headers: DataFrame) -> DataFrame:
    """Shoppers by month of first paid order, and how many order again in each later month."""
    active = (
        orders_view(headers, revenue_only=True, columns=["shopper_id", "order_date"])
        .filter(F.col("shopper_id").isNotNull())
        .select("shopper_id", month_start("order_date").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("shopper_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = (
        (F.year("month") - F.year("cohort_month")) * 12 + (F.month("month") - F.month("cohort_month"))
    ).cast("int")
    return (
        active.join(cohorts, "shopper_id")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_shoppers"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "months_since", F.col("active_shoppers").cast("bigint"),
                F.col("cohort_size").cast("bigint"))
        .orderBy("cohort_month", "months_since")
    )


def hourly_order_profile(headers: DataFrame) -> DataFrame:
    """Orders and revenue-status orders by ISO weekday (1 = Monday) and hour of the stored order time."""
    orders = orders_view(headers, columns=["order_date", "status", "total_amount"])
    paid = is_revenue_status("status")
    return (
        orders.groupBy(
            (F.weekday("order_date") + 1).cast("int").alias("weekday"), F.hour("order_date").cast("int").alias("hour")
        )
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(paid).alias("paid_orders"),
            F.sum(F.when(paid, F.col("total_amount"))).alias("paid_amount"),
        )
        .select("weekday", "hour", F.col("orders").cast("bigint"), F.col("paid_orders").cast("bigint"),
                money(F.coalesce("paid_amount", _zero())).alias("paid_amount"))
        .orderBy("weekday", "hour")
    )


def duplicate_email_report(shoppers: DataFrame) -> DataFrame:
    """Addresses shared by two or more shoppers once surrounding spaces and case are ignored."""
    rows = distinct_rows(shoppers.select("shopper_id", "email"), key=["shopper_id", "email"]).filter(
        F.col("email").isNotNull()
    )
    return (
        rows.groupBy(F.lower(strip_spaces("email")).alias("email_key"))
        .agg(
            F.countDistinct("shopper_id").alias("shopper_count"),
            F.countDistinct("email").alias("exact_variants"),
            F.min("shopper_id").alias("first_shopper_id"),
        )
        .filter(F.col("shopper_count") >= 2)
        .select("email_key", F.col("shopper_count").cast("bigint"), F.col("exact_variants").cast("bigint"),
                "first_shopper_id")
        .orderBy("email_key")
    )


def delay_seconds(later: str, earlier: str) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (zone-less), truncated toward zero."""
    return seconds_between(later, earlier)


def late_item_report(items: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Per month: items, items recorded over a day late, items recorded before their order, longest delay."""
    lines = items_view(items, columns=["order_date", "created_at"]).filter(
        F.col("created_at").isNotNull() & F.col("order_date").isNotNull()
    )
    delay = delay_seconds("created_at", "order_date")
    return (
        lines.groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if(delay > late_after_seconds).alias("late_items"),
            F.count_if(delay < 0).alias("early_items"),
            F.max(delay).alias("max_delay_seconds"),
        )
        .select("month", *[F.col(c).cast("bigint") for c in ("items", "late_items", "early_items", "max_delay_seconds")])
        .orderBy("month")
    )


def price_drift_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product, distinct items sold at a unit price other than the list price."""
    lines = items_view(items, columns=["product_id", "unit_price"]).join(
        products.select("product_id", F.col("price").alias("list_price")), "product_id"
    )
    drift = F.col("unit_price") != F.col("list_price")
    return (
        lines.groupBy("product_id", "list_price")
        .agg(
            F.count_if(drift).alias("drift_items"),
            F.count(F.lit(1)).alias("all_items"),
            F.min(F.when(drift, F.col("unit_price"))).alias("min_unit_price"),
            F.max(F.when(drift, F.col("unit_price"))).alias("max_unit_price"),
        )
        .filter(F.col("drift_items") > 0)
        .select("product_id", "list_price", F.col("drift_items").cast("bigint"), F.col("all_items").cast("bigint"),
                "min_unit_price", "max_unit_price")
        .orderBy("product_id")
    )


def orders_without_items(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Per month, distinct orders with no item on (order_id, order_date), and the totals they carry."""
    orders = orders_view(headers, columns=["order_date", "total_amount"])
    empty = orders.join(items.select(*ORDER_KEYS), ORDER_KEYS, "left_anti")
    return (
        empty.groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders_without_items"),
            F.count_if(F.col("total_amount") == 0).alias("zero_total"),
            F.count_if(F.col("total_amount").isNull()).alias("null_total"),
            F.sum("total_amount").alias("stored"),
        )
        .select("month", F.col("orders_without_items").cast("bigint"), F.col("zero_total").cast("bigint"),
                F.col("null_total").cast("bigint"), money(F.coalesce("stored", _zero())).alias("stored_amount"))
        .orderBy("month")
    )


def status_spelling_report(headers: DataFrame) -> DataFrame:
    """Stored statuses outside the declared six, with the declared value each matches once trimmed and upper-cased."""
    orders = orders_view(headers, columns=["status"]).filter(
        F.col("status").isNull() | ~F.col("status").isin(*DECLARED_STATUSES)
    )
    folded = F.upper(strip_spaces("status"))
    return (
        orders.groupBy("status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("order_count"))
        .select("status", "order_count", F.when(folded.isin(*DECLARED_STATUSES), folded).alias("candidate"))
        .orderBy(F.col("status").asc_nulls_last())
    )


def revenue_reconciliation_by_month(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Per month, revenue from stored totals against revenue from item subtotals for revenue-status orders."""
    kept = orders_view(headers, revenue_only=True, columns=["order_date", "total_amount"])
    with_items = orders_with_item_totals(kept, items, "left")
    mismatch = F.col("item_total").isNotNull() & (F.col("total_amount") != F.col("item_total"))
    per_month = with_items.groupBy(month_start("order_date").alias("month")).agg(
        F.sum("total_amount").alias("h"),
        F.sum("item_total").alias("i"),
        F.count_if(mismatch).alias("mismatched_orders"),
    )
    item_rev = money(F.coalesce("i", _zero()))
    return per_month.select(
        "month",
        money("h").alias("header_revenue"),
        item_rev.alias("item_revenue"),
        money(F.col("h") - F.coalesce("i", _zero())).alias("difference"),
        F.col("mismatched_orders").cast("bigint"),
    ).orderBy("month")


def seller_reversal_rate(headers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per seller and month: units sold in any status, units in cancelled or returned orders, and their share.

    The share is 100 * reversed units / all units, rounded once to two places
    (null when the month's units sum to zero).
    """
    lines = sales_lines(headers, items, products, windowed=False, revenue_only=False,
                        order_columns=("status",), product_columns=("seller_id",))
    reversed_qty = F.when(F.col("status").isin(*REVERSED_STATUSES), F.col("quantity")).otherwise(F.lit(0))
    per_month = lines.groupBy("seller_id", month_start("order_date").alias("month")).agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum(reversed_qty).cast("bigint").alias("reversed_units"),
    )
    return per_month.select(
        "seller_id", "month", "units_sold", "reversed_units",
        exact_ratio(F.col("reversed_units") * 100, F.col("units_sold"), precision=7).alias("reversed_share_pct"),
    ).orderBy("seller_id", "month")


def late_items_by_seller(items: DataFrame, products: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Per seller and ISO week (Monday) of the order: distinct items, items recorded over a day late, longest delay."""
    lines = items_view(items, columns=["product_id", "order_date", "created_at"]).filter(
        F.col("created_at").isNotNull() & F.col("order_date").isNotNull()
    ).join(products.select("product_id", "seller_id"), "product_id")
    day = F.to_date("order_date")
    delay = delay_seconds("created_at", "order_date")
    return (
        lines.groupBy("seller_id", F.date_sub(day, F.weekday(day)).alias("week_start"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("items"),
            F.count_if(delay > late_after_seconds).cast("bigint").alias("late_items"),
            F.max(delay).cast("bigint").alias("max_delay_seconds"),
        )
        .orderBy("seller_id", "week_start")
    )


def shopper_repeat_interval(headers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per shopper with two or more paid orders: paid orders, gaps between consecutive ones, approximate median gap.

    Paid orders are numbered 1..N globally in (shopper, order time, order id)
    order with the range-bucketed numbering, so a shopper's consecutive
    orders carry consecutive numbers; joining each order to number + 1 finds
    its successor without a per-shopper window (one shopper with a third of
    all orders stays spread over many tasks). The median uses mergeable
    quantile summaries, never one shopper's gaps in one buffer.
    """
    paid = orders_view(headers, revenue_only=True, columns=["shopper_id", "order_date"]).filter(
        F.col("shopper_id").isNotNull()
    )
    numbered = number_rows(paid, ["shopper_id", "order_date", "order_id"], "rn")
    nxt = numbered.select(F.col("rn").alias("prev_rn"), F.col("shopper_id").alias("next_shopper"),
                          F.col("order_date").alias("next_date"))
    gaps = (
        numbered.withColumn("prev_rn", F.col("rn") + 1)
        .join(nxt, "prev_rn")
        .filter(F.col("shopper_id") == F.col("next_shopper"))
        .select("shopper_id", (seconds_between("next_date", "order_date") / 86_400.0).alias("gap_days"))
    )
    per_shopper = numbered.groupBy("shopper_id").agg(F.count(F.lit(1)).alias("paid_orders"))
    return (
        gaps.groupBy("shopper_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("repeat_gaps"),
             F.percentile_approx("gap_days", 0.5, accuracy).alias("median_gap_days"))
        .join(per_shopper, "shopper_id")
        .select("shopper_id", F.col("paid_orders").cast("bigint"), "repeat_gaps", "median_gap_days")
        .orderBy("shopper_id")
    )
