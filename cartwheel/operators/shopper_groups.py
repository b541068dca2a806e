"""Shopper accounts that belong to one person, found through shared e-mail addresses and phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.insights import strip_spaces
from cartwheel.schema import ORDER_HEADERS
from cartwheel.session import ensure_checkpoint_dir
from cartwheel.sources.tables import distinct_rows


def account_links(shoppers: DataFrame) -> DataFrame:
    """Links ``account, other`` (the smaller id) between accounts with an equal address or number.

    Each account is linked with the smallest one that shares the value, not
    with every other, so a value shared by many accounts gives no more links than accounts.
    """
    values = [
        F.struct(F.lit(column).alias("kind"), F.lower(strip_spaces(column)).alias("value")) for column in ("email", "phone")
    ]
    held = shoppers.select("shopper_id", F.explode(F.array(*values)).alias("v")).select("shopper_id", "v.*")
    held = held.filter(F.col("value") != "").distinct()
    first = held.groupBy("kind", "value").agg(F.min("shopper_id").alias("other"))
    return held.join(first, ["kind", "value"]).filter("shopper_id > other").select(F.col("shopper_id").alias("account"), "other").distinct()


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every account's neighbours with the smallest account among it and them.

    Taking ``both_ways`` moves neighbours with larger ids only; otherwise an
    account counts its smaller neighbours and moves itself along with them.
    """
    sides = links.select(F.col("account").alias("centre"), F.col("other").alias("near"))
    if both_ways:
        sides = sides.union(links.select("other", "account"))
    lowest = sides.groupBy("centre").agg(F.least(F.col("centre"), F.min("near")).alias("low"))
    moved = sides.join(lowest, "centre")
    if both_ways:
        moved = moved.filter("near > centre").select(F.col("near").alias("account"), F.col("low").alias("other"))
    else:
        moved = moved.select(F.explode(F.array("near", "centre")).alias("account"), F.col("low").alias("other"))
    return moved.filter("account > other").distinct()


def kept_accounts(links: DataFrame) -> DataFrame:
    """``account, other`` with the smallest account reachable over ``links``; accounts without a smaller one are absent.

    Alternating both kinds of moves turns every group into a star around its
    smallest account, in a number of rounds that grows with the logarithm of
    the longest chain. Each round is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    state = None
    links = links.checkpoint()
    while True:
        links = _to_smallest(_to_smallest(links, both_ways=True), both_ways=False).checkpoint()
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("account", "other").cast("decimal(38,0)"))).first()
        if found == state:
            return links
        state = found


def shopper_groups(shoppers: DataFrame) -> DataFrame:
    """Per account: ``shopper_id, kept_shopper_id``, the smallest account of its group, itself when alone."""
    kept = kept_accounts(account_links(shoppers)).select(F.col("account").alias("shopper_id"), "other")
    accounts = shoppers.select("shopper_id").distinct()
    return accounts.join(kept, "shopper_id", "left").select("shopper_id", F.coalesce("other", "shopper_id").alias("kept_shopper_id"))


def merged_orders(headers: DataFrame, groups: DataFrame) -> DataFrame:
    """Order headers moved to the account that stays; unknown accounts and all other columns unchanged."""
    moved = groups.filter("shopper_id != kept_shopper_id")
    return headers.join(moved, "shopper_id", "left").withColumn("shopper_id", F.coalesce("kept_shopper_id", "shopper_id")).select(*headers.columns)


def group_report(headers: DataFrame, groups: DataFrame) -> DataFrame:
    """Per account: the one that stays, the accounts in its group, and the distinct orders stored under it."""
    size = groups.groupBy("kept_shopper_id").agg(F.count(F.lit(1)).alias("group_size"))
    orders = distinct_rows(headers.select("order_id", "shopper_id"), ORDER_HEADERS).groupBy("shopper_id").agg(F.count(F.lit(1)).alias("order_count"))
    return groups.join(size, "kept_shopper_id").join(orders, "shopper_id", "left").select(
        "shopper_id", "kept_shopper_id", "group_size", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"))
