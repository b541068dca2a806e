"""Category tree: ancestor chains at any depth, and revenue rolled up to every ancestor.

Chains are built by pointer doubling: every round joins each unfinished
chain with the chain of the category it currently ends at, so a chain of
depth d is complete after about log2(d) rounds instead of d. Walks stop at a
root (null parent), at a parent id absent from the table, or before a
category already on the chain (a cycle). Each round's state is checkpointed
to the shared checkpoint folder, which keeps the plan short however many
rounds run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.money import money
from cartwheel.operators.sales import sales_lines
from cartwheel.functions.dates import DateLike
from cartwheel.session import ensure_checkpoint_dir

OPEN, ROOT, MISSING, CYCLE = "open", "root", "missing", "cycle"


def ancestor_chains(categories: DataFrame) -> DataFrame:
    """Per category: ``ids`` and ``names`` from the category up to the last one reached, and ``status``."""
    spark = categories.sparkSession
    ensure_checkpoint_dir(spark)
    cats = categories.select("category_id", "category_name", "parent_category_id").dropDuplicates(["category_id"])
    known = cats.select(F.col("category_id").alias("next"))
    state = (
        cats.select(
            "category_id",
            F.array("category_id").alias("ids"),
            F.array("category_name").alias("names"),
            F.col("parent_category_id").alias("next"),
        )
        .join(known.withColumn("_known", F.lit(True)), "next", "left")
        .select(
            "category_id", "ids", "names", "next",
            F.when(F.col("next").isNull(), F.lit(ROOT))
            .when(F.col("_known").isNull(), F.lit(MISSING))
            .otherwise(F.lit(OPEN))
            .alias("status"),
        )
        .checkpoint()
    )
    while not state.filter(F.col("status") == OPEN).isEmpty():
        other = state.select(
            F.col("category_id").alias("next"),
            F.col("ids").alias("o_ids"),
            F.col("names").alias("o_names"),
            F.col("next").alias("o_next"),
            F.col("status").alias("o_status"),
        )
        done = state.filter(F.col("status") != OPEN)
        opened = state.filter(F.col("status") == OPEN).join(other, "next", "left")
        combined = F.concat("ids", "o_ids")
        distinct = F.array_distinct(combined)
        repeats = F.size(distinct) < F.size(combined)
        stepped = opened.select(
            "category_id",
            F.when(repeats, distinct).otherwise(combined).alias("ids"),
            F.when(repeats, F.slice(F.concat("names", "o_names"), 1, F.size(distinct)))
            .otherwise(F.concat("names", "o_names"))
            .alias("names"),
            F.when(repeats, F.lit(None).cast("bigint")).otherwise(F.col("o_next")).alias("next"),
            F.when(repeats, F.lit(CYCLE)).otherwise(F.col("o_status")).alias("status"),
        )
        state = done.unionByName(stepped).checkpoint()
    return state


def category_ancestor_paths(categories: DataFrame) -> DataFrame:
    """Root, depth, readable path from the root down, and whether the chain was broken."""
    chains = ancestor_chains(categories)
    return chains.select(
        "category_id",
        F.element_at("ids", -1).alias("root_category_id"),
        (F.size("ids") - 1).cast("int").alias("depth"),
        F.array_join(F.reverse("names"), " > ").alias("path"),
        F.col("status").isin(MISSING, CYCLE).alias("broken"),
    ).orderBy("category_id")


def category_rollup_revenue(
    categories: DataFrame,
    products: DataFrame,
    items: DataFrame,
    headers: DataFrame,
    from_date: DateLike = "2025-01-01",
    to_date: DateLike = "2025-05-31",
) -> DataFrame:
    """Revenue-status units and revenue per category, own and including all descendants.

    Sales are reduced to one row per category first; each category's totals
    are then added to every category on its ancestor chain (itself included),
    so each item counts once per ancestor.
    """
    lines = sales_lines(headers, items, products, from_date, to_date, product_columns=("category_id",))
    own = lines.groupBy("category_id").agg(F.sum("quantity").alias("u"), F.sum("subtotal").alias("r"))
    chains = ancestor_chains(categories).select("category_id", "ids")
    rolled = (
        own.join(chains, "category_id")
        .select(F.explode("ids").alias("ancestor_id"), "u", "r")
        .groupBy("ancestor_id")
        .agg(F.sum("u").alias("ru"), F.sum("r").alias("rr"))
        .withColumnRenamed("ancestor_id", "category_id")
    )
    zero = F.lit(0).cast("decimal(18,2)")
    return (
        categories.select("category_id").distinct()
        .join(own, "category_id", "left")
        .join(rolled, "category_id", "left")
        .select(
            "category_id",
            F.coalesce("u", F.lit(0)).cast("bigint").alias("own_units"),
            money(F.coalesce("r", zero)).alias("own_revenue"),
            F.coalesce("ru", F.lit(0)).cast("bigint").alias("rolled_units"),
            money(F.coalesce("rr", zero)).alias("rolled_revenue"),
        )
        .orderBy("category_id")
    )
