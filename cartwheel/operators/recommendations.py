"""Products to suggest to shoppers, learned from what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.status import is_revenue_status
from cartwheel.operators.baskets import basket_pairs, order_baskets
from cartwheel.session import ensure_checkpoint_dir

NEIGHBOURS = 50
# So many shoppers are scored at once; their candidates then fit in the memory of a task.
SHOPPERS_A_TASK = 1000
# Up to so many pairs of similar products are sent to every task.
FEW_PAIRS = 1_000_000


def similar_products(baskets: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Per product, the ``neighbours`` products most like it: ``product_id, other, similarity``.

    The similarity is the cosine of their orders: shared ones over the root of the product of both counts.
    """
    pairs = basket_pairs(baskets)
    similarity = (F.col("pair_orders") / F.sqrt(F.col("orders_a").cast("double") * F.col("orders_b"))).alias("similarity")
    sides = F.explode(F.array(*[F.struct(F.col(a).alias("product_id"), F.col(b).alias("other"))
                                for a, b in (("product_a", "product_b"), ("product_b", "product_a"))])).alias("pair")
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other"))
    both = pairs.select(similarity, sides).select("pair.*", "similarity")
    return both.withColumn("place", place).filter(F.col("place") <= neighbours).drop("place")


def recommend_products(shoppers: DataFrame, products: DataFrame, headers: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` active products for every shopper that they never ordered: ``shopper_id, place, product_id, score``.

    A product scores by its similarity with everything the shopper bought.
    Shoppers with fewer than ``n`` such products, and those who bought nothing
    yet, are offered the most bought products next, with score 0.

    Each shopper's purchases are brought together once, as one row; candidates
    are scored and ranked where that row is and never shuffled.
    """
    ensure_checkpoint_dir(headers.sparkSession)
    headers = headers.withColumn("paid", is_revenue_status("status"))
    baskets = order_baskets(headers, items, columns=("shopper_id", "paid")).checkpoint()
    offered = products.filter("is_active").select("product_id").distinct()

    ordered = baskets.select("shopper_id", F.explode("products").alias("product_id"), F.lit(False).alias("known"))
    known = shoppers.select("shopper_id", F.lit(None).cast("bigint").alias("product_id"), F.lit(True).alias("known"))
    people = ordered.unionByName(known).groupBy("shopper_id").agg(F.collect_set("product_id").alias("bought"), F.max("known").alias("known")).checkpoint()
    buyers = people.select(F.explode("bought").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    popular = buyers.join(offered, "product_id", "left_semi").orderBy(F.desc("buyers"), "product_id").limit(n + NEIGHBOURS).collect()
    popular = F.array(*[F.lit(r.product_id) for r in popular]).cast("array<bigint>")

    # What a shopper has bought comes up as a candidate too, marked as their own.
    similar = similar_products(baskets.filter("paid"))
    similar = similar.join(offered.withColumnRenamed("product_id", "other"), "other", "left_semi").select("product_id", "other", "similarity", F.lit(False).alias("own"))
    similar = similar.unionByName(offered.select("product_id", F.col("product_id").alias("other"), F.lit(0.0).alias("similarity"), F.lit(True).alias("own"))).checkpoint()
    if similar.count() <= FEW_PAIRS:
        similar = F.broadcast(similar)
    people = people.filter("known").repartition(people.count() // SHOPPERS_A_TASK + 1, "shopper_id")
    candidates = (
        people.select("shopper_id", F.explode_outer("bought").alias("product_id")).join(similar, "product_id", "left")
        .groupBy("shopper_id", "other").agg(F.sum("similarity").alias("score"), F.coalesce(F.max("own"), F.lit(True)).alias("own"))
    )
    place = F.row_number().over(Window.partitionBy("shopper_id").orderBy("own", F.desc("score"), "other"))
    new = F.when(~F.col("own"), F.struct("place", F.col("other").alias("product_id"), "score"))
    chosen = candidates.withColumn("place", place).filter((F.col("place") <= n) | F.col("own")).groupBy("shopper_id").agg(
        F.sort_array(F.collect_list(new)).alias("best"), F.collect_set("other").alias("seen"))
    best = F.transform("best", lambda b: F.struct(b["product_id"].alias("product_id"), b["score"].alias("score")))
    more = F.transform(F.array_except(popular, "seen"), lambda p: F.struct(p.alias("product_id"), F.lit(0.0).alias("score")))
    rows = chosen.select("shopper_id", F.posexplode(F.slice(F.concat(best, more), 1, n)).alias("at", "found"))
    return rows.select("shopper_id", (F.col("at") + 1).alias("place"), "found.product_id", "found.score")
