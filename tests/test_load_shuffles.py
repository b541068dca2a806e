"""Loads and recommendations do not shuffle more than they need."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel.operators import recommendations
from cartwheel.plans import loading
from cartwheel.schema import PROMOTION_PRODUCTS

from shop_case import shop

# Links 1 and 2 name the same pair, link 3 stands for two pairs and comes twice as one of them; all are made up for the test.
LINKS = [(1, 7, 70), (2, 7, 70), (3, 8, 80), (3, 8, 80), (3, 8, 81), (4, 9, 90), (5, None, 90)]


def _links(spark):
    rows = spark.createDataFrame(LINKS, "promo_product_id long, promotion_id long, product_id long")
    return rows.withColumn("created_at", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_repeated_keys_are_flagged_where_the_rows_are(spark, tmp_path):
    promotions = spark.createDataFrame([(7,), (8,)], "promotion_id long")
    flagged = loading.flag_rows(_links(spark), PROMOTION_PRODUCTS, {"promotions": promotions}).distinct()
    flagged.write.parquet(str(tmp_path / "staged"))
    staged = spark.read.schema(flagged.schema).parquet(str(tmp_path / "staged"))
    found = loading.flag_repeated_keys(staged, PROMOTION_PRODUCTS)
    assert _shuffles(found) == 0
    pair, link = "unique:promotion_id,product_id", "unique:promo_product_id"
    assert sorted((r[0], r[2], tuple(r.broken_rules)) for r in found.collect()) == [
        (1, 70, (pair,)), (2, 70, (pair,)), (3, 80, (link,)), (3, 81, (link,)),
        (4, 90, ("fk:promotion_id",)), (5, 90, ("not_null:promotion_id",))]


def test_candidates_are_scored_where_a_shoppers_purchases_are(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "SHOPPERS_A_TASK", 3)
    t, shoppers = shop(spark), spark.range(1, 9).withColumnRenamed("id", "shopper_id")
    found = recommendations.recommend_products(shoppers, t.products, t.order_headers, t.order_items, n=3)
    assert _shuffles(found) == 1  # of one row per shopper
    assert {r.shopper_id for r in found.collect()} == set(range(1, 9))
