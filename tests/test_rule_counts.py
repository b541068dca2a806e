"""Row rules are counted without shuffling valid rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel.operators import audits
from cartwheel.schema import PROMOTION_PRODUCTS


def test_only_rows_that_break_a_rule_are_shuffled(spark):
    rows = spark.createDataFrame([(1, 7, 70), (2, None, 70), (2, None, 70)], "promo_product_id long, promotion_id long, product_id long")
    rows = rows.withColumn("created_at", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    counts = audits.check_row_constraints({"promotion_products": rows}, (PROMOTION_PRODUCTS,))
    assert {r.rule: r.violation_count for r in counts.collect() if r.violation_count} == {"not_null:promotion_id": 1}
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    dedup = plan.index("Aggregate [promo_product_id")
    assert "isnull(promotion_id" in plan[dedup:]
