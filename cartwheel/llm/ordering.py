"""Running totals over a global order without one ordered task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.storage import saved

ROWS_PER_PART = 1_000_000


def running_total(rows: DataFrame, by: list[str], value: str, out: str, within: list[str] | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows before this one in ``by`` order (of the same ``within``).

    ``by`` should order the rows fully. Rows are dealt out by range, kept, and
    summed part by part; only one total per part (and ``within``) is ordered
    as a whole.
    """
    within = within or []
    parts = max(1, math.ceil(rows.count() / ROWS_PER_PART))
    placed = saved(rows.repartitionByRange(parts, *within, *by).withColumn("_part", F.spark_partition_id()), "ordered")
    sums = placed.groupBy(*within, "_part").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*within, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*within, "_part").orderBy(*by).rowsBetween(Window.unboundedPreceding, 0)
    return (
        placed.join(sums, [*within, "_part"])
        .withColumn(out, (F.col("_before") + F.sum(value).over(inside) - F.col(value)).cast("bigint"))
        .drop("_part", "_before")
    )
