"""Gap-free numbering 1..N in a given order, without a single-partition window.

A global ``row_number()`` over an ordering moves every row into one task. At
scale the rows are instead range-partitioned on the ordering columns, the
bucketed rows are checkpointed (so counts and numbers come from the same
bucket assignment even if a stage is recomputed), each bucket's size is
counted, cumulative offsets are computed over the (few) bucket counts, and
each row gets ``offset + row_number()`` within its bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import ensure_checkpoint_dir

ROWS_PER_BUCKET = 1_000_000


def number_rows(df: DataFrame, order_by: list[Column | str], rn_col: str = "rn",
                rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``rn_col`` = 1-based position of each row in ``order_by`` order; ties get consecutive numbers."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    n = df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    ensure_checkpoint_dir(df.sparkSession)
    bucketed = (
        df.repartitionByRange(buckets, *order_cols)
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket (about n / rows_per_bucket rows): small enough to broadcast.
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    within = Window.partitionBy("_bucket").orderBy(*order_cols)
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(rn_col, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def dense_key_map(shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """The shopper and priced-product key maps: distinct keys numbered 1..N in id order."""
    shopper_keys = shoppers.select(F.col("shopper_id").alias("key_id")).filter(F.col("key_id").isNotNull()).distinct()
    product_keys = (
        products.filter(F.col("price") > 0)
        .select(F.col("product_id").alias("key_id"))
        .filter(F.col("key_id").isNotNull())
        .distinct()
    )
    maps = []
    for name, keys in (("shoppers", shopper_keys), ("products", product_keys)):
        numbered = number_rows(keys, ["key_id"], "rn")
        maps.append(numbered.select(F.lit(name).alias("map_name"), "rn", "key_id"))
    return maps[0].unionByName(maps[1])


def append_with_ids(existing: DataFrame, new: DataFrame, id_col: str, order_by: list[str]) -> DataFrame:
    """Existing rows unchanged, then new rows; new rows without an id are numbered from max(id) + 1.

    New rows that supply an id keep it. Assigned ids are gap-free and never
    collide with existing ones. A new row that supplies an id in the range to
    be assigned makes the call fail.
    """
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_m"))
    m = base.first()["_m"]
    supplied = new.filter(F.col(id_col).isNotNull())
    missing = number_rows(new.filter(F.col(id_col).isNull()), order_by, "_pos")
    last = m + missing.count()
    if not supplied.filter(F.col(id_col).between(m + 1, last)).isEmpty():
        raise ValueError(f"new rows supply {id_col} values between {m + 1} and {last}, which are to be assigned")
    assigned = missing.withColumn(id_col, (F.lit(m) + F.col("_pos")).cast(existing.schema[id_col].dataType)).drop("_pos")
    cols = existing.columns
    return existing.select(*cols).unionByName(supplied.select(*cols)).unionByName(assigned.select(*cols))
