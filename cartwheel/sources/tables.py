"""Reading the shop's tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files, partitioned or not). Scans are lazy:
each query selects only the columns it needs, so Catalyst prunes the
``ReadSchema`` and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.schema import SPECS, TableSpec


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


class ShopTables:
    """Lazy handles on the tables of one folder, read under their declared types.

    By default a declared table is scanned with its declared schema given to
    the reader, which skips schema inference (no footer reads on the driver)
    and fails at scan time if a stored column has another type. With
    ``infer_types`` the stored schema is read first and cast column by column,
    filling declared defaults for absent columns (see :func:`read_typed_table`).
    """

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None,
                 infer_types: bool = False):
        self.spark = spark
        self.folder = folder
        self.infer_types = infer_types
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            spec = SPECS.get(name)
            path = table_path(self.folder, name)
            if spec is None:
                self._cache[name] = self.spark.read.parquet(path)
            elif self.infer_types:
                self._cache[name] = read_typed_table(self.spark, path, spec)
            else:
                self._cache[name] = self.spark.read.schema(spec.schema).parquet(path)
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "ShopTables":
        """A copy whose ``name`` is served by ``df`` instead of the folder."""
        out = ShopTables(self.spark, self.folder, self._cache, self.infer_types)
        out._cache[name] = df
        return out

    def exists(self, name: str) -> bool:
        if name in self._cache:
            return True
        try:
            self.spark.read.parquet(table_path(self.folder, name)).schema
            return True
        except Exception:
            return False

    brands = property(lambda self: self.table("brands"))
    categories = property(lambda self: self.table("categories"))
    sellers = property(lambda self: self.table("sellers"))
    shoppers = property(lambda self: self.table("shoppers"))
    products = property(lambda self: self.table("products"))
    promotions = property(lambda self: self.table("promotions"))
    promotion_products = property(lambda self: self.table("promotion_products"))
    order_headers = property(lambda self: self.table("order_headers"))
    order_items = property(lambda self: self.table("order_items"))
    order_status_history = property(lambda self: self.table("order_status_history"))


def typed_projection(df: DataFrame, spec: TableSpec, strict: bool = True) -> DataFrame:
    """Present ``df`` under the declared columns, order and types of ``spec``.

    Absent columns take the declared default, or null when there is none; a
    stored null stays null. With ``strict`` (ANSI casts), a value that cannot
    be cast is an error, not a null. Extra columns are kept after the declared
    ones so partition columns such as ``order_month`` survive.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in spec.schema.fields:
        src = present.get(f.name.lower())
        if src is not None:
            expr = F.col(src)
            if df.schema[src].dataType != f.dataType:
                expr = expr.cast(f.dataType) if strict else F.try_cast(expr, f.dataType)
        elif f.name in spec.defaults:
            expr = F.lit(spec.defaults[f.name]).cast(f.dataType)
        else:
            expr = F.lit(None).cast(f.dataType)
        cols.append(expr.alias(f.name))
    declared = {f.name.lower() for f in spec.schema.fields}
    extras = [F.col(c) for c in df.columns if c.lower() not in declared]
    return df.select(*cols, *extras)


def read_typed_table(spark: SparkSession, path: str, spec: TableSpec, strict: bool = True) -> DataFrame:
    """Typed scan of a Parquet source under ``spec`` (every stored row, repeats included)."""
    return typed_projection(spark.read.parquet(path), spec, strict=strict)


def distinct_rows(df: DataFrame, spec: TableSpec | None = None, key: Iterable[str] | None = None) -> DataFrame:
    """Identical repeated rows once.

    When the table promises that rows equal in ``row_key`` are copies, the
    de-duplication groups on that key only; the aggregate still runs a partial
    (map-side) step first, so a hot group of copies collapses before the shuffle.
    """
    cols = list(key) if key is not None else (list(spec.row_key) if spec is not None else [])
    cols = [c for c in cols if c in df.columns]
    if cols:
        return df.dropDuplicates(cols)
    return df.distinct()
