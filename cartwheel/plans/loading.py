"""Loading raw exports into typed tables, with quarantine.

Each raw table is read under its declared schema. Distinct rows are checked
against the row rules, the unique keys (a key held by several distinct rows
quarantines all of them) and the references; valid rows are written as the
typed table and invalid rows go to a quarantine table with the names of the
rules they break. Flagged rows are staged once so both outputs come from one
evaluation; repeated keys are looked up in the staged rows. Targets are replaced, so a rerun after a stop never doubles rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.schema import CATALOGUE_ORDER, ORDER_HEADERS, ORDER_ITEMS, SPECS, TableSpec
from cartwheel.session import ensure_checkpoint_dir
from cartwheel.sources import storage
from cartwheel.sources.tables import read_typed_table, table_path

LOAD_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("rows_quarantined", T.LongType()),
    ]
)

# Items are checked against valid headers only, which is a rule of its own.
NO_HEADER = "fk:order_id,order_date"
ITEMS_BY_PRODUCT = TableSpec(
    name=ORDER_ITEMS.name, schema=ORDER_ITEMS.schema, checks=ORDER_ITEMS.checks,
    references=tuple(fk for fk in ORDER_ITEMS.references if fk.parent == "products"), row_key=ORDER_ITEMS.row_key,
)
# Up to so many repeated keys are sent to the rows they are looked up for.
FEW_KEYS = 1_000_000


def _all_present(cols: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def flag_rows(rows: DataFrame, spec: TableSpec, parents: dict[str, DataFrame],
              extra: dict[str, tuple[DataFrame, tuple[str, ...]]] | None = None) -> DataFrame:
    """``rows`` with ``broken_rules``: row rules and dangling references; for keys see :func:`flag_repeated_keys`.

    ``extra`` adds existence rules: name -> (parent keys, columns that must match one).
    Copies stay. Removed from the result, they need no shuffle of their own
    where a reference has been looked up by one.
    """
    flagged = rows.withColumn(
        "broken_rules",
        F.filter(F.array(*[F.when(~r, F.lit(n)) for n, r in spec.row_rules().items()]), lambda x: x.isNotNull()),
    )
    checks = [(fk.name, parents.get(fk.parent), fk.columns, fk.parent_columns) for fk in spec.references]
    for name, (parent, cols) in (extra or {}).items():
        checks.append((name, parent, cols, cols))
    for name, parent, cols, pcols in checks:
        if parent is None:
            continue
        keys = parent.select(*[F.col(p).alias(c) for c, p in zip(cols, pcols)]).filter(_all_present(cols)).distinct()
        flagged = (
            flagged.join(keys.withColumn("_found", F.lit(True)), list(cols), "left")
            .withColumn(
                "broken_rules",
                F.when(_all_present(cols) & F.col("_found").isNull(), F.array_append("broken_rules", F.lit(name)))
                .otherwise(F.col("broken_rules")),
            )
            .drop("_found")
        )
    return flagged.select(*spec.columns, "broken_rules")


def flag_repeated_keys(stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct rows of :func:`flag_rows`, read from storage, with the keys that several of them hold added to ``broken_rules``.

    The repeated keys are found first, from the key columns alone. They are
    few as a rule; whole rows are then not shuffled to look them up.
    """
    ensure_checkpoint_dir(stored.sparkSession)
    flagged = stored
    for key in spec.keys:
        repeated = (
            stored.filter(_all_present(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1).select(*key, F.lit(True).alias("_repeated")).checkpoint()
        )
        if repeated.count() <= FEW_KEYS:
            repeated = F.broadcast(repeated)
        # References are named last.
        reference = lambda rule: rule.startswith("fk:")
        named = F.concat(F.filter("broken_rules", lambda rule: ~reference(rule)), F.array(F.lit("unique:" + ",".join(key))),
                         F.filter("broken_rules", reference))
        flagged = flagged.join(repeated, list(key), "left").withColumn(
            "broken_rules", F.when(F.col("_repeated"), named).otherwise(F.col("broken_rules"))).drop("_repeated")
    return flagged.select(*spec.columns, "broken_rules")


def quarantine_rows(flagged: DataFrame, table: str) -> DataFrame:
    return flagged.filter(F.size("broken_rules") > 0).select(
        F.lit(table).alias("table_name"),
        "broken_rules",
        F.to_json(F.struct(*[c for c in flagged.columns if c != "broken_rules"])).alias("row_json"),
    )


def _stage(flagged: DataFrame, work: str, table: str) -> DataFrame:
    path = os.path.join(work, f"_staged_{table}.parquet")
    storage.write_table(flagged, path)
    return flagged.sparkSession.read.schema(flagged.schema).parquet(path)


def load_table(spark: SparkSession, spec: TableSpec, raw: DataFrame, parents: dict[str, DataFrame], target: str,
               quarantine: str, work: str, partition_months: bool = False,
               extra: dict[str, tuple[DataFrame, tuple[str, ...]]] | None = None) -> tuple[int, int, int]:
    rows_read = raw.count()
    staged = flag_repeated_keys(_stage(flag_rows(raw, spec, parents, extra).distinct(), work, spec.name), spec)
    valid = staged.filter(F.size("broken_rules") == 0).drop("broken_rules")
    if partition_months:
        written = storage.partition_by_month(valid, table_path(target, spec.name))
    else:
        written = storage.write_table(valid, table_path(target, spec.name), mode="replace", table=spec.name)
    quarantined = storage.write_table(quarantine_rows(staged, spec.name), table_path(quarantine, spec.name))
    return rows_read, written, quarantined


def load_catalog_tables(spark: SparkSession, source: str, target: str, quarantine: str, work: str,
                        facts: str | None = None) -> DataFrame:
    """Load the catalogue and shopper tables in parent-first order; one count row per table.

    Refused while fact tables built on them hold rows, in ``target`` or in the folder ``facts``.
    """
    raw = {name: read_typed_table(spark, table_path(source, name), SPECS[name]) for name in CATALOGUE_ORDER}
    for name in CATALOGUE_ORDER:
        for folder in dict.fromkeys((target, facts or target)):
            storage.guard_dimension_replace(spark, folder, name)
    rows = []
    for name in CATALOGUE_ORDER:
        spec = SPECS[name]
        parents = {fk.parent: raw[fk.parent] for fk in spec.references}
        rows.append((name, *load_table(spark, spec, raw[name], parents, target, quarantine, work)))
    return spark.createDataFrame(rows, LOAD_COUNTS_SCHEMA)


def load_order_facts(spark: SparkSession, source: str, dimensions: str, target: str, quarantine: str,
                     work: str) -> DataFrame:
    """Load headers then items into month-partitioned fact tables; items need a valid header."""
    headers = read_typed_table(spark, table_path(source, "order_headers"), ORDER_HEADERS)
    items = read_typed_table(spark, table_path(source, "order_items"), ORDER_ITEMS)
    shoppers = spark.read.parquet(table_path(dimensions, "shoppers"))
    products = spark.read.parquet(table_path(dimensions, "products"))
    rows = [("order_headers", *load_table(spark, ORDER_HEADERS, headers, {"shoppers": shoppers}, target, quarantine,
                                          work, partition_months=True))]
    valid_headers = spark.read.parquet(table_path(target, "order_headers")).select("order_id", "order_date")
    rows.append(("order_items", *load_table(
        spark, ITEMS_BY_PRODUCT, items, {"products": products}, target, quarantine, work, partition_months=True,
        extra={NO_HEADER: (valid_headers, ("order_id", "order_date"))},
    )))
    return spark.createDataFrame(rows, LOAD_COUNTS_SCHEMA)
