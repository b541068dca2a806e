"""Table sinks and layouts: bulk load with counts, monthly partitions, clustering and snapshots.

Tables are Parquet folders. A replace writes a new folder in one job and only
then puts it in the old one's place; an append adds files, which Spark
publishes when the job commits. A stopped or failed write therefore leaves the
table as it was.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.dates import DateLike, in_window, ntz_literal, window_bounds
from cartwheel.schema import FACTS, SPECS, TableSpec
from cartwheel.sources.tables import read_typed_table, table_path

DEFAULT_FIRST_MONTH = "2025-01"
DEFAULT_LAST_MONTH = "2025-05"


class WriteRefused(RuntimeError):
    """A write that would break a declared rule; nothing was written."""


def _hadoop(spark: SparkSession, path: str):
    """The file system of ``path``, and the path as that takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table is there: a file, or a folder with a data file.

    What a stopped write leaves behind, such as ``_temporary``, is no table.
    """
    fs, hadoop_path = _hadoop(spark, path)
    if not fs.exists(hadoop_path):
        return False
    root = fs.getFileStatus(hadoop_path)
    if root.isFile():
        return True
    files, base = fs.listFiles(hadoop_path, True), root.getPath().toString()
    while files.hasNext():
        inside = files.next().getPath().toString()[len(base) :].strip("/")
        if not any(part.startswith((".", "_")) for part in inside.split("/")):
            return True
    return False


def count_rows(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count() if path_exists(spark, path) else 0


def guard_dimension_replace(spark: SparkSession, folder: str, table: str) -> None:
    """Refuse to replace any table but the facts while a fact table in ``folder`` holds rows."""
    facts = [spec.name for spec in FACTS]
    if table in facts or table not in SPECS:
        return
    for fact in facts:
        path = table_path(folder, fact)
        if path_exists(spark, path) and not spark.read.parquet(path).isEmpty():
            raise WriteRefused(f"refusing to replace {table}: fact table {fact} holds rows")


def _repeated_keys(written: DataFrame, stored: DataFrame | None, key: tuple[str, ...]) -> int:
    """Key values of written rows that occur twice among them, or in the stored table."""
    keys = written.dropna(subset=list(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    repeated = keys.filter("_n > 1").select(*key)
    if stored is not None:
        repeated = repeated.union(stored.select(*key).join(keys.select(*key), list(key), "left_semi"))
    return repeated.distinct().count()


def broken_rules(df: DataFrame, path: str, mode: str, spec: TableSpec) -> list[str]:
    """Declared rules that the rows of a write break, each with its number of violations.

    Rows already stored are not judged again: only keys and references of the
    written rows count. References are looked up in the tables beside ``path``
    as they would be after the write.
    """
    from cartwheel.operators import audits

    spark, folder = df.sparkSession, os.path.dirname(path.rstrip("/"))
    stored = read_typed_table(spark, path, spec) if mode == "append" and path_exists(spark, path) else None
    tables = {spec.name: df}
    counts = [(r["rule"], r["violation_count"]) for r in audits.check_row_constraints(tables, (spec,)).collect()]
    counts += [("unique:" + ",".join(key), _repeated_keys(df, stored, key)) for key in spec.keys]
    for reference in spec.references:
        parent = table_path(folder, reference.parent)
        if reference.parent == spec.name:
            parents = df if stored is None else df.unionByName(stored.select(*df.columns))
        elif path_exists(spark, parent):
            parents = read_typed_table(spark, parent, SPECS[reference.parent])
        else:
            parents = spark.createDataFrame([], SPECS[reference.parent].schema)
        counts.append((reference.name, audits.orphan_rows(df, parents, spec, reference).count()))
    return [f"{rule} ({n})" for rule, n in counts if n]


_written_here: set[str] = set()


def _put_in_place(spark: SparkSession, new: str, path: str) -> None:
    """Move the folder ``new`` to ``path``. What was there goes aside first, and back if the move fails.

    A version that this process wrote itself is then removed. An older one
    stays beside the table, in a folder whose name begins with ``.replaced``.
    """
    fs, target = _hadoop(spark, path)
    aside = None
    if fs.exists(target):
        name = f".replaced-{os.path.basename(path.rstrip('/'))}-{uuid.uuid4().hex[:12]}"
        aside = _hadoop(spark, os.path.join(os.path.dirname(path.rstrip("/")), name))[1]
        if not fs.rename(target, aside):
            raise OSError(f"cannot move {path} aside")
    if not fs.rename(_hadoop(spark, new)[1], target):
        if aside is not None:
            fs.rename(aside, target)
        raise OSError(f"cannot move the new table to {path}")
    if aside is not None and path in _written_here:
        fs.delete(aside, True)
    _written_here.add(path)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a table that this process wrote and nothing reads any more."""
    if path in _written_here:
        fs, folder = _hadoop(spark, path)
        fs.delete(folder, True)
        _written_here.discard(path)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "replace",
    partition_by: list[str] | None = None,
    table: str | None = None,
    audit: bool = False,
) -> int:
    """Write ``df`` to ``path`` by 'replace' or 'append' and return the number of rows written.

    The count is observed during the write itself (no second pass). A replace
    writes beside the table and takes its place when complete, so ``df`` may
    read the table, and a failed job costs nothing. With ``table`` naming any
    table but the facts, a replace is refused while a fact table beside it
    holds rows. With ``audit``, the rows are stored once and judged before
    they are published: the write is refused as a whole if one of them breaks a
    row rule, repeats a key or has a reference without a parent.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    spark = df.sparkSession
    if table is not None and mode == "replace":
        guard_dimension_replace(spark, os.path.dirname(path.rstrip("/")), table)
    new = os.path.join(os.path.dirname(path.rstrip("/")), f".new-{os.path.basename(path.rstrip('/'))}-{uuid.uuid4().hex[:12]}")
    staged = audit and table in SPECS
    try:
        if staged:
            df.write.parquet(f"{new}-rows")
            df = spark.read.schema(df.schema).parquet(f"{new}-rows")
            broken = broken_rules(df, path, mode, SPECS[table])
            if broken:
                raise WriteRefused(f"refusing to write {table}: {', '.join(broken)}")
        observation = Observation("rows_written")
        writer = df.observe(observation, F.count(F.lit(1)).alias("n")).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(new if mode == "replace" else path)
        if mode == "replace":
            _put_in_place(spark, new, path)
    finally:
        for made in (new, f"{new}-rows"):
            fs, folder = _hadoop(spark, made)
            fs.delete(folder, True)
    return int(observation.get.get("n", 0))


ROWS_PER_FILE = 4_000_000


def _file_count(df: DataFrame) -> int:
    """Tasks that rewrite a table, so that each holds ``ROWS_PER_FILE`` rows at most, however large the table."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(df.count() / ROWS_PER_FILE))


# Monthly partitions -------------------------------------------------------------


def _month_index(month: str) -> int:
    y, m = (int(x) for x in month.split("-")[:2])
    return y * 12 + (m - 1)


def _month_label(index: int) -> str:
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def order_month(ts: Column | str = "order_date", first_month: str = DEFAULT_FIRST_MONTH,
                last_month: str = DEFAULT_LAST_MONTH) -> Column:
    """'YYYY-MM' of the timestamp inside the declared months (half-open bounds), else null."""
    c = F.col(ts) if isinstance(ts, str) else ts
    lo = dt.datetime.fromisoformat(first_month + "-01")
    hi_index = _month_index(last_month) + 1
    hi = dt.datetime(hi_index // 12, hi_index % 12 + 1, 1)
    inside = (c >= ntz_literal(lo)) & (c < ntz_literal(hi))
    return F.when(inside, F.date_format(c, "yyyy-MM"))


def partition_by_month(
    df: DataFrame,
    path: str,
    first_month: str = DEFAULT_FIRST_MONTH,
    last_month: str = DEFAULT_LAST_MONTH,
    cluster_by: list[str] | None = None,
    mode: str = "replace",
) -> int:
    """Copy a fact table into monthly partitions of order_date, with a default (null) partition.

    Rows are range-partitioned on (order_month, cluster key) before the write,
    so a large month is split over many tasks and each task writes one file
    into one month folder, instead of one task per month or one file per
    task per month.
    """
    cluster = cluster_by or [c for c in ("order_id", "order_item_id") if c in df.columns][:1]
    n = _file_count(df)
    out = df.withColumn("order_month", order_month("order_date", first_month, last_month))
    out = out.repartitionByRange(n, F.col("order_month").asc_nulls_last(), *cluster).sortWithinPartitions(*cluster)
    return write_table(out, path, mode=mode, partition_by=["order_month"])


def month_partition_filter(
    from_date: DateLike,
    to_date: DateLike,
    first_month: str = DEFAULT_FIRST_MONTH,
    last_month: str = DEFAULT_LAST_MONTH,
) -> Column:
    """Partition predicate for a window: the declared months it touches, plus the default
    partition when the window reaches outside the declared months."""
    bounds = window_bounds(from_date, to_date)
    if bounds is None:
        return F.lit(False)
    lo, hi = bounds
    first, last = _month_index(first_month), _month_index(last_month)
    lo_i = lo.year * 12 + lo.month - 1
    hi_last = hi - dt.timedelta(microseconds=1)
    hi_i = hi_last.year * 12 + hi_last.month - 1
    months = [_month_label(i) for i in range(max(lo_i, first), min(hi_i, last) + 1)]
    cond = F.col("order_month").isin(*months) if months else F.lit(False)
    if lo_i < first or hi_i > last:
        cond = cond | F.col("order_month").isNull()
    return cond


def read_month_window(spark: SparkSession, path: str, from_date: DateLike, to_date: DateLike,
                      first_month: str = DEFAULT_FIRST_MONTH, last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """Rows of a month-partitioned copy in the window, reading only the partitions it touches."""
    df = spark.read.parquet(path)
    return df.filter(month_partition_filter(from_date, to_date, first_month, last_month)).filter(
        in_window("order_date", from_date, to_date)
    )


def partition_names(df: DataFrame, table: str) -> Column:
    return F.when(F.col("order_month").isNull(), F.lit(f"{table}_default")).otherwise(
        F.concat(F.lit(f"{table}_"), F.regexp_replace("order_month", "-", "_"))
    )


# Clustered layouts ---------------------------------------------------------------


def cluster_table(df: DataFrame, path: str, keys: list[str], bloom_columns: list[str] | None = None,
                  files: int | None = None) -> int:
    """Rewrite a table range-clustered and sorted on ``keys``, with Parquet bloom filters.

    Sorted files give tight row-group min/max statistics on the first key, so
    an equality or top-k lookup on it skips most row groups; bloom filters
    let lookups on the other keys skip row groups too. Rows and values are
    unchanged.
    """
    n = files or _file_count(df)
    out = df.repartitionByRange(n, *[F.col(k) for k in keys]).sortWithinPartitions(*keys)
    obs = Observation("clustered")
    writer = out.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite")
    for c in bloom_columns or []:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.option("parquet.block.size", str(16 * 1024 * 1024)).parquet(path)
    return int(obs.get.get("n", 0))


def table_statistics(df: DataFrame, columns: list[str]) -> DataFrame:
    """Row count and per-column null count, min, max and approximate distinct count, one row per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.min(c).cast("string").alias(f"{c}__min"),
            F.max(c).cast("string").alias(f"{c}__max"),
            F.approx_count_distinct(c).alias(f"{c}__ndv"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("row_count"),
            F.col(f"{c}__nulls").alias("null_count"),
            F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
            F.col(f"{c}__ndv").alias("approx_distinct"),
        )
        for c in columns
    ]
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


# Snapshots ----------------------------------------------------------------------

SNAPSHOT_COLUMNS = ["snapshot_at", "month_start", "order_count", "units_sold", "revenue"]


class SnapshotExists(RuntimeError):
    """A (snapshot_at, month_start) key is already stored; nothing was appended."""


def append_snapshot(report: DataFrame, path: str, snapshot_at: dt.datetime) -> int:
    """Append a monthly revenue report stamped with one shared ``snapshot_at``.

    Rejects the call, before writing, when any of its keys already exists;
    earlier snapshots are never rewritten. A rerun after a completed call is
    therefore rejected instead of doubling rows, and a stopped call left
    nothing visible to collide with.
    """
    spark = report.sparkSession
    stamped = report.select(ntz_literal(snapshot_at).alias("snapshot_at"), *SNAPSHOT_COLUMNS[1:])
    if path_exists(spark, path):
        existing = spark.read.parquet(path).filter(F.col("snapshot_at") == ntz_literal(snapshot_at))
        clash = existing.join(stamped.select("snapshot_at", "month_start"), ["snapshot_at", "month_start"], "left_semi")
        if not clash.isEmpty():
            raise SnapshotExists(f"snapshot rows for {snapshot_at} already exist in {path}")
    return write_table(stamped, path, mode="append")


def snapshot_history(spark: SparkSession, path: str) -> DataFrame:
    """Every stored snapshot row, newest snapshot first, then by month."""
    return spark.read.parquet(path).select(*SNAPSHOT_COLUMNS).orderBy(F.col("snapshot_at").desc(), "month_start")


def snapshot_changes(spark: SparkSession, path: str, older: dt.datetime, newer: dt.datetime) -> DataFrame:
    """How each month's revenue and order count moved between two stored snapshots."""
    snaps = spark.read.parquet(path)
    for at in (older, newer):
        if snaps.filter(F.col("snapshot_at") == ntz_literal(at)).isEmpty():
            raise KeyError(f"no snapshot taken at {at}")

    def side(at: dt.datetime, tag: str) -> DataFrame:
        return snaps.filter(F.col("snapshot_at") == ntz_literal(at)).select(
            "month_start", F.col("revenue").alias(f"{tag}_revenue"), F.col("order_count").alias(f"{tag}_orders")
        )

    joined = side(older, "old").join(side(newer, "new"), "month_start", "full_outer")
    zero = F.lit(0).cast("decimal(18,2)")
    return joined.select(
        "month_start",
        F.col("old_revenue").cast("decimal(18,2)").alias("old_revenue"),
        F.col("new_revenue").cast("decimal(18,2)").alias("new_revenue"),
        (F.coalesce("new_revenue", zero) - F.coalesce("old_revenue", zero)).cast("decimal(18,2)").alias("revenue_change"),
        (F.coalesce("new_orders", F.lit(0)) - F.coalesce("old_orders", F.lit(0))).cast("bigint").alias("order_count_change"),
    ).orderBy("month_start")
