"""The resumable end-to-end refresh.

Six steps run in order: strict precheck, catalogue load, fact load,
total back-fill, monthly partitioning and the revenue snapshot. Each step
writes its own folders under the run folder (replacing, never appending,
except the snapshot, which rejects repeated keys), and records completion in
a step ledger together with a fingerprint of its inputs. A rerun skips steps
already done with unchanged inputs and resumes at the first step not done;
a failed step stops the run and later steps are reported as skipped.

Catalogue and facts of one state of the source lie in one version folder. A
changed source starts a new version, so new catalogue tables never stand under
old facts, and the old version stays readable. Snapshots and the step ledger are shared by all versions.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.dates import ntz_literal
from cartwheel.operators import profiles, reports
from cartwheel.plans import layout, loading
from cartwheel.schema import CATALOGUE_ORDER
from cartwheel.sources import storage
from cartwheel.sources.tables import ShopTables, read_typed_table, table_path
from cartwheel.schema import SPECS

STEPS = (
    "precheck_inputs",
    "load_catalog_tables",
    "load_order_facts",
    "backfill_order_totals",
    "partition_facts_by_month",
    "snapshot_monthly_revenue",
)
STATUS_SCHEMA = T.StructType(
    [T.StructField("seq", T.IntegerType()), T.StructField("step", T.StringType()), T.StructField("status", T.StringType())]
)
LEDGER_SCHEMA = "seq int, step string, fingerprint string, finished_at timestamp"


def folder_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files (name, length, modification time) under each path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha256()
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        if not fs.exists(hp):
            digest.update(f"{p}:missing".encode())
            continue
        files = fs.listFiles(hp, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode())
    return digest.hexdigest()

FAILURE_SCHEMA = "seq int, step string, reason string, failed_at timestamp"


class Refresh:
    """One refresh run over a raw ``source`` folder, writing under ``run``."""

    def __init__(self, spark: SparkSession, source: str, run: str, snapshot_at: dt.datetime,
                 snapshot_from: str = "2025-01-01", snapshot_to: str = "2025-05-31"):
        self.spark = spark
        self.source = source
        self.run = run
        self.snapshot_at = snapshot_at
        self.snapshot_window = (snapshot_from, snapshot_to)
        self.version = os.path.join(run, "version-" + folder_fingerprint(spark, self._sources())[:12])
        self.catalog = os.path.join(self.version, "catalog")
        self.facts = os.path.join(self.version, "facts")
        self.backfilled = os.path.join(self.version, "backfilled")
        self.partitioned = os.path.join(self.version, "partitioned")
        self.quarantine = os.path.join(self.version, "quarantine")
        self.work = os.path.join(self.version, "staging")
        self.snapshots = table_path(os.path.join(run, "snapshots"), "monthly_revenue_snapshot")
        self.ledger = os.path.join(run, "_steps.parquet")
        self.failures = os.path.join(run, "_failures.parquet")
        self.report = os.path.join(run, "final_validation.parquet")

    # Step inputs and bodies -----------------------------------------------------

    def _sources(self) -> list[str]:
        return [table_path(self.source, n) for n in (*CATALOGUE_ORDER, "order_headers", "order_items")]

    def _inputs(self, step: str) -> list[str]:
        src = self._sources()
        return {
            "precheck_inputs": src,
            "load_catalog_tables": src,
            "load_order_facts": src + [self.catalog],
            "backfill_order_totals": [self.facts],
            "partition_facts_by_month": [self.backfilled, self.facts],
            "snapshot_monthly_revenue": [self.partitioned, self.catalog],
        }[step]

    def _bodies(self) -> dict[str, Callable[[], None]]:
        return {
            "precheck_inputs": lambda: profiles.precheck_inputs(self.spark, self.source, strict=True),
            "load_catalog_tables": lambda: loading.load_catalog_tables(
                self.spark, self.source, self.catalog, self.quarantine, self.work, self.facts),
            "load_order_facts": lambda: loading.load_order_facts(
                self.spark, self.source, self.catalog, self.facts, self.quarantine, self.work),
            "backfill_order_totals": self._backfill,
            "partition_facts_by_month": self._partition,
            "snapshot_monthly_revenue": self._snapshot,
        }

    def _loaded(self, name: str, folder: str) -> DataFrame:
        df = read_typed_table(self.spark, table_path(folder, name), SPECS[name])
        return df.drop("order_month") if "order_month" in df.columns else df

    def _backfill(self) -> None:
        orders = layout.backfill_order_totals(self._loaded("order_headers", self.facts),
                                              self._loaded("order_items", self.facts))
        storage.write_table(orders, table_path(self.backfilled, "order_headers"))

    def _partition(self) -> None:
        tables = ShopTables(self.spark, self.run, {
            "order_headers": self._loaded("order_headers", self.backfilled),
            "order_items": self._loaded("order_items", self.facts),
        })
        layout.partition_facts_by_month(tables, self.partitioned)

    def _snapshot(self) -> None:
        report = reports.monthly_revenue_report(
            self._loaded("order_headers", self.partitioned), self._loaded("order_items", self.partitioned),
            self._loaded("products", self.catalog), *self.snapshot_window,
        )
        if storage.path_exists(self.spark, self.snapshots):
            taken = self.spark.read.parquet(self.snapshots).filter(F.col("snapshot_at") == ntz_literal(self.snapshot_at))
            stored = taken.select(*report.columns).collect()  # a row per month
            if stored and sorted(map(tuple, stored)) == sorted(map(tuple, report.collect())):
                # Written by an earlier attempt that stopped before recording the step.
                return
        storage.append_snapshot(report, self.snapshots, self.snapshot_at)

    # Ledger ---------------------------------------------------------------------

    def _done(self) -> set[tuple[str, str]]:
        """Steps finished so far, each with the fingerprint of what it read."""
        if not storage.path_exists(self.spark, self.ledger):
            return set()
        return {(r["step"], r["fingerprint"]) for r in self.spark.read.parquet(self.ledger).collect()}

    def _record(self, seq: int, step: str, fingerprint: str) -> None:
        row = self.spark.createDataFrame([(seq, step, fingerprint, dt.datetime.now())], LEDGER_SCHEMA)
        storage.write_table(row, self.ledger, mode="append")

    def _record_failure(self, seq: int, step: str, error: Exception) -> None:
        row = self.spark.createDataFrame([(seq, step, f"{type(error).__name__}: {error}", dt.datetime.now())], FAILURE_SCHEMA)
        storage.write_table(row, self.failures, mode="append")

    def failure_reasons(self) -> DataFrame:
        """Why steps of this run failed, latest first: ``seq, step, reason, failed_at``."""
        if not storage.path_exists(self.spark, self.failures):
            return self.spark.createDataFrame([], FAILURE_SCHEMA)
        return self.spark.read.schema(FAILURE_SCHEMA).parquet(self.failures).orderBy(F.col("failed_at").desc())

    def run_steps(self) -> DataFrame:
        done = self._done()
        bodies = self._bodies()
        statuses: list[tuple[int, str, str]] = []
        failed = False
        redo_rest = False
        for seq, step in enumerate(STEPS, start=1):
            if failed:
                statuses.append((seq, step, "skipped"))
                continue
            fingerprint = folder_fingerprint(self.spark, self._inputs(step))
            if not redo_rest and (step, fingerprint) in done:
                statuses.append((seq, step, "done"))
                continue
            redo_rest = True
            try:
                bodies[step]()
            except Exception as error:
                self._record_failure(seq, step, error)
                failed = True
                statuses.append((seq, step, "failed"))
                continue
            self._record(seq, step, fingerprint)
            statuses.append((seq, step, "done"))
        if not failed:
            final = profiles.final_validation_report(self._loaded("order_headers", self.partitioned),
                                                     self._loaded("order_items", self.partitioned))
            storage.write_table(final, self.report)
        return self.spark.createDataFrame(statuses, STATUS_SCHEMA)


def end_to_end_refresh(spark: SparkSession, source: str, run: str,
                       snapshot_at: dt.datetime = dt.datetime(2025, 6, 1, 8, 0, 0)) -> DataFrame:
    return Refresh(spark, source, run, snapshot_at).run_steps()
