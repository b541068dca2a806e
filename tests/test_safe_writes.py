"""Refused writes, restarts after a stopped write, id collisions and streams that run out of time."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from cartwheel.operators.numbering import append_with_ids
from cartwheel.plans.refresh import Refresh
from cartwheel.sources import storage
from cartwheel.streaming.jobs import StreamUnfinished, run_to_end

AS_OF = dt.datetime(2025, 6, 1)


def test_snapshot_starts_over_a_stopped_first_write(spark, tmp_path):
    path = str(tmp_path / "snapshots")
    os.makedirs(f"{path}/_temporary/0")
    report = spark.sql("select date'2025-01-01' month_start, 1L order_count, 2L units_sold, decimal(3) revenue")
    assert storage.append_snapshot(report, path, AS_OF) == 1
    with pytest.raises(storage.SnapshotExists):
        storage.append_snapshot(report, path, AS_OF)


def test_failed_step_names_its_reason(spark, tmp_path):
    refresh = Refresh(spark, str(tmp_path / "nothing"), str(tmp_path / "run"), AS_OF)
    assert refresh.run_steps().collect()[0]["status"] == "failed"
    assert refresh.failure_reasons().first()["reason"]


def test_supplied_id_in_the_assigned_range_is_refused(spark):
    existing = spark.createDataFrame([(10, "a")], "id long, name string")
    with pytest.raises(ValueError, match="to be assigned"):
        append_with_ids(existing, spark.createDataFrame([(11, "b"), (None, "c")], "id long, name string"), "id", ["name"])


def test_stream_past_its_time_limit_raises(spark, tmp_path):
    stream = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    with pytest.raises(StreamUnfinished):
        run_to_end(spark, stream.writeStream.format("noop").option("checkpointLocation", str(tmp_path)), stop_after_batches=10**6, timeout_s=3)


def test_a_failed_replace_keeps_the_table(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    storage.write_table(spark.range(5), path)
    with pytest.raises(Exception, match="stop here"):
        storage.write_table(spark.range(9).selectExpr("if(id = 7, raise_error('stop here'), id) id"), path)
    assert spark.read.parquet(path).count() == 5
    assert storage.write_table(spark.read.parquet(path).filter("id > 1"), path) == 3  # reads what it replaces
    assert [r.id for r in spark.read.parquet(path).orderBy("id").collect()] == [2, 3, 4]
    assert os.listdir(tmp_path) == ["t.parquet"]


def test_a_replace_keeps_what_another_run_wrote(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(5).write.parquet(path)
    storage.write_table(spark.range(2), path)
    aside = [name for name in os.listdir(tmp_path) if name != "t.parquet"]
    assert len(aside) == 1 and spark.read.parquet(path).count() == 2
    assert spark.read.parquet(str(tmp_path / aside[0])).count() == 5
