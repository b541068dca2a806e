"""Lineage cuts on shared storage, and the removal of those that are no longer read."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import fresh_dir

_made: ContextVar[dict[DataFrame, str] | None] = ContextVar("made", default=None)


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the cluster's shared folder, and read back.

    Later steps then start from files that survive a lost executor, and Spark
    knows the exact size of what it joins.
    """
    path = fresh_dir(df.sparkSession, label)
    # Spark deletes the shuffle files of a finished step once its plan is collected as garbage. The caller still held
    # the plan of the step before this one when that was saved.
    df.sparkSession.sparkContext._jvm.java.lang.System.gc()
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    if _made.get() is not None:
        _made.get()[table] = path
    return table


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def discard(*tables: DataFrame) -> None:
    """Remove tables that :func:`saved` wrote in the running job, once all that reads them is saved itself."""
    for table in tables:
        _remove(table.sparkSession, _made.get().pop(table))


def keeps_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Save what the job returns, and remove every other table that it saved on the way."""

    @wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        outer, own = _made.get(), {}
        token = _made.set(own)
        try:
            result = saved(job(*args, **kwargs), job.__name__.strip("_").replace("_", "-"))
            path = own.pop(result)
        finally:
            _made.reset(token)
            for table, folder in own.items():
                _remove(table.sparkSession, folder)
        if outer is not None:
            outer[result] = path
        return result

    return run


def short_list(keys: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """A table of short keys, saved and counted: up to ``broadcast_rows`` of them are sent to what they are joined with.

    Long texts then stay where they are; a longer list is joined by a shuffle.
    """
    keys = saved(keys, "keys")
    return F.broadcast(keys) if keys.count() <= broadcast_rows else keys


def only(rows: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """The rows whose ``on`` occurs in ``keys``, a table of distinct short keys."""
    return rows.join(short_list(keys), on, "left_semi")
