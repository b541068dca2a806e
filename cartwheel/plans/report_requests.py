"""Reports on request: names with the dates, ids and limits a user gives, each saved or refused by itself."""

from __future__ import annotations

import datetime as dt
import inspect
import json
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.money import money
from cartwheel.operators import reports
from cartwheel.sources import storage
from cartwheel.sources.tables import ShopTables

REPORTS = {
    "monthly_revenue_report": reports.monthly_revenue_report,
    "daily_revenue_report": reports.daily_revenue_report,
    "seller_performance_report": reports.seller_performance_report,
    "top_products_per_brand": reports.top_products_per_brand,
    "orders_status_summary": reports.orders_status_summary,
}
TABLES = {"headers": "order_headers", "items": "order_items", "products": "products"}
RESULT = "request_no int, report string, status string, row_count bigint, total decimal(18,2), reason string"


class BadRequest(ValueError):
    """A request that names an unknown report or argument, lacks one, or has a value of the wrong type."""


def read_requests(spark: SparkSession, given: str) -> list[dict]:
    """Requests from JSON text or from a JSON file: a list of objects with ``report`` and its arguments."""
    text = given if given.lstrip().startswith("[") else spark.read.text(given, wholetext=True).first()[0]
    found = json.loads(text)
    if not isinstance(found, list) or not all(isinstance(r, dict) for r in found):
        raise BadRequest("requests must be a JSON list of objects")
    return found


def _value(name: str, value: object) -> object:
    """A date for ``..._date``, else a whole number."""
    if name.endswith("_date"):
        if isinstance(value, dt.date):
            return value
        try:
            return dt.date.fromisoformat(value)
        except (TypeError, ValueError):
            raise BadRequest(f"{name} must be a date such as 2025-03-31, not {value!r}") from None
    if isinstance(value, str) and value.strip().lstrip("-").isdecimal():
        value = int(value)
    if not isinstance(value, int) or isinstance(value, bool) or not -(2**63) <= value < 2**63:
        raise BadRequest(f"{name} must be a whole number, not {value!r}")
    return value


def requested_report(tables: ShopTables, request: Mapping[str, object]) -> DataFrame:
    """The report that a request asks for; raises :class:`BadRequest` naming the first fault found."""
    name = request.get("report")
    if name not in REPORTS:
        raise BadRequest(f"unknown report {name!r}")
    known = inspect.signature(REPORTS[name]).parameters
    arguments = {k: v for k, v in request.items() if k != "report"}
    for argument in arguments:
        if argument not in known or argument in TABLES:
            raise BadRequest(f"{name} has no argument {argument!r}")
    missing = [k for k, p in known.items() if p.default is p.empty and k not in TABLES and arguments.get(k) is None]
    if missing:
        raise BadRequest(f"{name} needs {', '.join(missing)}")
    values = {k: _value(k, v) for k, v in arguments.items() if v is not None or known[k].default is not None}
    return REPORTS[name](**{k: tables.table(t) for k, t in TABLES.items() if k in known}, **values)


def run_report_requests(tables: ShopTables, requests: Sequence[Mapping[str, object]], folder: str) -> DataFrame:
    """Run each request and save its rows under ``request_no=<number>`` in ``folder``; one result row per request.

    ``total`` adds up the report's revenue (the order totals of the status
    summary). A request that fails, for whatever reason, has the reason in its
    row and does not stop the others.
    """
    spark, rows = tables.spark, []
    for number, request in enumerate(requests, start=1):
        name = request.get("report")
        shown = name if name is None or isinstance(name, str) else json.dumps(name, default=str)
        try:
            report = requested_report(tables, request)
            path = os.path.join(folder, f"request_no={number}")
            storage.write_table(report, path)
            saved = spark.read.schema(report.schema).parquet(path)
            amount = "revenue" if "revenue" in saved.columns else "total_amount"
            count, total = saved.agg(F.count(F.lit(1)), money(F.coalesce(F.sum(amount), F.lit(0)))).first()
            rows.append((number, shown, "done", count, total, None))
        except BadRequest as fault:
            rows.append((number, shown, "failed", None, None, str(fault)))
        except Exception as error:
            rows.append((number, shown, "failed", None, None, f"{type(error).__name__}: {error}".splitlines()[0]))
    return spark.createDataFrame(rows, RESULT)
