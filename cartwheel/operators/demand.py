"""Weekly demand of products, and forecasts of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import ntz_literal
from cartwheel.schema import ORDER_ITEMS
from cartwheel.sources.tables import distinct_rows

HORIZON = 4  # weeks
MEMORY = 16  # weeks of sales that a forecast looks back on
TRIALS = (4, 6, 8)  # how many weeks before the forecast each rehearsal starts
# How much less a week counts than the one after it. 0 keeps the last week only.
DECAYS = (0.5, 0.7, 0.8, 0.9, 0.95, 1.0)
# How far a product's level is drawn towards its typical (median) week.
DRAWS = (0.0, 0.25, 0.5)
MEDIAN_WEEKS = 8


def weekly_units(items: DataFrame, as_of: dt.date) -> DataFrame:
    """Per product: ``weeks``, the units of the :data:`MEMORY` weeks before ``as_of``, the latest first.

    Only items recorded and ordered before ``as_of`` count, each once.
    """
    cut = ntz_literal(dt.datetime.combine(as_of, dt.time()))
    start = ntz_literal(dt.datetime.combine(as_of - dt.timedelta(weeks=MEMORY), dt.time()))
    known = distinct_rows(items.filter((F.col("order_date") >= start) & (F.col("order_date") < cut) & (F.col("created_at") < cut)), ORDER_ITEMS)
    back = F.floor((F.datediff(F.lit(as_of), F.to_date("order_date")) - 1) / 7).cast("int")
    per_week = [F.sum(F.when(back == k, F.col("quantity")).otherwise(0)).cast("double") for k in range(MEMORY)]
    return known.groupBy("product_id").agg(F.array(*per_week).alias("weeks"))


def _setting(skip: int, decay: float, draw: float) -> Column:
    """How to forecast from the weeks older than the first ``skip``: the weight of every week, and the draw."""
    weights = [0.0] * skip + [decay**k for k in range(MEMORY - skip)]
    weights = F.array(*[F.lit(w / sum(weights)) for w in weights])
    return F.struct(F.lit(skip).alias("skip"), F.lit(decay).alias("decay"), F.lit(draw).alias("draw"), weights.alias("weights"))


def _level(weeks: Column, setting: Column) -> Column:
    """The expected units of a week."""
    mean = F.aggregate(F.zip_with(weeks, setting["weights"], lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x)
    recent = F.array_sort(F.slice(weeks, setting["skip"] + 1, MEDIAN_WEEKS))
    median = (recent[(MEDIAN_WEEKS - 1) // 2] + recent[MEDIAN_WEEKS // 2]) / 2
    return F.greatest(mean * (1 - setting["draw"]) + median * setting["draw"], F.lit(0.0))


def forecast_product_demand(products: DataFrame, items: DataFrame, as_of: dt.date | str = "2025-04-28") -> DataFrame:
    """Units each product will sell in each of the four weeks from the Monday ``as_of`` on.

    A product's level is a weighted mean of its past weeks, drawn towards its
    typical week. How fast old weeks fade and how strong the draw is are
    learned: every combination first forecasts past weeks whose sales are
    known, and the one with the smallest error over all products is used.
    """
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    if as_of.weekday() != 0:
        raise ValueError(f"{as_of} is not a Monday")
    sold = weekly_units(items, as_of)
    weeks, setting = F.col("weeks"), F.col("setting")
    trials = F.array(*[_setting(skip, decay, draw) for skip in TRIALS for decay in DECAYS for draw in DRAWS])
    tried = sold.select("weeks", F.explode(trials).alias("setting")).select("weeks", "setting", _level(weeks, setting).alias("level"))
    error = F.aggregate(F.slice(weeks, setting["skip"] - HORIZON + 1, HORIZON), F.lit(0.0), lambda total, x: total + F.abs(x - F.col("level")))
    errors = tried.groupBy("setting.decay", "setting.draw").agg(F.sum(error).alias("error")).orderBy("error", "decay", "draw")
    best = errors.first()  # of a row for each combination
    chosen = _setting(0, best["decay"], best["draw"]) if best else _setting(0, DECAYS[-1], 0.0)
    level = F.coalesce(_level(weeks, chosen), F.lit(0.0))
    mondays = F.array(*[F.lit(as_of + dt.timedelta(weeks=k)) for k in range(HORIZON)])
    every = products.select("product_id").distinct().join(sold, "product_id", "left")
    return every.select("product_id", F.explode(mondays).alias("week_start"), level.alias("forecast_units"))
