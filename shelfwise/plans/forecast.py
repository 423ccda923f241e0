"""Forecast of product sales per shop."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.catalogue import product_catalogue

DAYS = 28
BACKTESTS = 6  # earlier periods that the weights are learned from


def _signals(periods: Column, skip: int) -> list[Column]:
    """What is known about a pair when its last ``skip`` periods are still to
    come: units in the latest period, the mean of the latest three, and the mean
    of all."""
    def mean(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
        return total / F.greatest(F.size(values), F.lit(1))

    past = F.slice(periods, skip + 1, F.greatest(F.size(periods) - skip, F.lit(0)))
    return [mean(F.slice(past, 1, n)) for n in (1, 3)] + [mean(past)]


def forecast_demand(sales: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Units of each product that each shop will sell in the 28 days after
    ``as_of`` (by default 28 days before the last stored date).

    History is cut into periods of 28 days that end on ``as_of``; the oldest one
    may be short.  A forecast is a weighted sum of the pair's latest period, its
    mean over three periods and over all.  The weights are those that would have
    forecast the latest periods best, by least squares over all pairs.  Spellings
    of a product are merged as in the catalogue.  Missing counts are 0, and no
    forecast is below 0.  Lines after ``as_of`` change nothing.
    """
    first, last = sales.agg(F.min("date"), F.max("date")).first()
    if last is None:  # no lines, so no forecasts
        first = last = dt.date(1970, 1, 1)
    as_of = as_of or last - dt.timedelta(days=DAYS)
    used = sales.where(F.col("date") <= F.lit(as_of))
    n_periods = max((as_of - first).days // DAYS + 1, 1)

    units = used.groupBy("shelf_id", "name", F.floor(F.date_diff(F.lit(as_of), "date") / DAYS).cast("int").alias("age")) \
        .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("double").alias("units"))
    spelled = product_catalogue(used).select(F.col("name").alias("spelling"), "product_name")
    sold = units.join(spelled, F.col("name").eqNullSafe(F.col("spelling"))) \
        .groupBy("shelf_id", "product_name", "age").agg(F.sum("units").alias("units"))
    by_age = F.map_from_entries(F.collect_list(F.struct("age", "units")))
    pairs = sold.groupBy("shelf_id", "product_name").agg(by_age.alias("by_age")).select(
        "shelf_id", "product_name", F.transform(F.sequence(F.lit(0), F.lit(n_periods - 1)), lambda i: F.coalesce(
            F.try_element_at("by_age", i), F.lit(0.0))).alias("periods"))

    weights = _fit(pairs, min(BACKTESTS, n_periods - 1))
    forecast = sum(F.lit(float(w)) * s for w, s in zip(weights, _signals(F.col("periods"), 0), strict=True))
    return pairs.select("shelf_id", "product_name", F.greatest(forecast, F.lit(0.0)).alias("predicted_units"))


def _fit(pairs: DataFrame, tests: int) -> np.ndarray:
    """Least-squares weights of the signals; only sums of products leave Spark."""
    if tests < 1:
        return np.array([0.0, 0.0, 1.0])
    rows = pairs.select(F.explode(F.array(*[
        F.array(*_signals(F.col("periods"), k), F.col("periods")[k - 1]) for k in range(1, tests + 1)])).alias("v"))
    sums = rows.agg(*[F.sum(F.col("v")[i] * F.col("v")[j]) for i in range(4) for j in range(4)]).first()
    products = np.array([x or 0.0 for x in sums]).reshape(4, 4)
    return np.linalg.lstsq(products[:3, :3], products[:3, 3], rcond=1e-9)[0]
