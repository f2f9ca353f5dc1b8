"""Demand forecasts from daily unit counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def store_demand(lines: DataFrame, last_day: dt.date, days: int = 14, weeks: int = 8) -> DataFrame:
    """Units that each store is expected to sell on each of the ``days`` days after ``last_day``.

    The forecast is the store's median for that weekday over the last
    ``weeks`` weeks, days without sales counting as 0: single bulk orders and
    refunds hardly move it. Weeks before a store's first sale do not count,
    and a store without the weekday yet gets the median of its days. Later
    sales are not looked at. Sales are added up by store and day first, so
    everything after that has at most a row per store and day.
    """
    day = F.to_date("transaction_date")
    last = F.lit(last_day)
    daily = lines.where(day <= last).groupBy("store_id", day.alias("day")).agg(F.sum("transaction_qty").alias("units"))
    stores = daily.groupBy("store_id").agg(F.min("day").alias("opened"))
    start = F.greatest("opened", F.date_sub(last, 7 * weeks - 1))
    # A store whose sales all lie further back still has a calendar, of zeros.
    recent = (stores.select("store_id", F.explode(F.sequence(start, last)).alias("day"))
              .join(daily, ["store_id", "day"], "left")
              .select("store_id", F.weekday("day").alias("weekday"), F.coalesce("units", F.lit(0)).alias("units")))
    medians = recent.groupBy("store_id", "weekday").agg(F.median("units").alias("usual"))
    overall = recent.groupBy("store_id").agg(F.median("units").alias("overall"))
    ahead = (overall.withColumn("day", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, days))))
             .withColumn("weekday", F.weekday("day")))
    return (ahead.join(medians, ["store_id", "weekday"], "left")
            .select("store_id", "day", F.greatest(F.coalesce("usual", "overall"), F.lit(0.0)).alias("forecast_units")))
