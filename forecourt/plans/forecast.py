"""Daily demand forecast per station and fuel.

Daily demand is the litres sold per (station, fuel, day), zero on days
without a sale. The forecast for a day is the mean demand of the same
weekday over the last ``weeks`` weeks before ``as_of``: weekly seasonality
(Fridays and weekends differ) is kept, while averaging several weeks damps
the noise that a same-day-last-week forecast repeats. Everything is a
grouped aggregate over (pair, weekday), so the work is one shuffle of the
recent sales and a join of two small tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.expressions import as_datetime, ts_lit
from forecourt.operators.common import once_per_sale

PAIR = ["station_id", "fuel_type_id"]


def daily_demand(sales: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Litres sold per (station, fuel, day) for days in [start, end), sales once per sale id."""
    s = sales.where((F.col("sale_datetime") >= ts_lit(start)) & (F.col("sale_datetime") < ts_lit(end))
                    & F.col("quantity_sold").isNotNull())
    once = once_per_sale(s, ["station_id", "fuel_type_id", "sale_datetime", "quantity_sold"])
    return (once.groupBy(*PAIR, F.to_date("sale_datetime").alias("day"))
            .agg(F.sum("quantity_sold").cast("double").alias("demand")))


def tank_demand_forecast(sales: DataFrame, as_of, horizon_days: int = 14, weeks: int = 8) -> DataFrame:
    """Forecast litres per (station, fuel, day) for ``horizon_days`` from ``as_of`` (a midnight)."""
    as_of = as_datetime(as_of)
    history_days = 7 * weeks
    start = as_of - dt.timedelta(days=history_days)
    daily = daily_demand(sales, start, as_of)
    # Days without sales count as zero: sum per weekday over the window, divide by the weeks in it.
    profile = (daily.groupBy(*PAIR, F.dayofweek("day").alias("weekday"))
               .agg((F.sum("demand") / F.lit(float(weeks))).alias("forecast_quantity")))
    pairs = daily.select(*PAIR).distinct()
    days = (pairs.select(*PAIR, F.explode(F.sequence(F.lit(as_of.date()),
                                                      F.lit((as_of + dt.timedelta(days=horizon_days - 1)).date())))
                         .alias("forecast_date"))
            .withColumn("weekday", F.dayofweek("forecast_date")))
    return (days.join(profile, PAIR + ["weekday"], "left")
            .select(*PAIR, "forecast_date",
                    F.greatest(F.coalesce("forecast_quantity", F.lit(0.0)), F.lit(0.0)).alias("forecast_quantity")))


def forecast_errors(forecast: DataFrame, sales: DataFrame, as_of, horizon_days: int = 14) -> DataFrame:
    """Summed absolute error of the forecast and of repeating the last full week, over the forecast rows."""
    as_of = as_datetime(as_of)
    actual = daily_demand(sales, as_of, as_of + dt.timedelta(days=horizon_days)) \
        .withColumnRenamed("day", "forecast_date")
    last_week = daily_demand(sales, as_of - dt.timedelta(days=7), as_of) \
        .select(*PAIR, F.dayofweek("day").alias("weekday"), F.col("demand").alias("naive"))
    scored = (forecast.withColumn("weekday", F.dayofweek("forecast_date"))
              .join(actual, PAIR + ["forecast_date"], "left")
              .join(last_week, PAIR + ["weekday"], "left"))
    a = F.coalesce("demand", F.lit(0.0))
    return scored.agg(F.sum(F.abs(F.col("forecast_quantity") - a)).alias("model_error"),
                      F.sum(F.abs(F.coalesce("naive", F.lit(0.0)) - a)).alias("naive_error"))
