"""Tank stock: movements, low stock, replenishment, idleness and run-out.

Fact tables are reduced to one row per (station, fuel) pair, or per pair and
day, before they meet the tank table, so joins carry aggregates and not sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.expressions import (
    as_datetime, percentage, round_half_away, ts_lit, whole_litres_half_away,
)
from forecourt.operators.common import once_per_invoice, once_per_sale

PAIR = ["station_id", "fuel_type_id"]


def stock_after_deliveries(tanks: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each tank's stock after adding deliveries received since its last update; flags overfills.

    Received deliveries (once per invoice) are matched to the tanks of their
    station and fuel, kept when received after the tank's last update, and
    summed per tank.
    """
    received = once_per_invoice(
        deliveries.where(F.col("is_received") & F.col("received_at").isNotNull())
        .select("delivery_id", "invoice_number", "station_id", "fuel_type_id", "received_at", "quantity"))
    t = tanks.select("station_fuel_id", "station_id", "fuel_type_id", "current_quantity", "capacity", "last_updated")
    matched = (t.join(received, PAIR, "inner")
               .where(F.col("last_updated").isNull() | (F.col("received_at") > F.col("last_updated")))
               .groupBy("station_fuel_id").agg(F.sum("quantity").alias("received_quantity")))
    out = t.join(matched, "station_fuel_id", "left")
    received_qty = F.coalesce("received_quantity", F.lit(0)).cast("decimal(20,2)")
    new_qty = whole_litres_half_away(F.col("current_quantity").cast("decimal(20,2)") + received_qty)
    return out.select("station_fuel_id", "station_id", "fuel_type_id", "current_quantity",
                      received_qty.alias("received_quantity"), new_qty.alias("new_quantity"), "capacity",
                      (new_qty > F.col("capacity")).alias("overfilled"))


def tank_stock_ledger(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Daily inflow, outflow and running net change of fuel per station and fuel.

    Movements are first summed per pair and day; the running total is a window
    over one pair's days, whose length is bounded by the calendar, not by the
    number of sales.
    """
    inflow = (once_per_invoice(deliveries.where(F.col("is_received") & F.col("delivery_date").isNotNull())
                               .select("delivery_id", "invoice_number", "station_id", "fuel_type_id",
                                       "delivery_date", "quantity"))
              .groupBy(*PAIR, F.to_date("delivery_date").alias("movement_date"))
              .agg(F.sum("quantity").alias("delivered_quantity")))
    outflow = (once_per_sale(sales.where(F.col("sale_datetime").isNotNull()),
                             ["station_id", "fuel_type_id", "sale_datetime", "quantity_sold"])
               .groupBy(*PAIR, F.to_date("sale_datetime").alias("movement_date"))
               .agg(F.sum("quantity_sold").alias("sold_quantity")))
    zero = F.lit(0).cast("decimal(20,2)")
    daily = inflow.join(outflow, PAIR + ["movement_date"], "full").select(
        *PAIR, "movement_date",
        F.coalesce("delivered_quantity", zero).cast("decimal(20,2)").alias("delivered_quantity"),
        F.coalesce("sold_quantity", zero).cast("decimal(20,2)").alias("sold_quantity"))
    daily = daily.withColumn("net_change", (F.col("delivered_quantity") - F.col("sold_quantity")).cast("decimal(21,2)"))
    w = Window.partitionBy(*PAIR).orderBy("movement_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_net_change", F.sum("net_change").over(w).cast("decimal(31,2)"))


def low_stock_tanks(tanks: DataFrame, threshold: float = 15) -> DataFrame:
    """Tanks with capacity, not flagged unavailable, whose stock is below ``threshold`` percent."""
    from decimal import Decimal
    thr = F.lit(Decimal(str(threshold)))
    low = tanks.where((F.col("capacity") > 0) & F.coalesce(F.col("is_available"), F.lit(True))
                      & (F.col("current_quantity").cast("decimal(20,0)") * 100 < thr * F.col("capacity")))
    return low.select("station_fuel_id", "station_id", "fuel_type_id", "current_quantity", "capacity",
                      percentage("current_quantity", "capacity").alias("fill_percentage"))


def replenishment_orders(tanks: DataFrame, deliveries: DataFrame, as_of, threshold: float = 25) -> DataFrame:
    """Volume to order per low tank: fill to capacity, less deliveries on the way in the last 7 days."""
    as_of = as_datetime(as_of)
    low = low_stock_tanks(tanks, threshold)
    pending = deliveries.where(~F.coalesce(F.col("is_received"), F.lit(False))
                               & (F.col("delivery_date") > ts_lit(as_of - dt.timedelta(days=7)))
                               & (F.col("delivery_date") <= ts_lit(as_of)))
    on_way = (once_per_invoice(pending.select("delivery_id", "invoice_number", "station_id", "fuel_type_id", "quantity"))
              .groupBy(*PAIR).agg(F.sum("quantity").alias("on_order")))
    on_order = F.coalesce("on_order", F.lit(0)).cast("decimal(20,2)")
    order = (F.col("capacity").cast("decimal(20,2)") - F.col("current_quantity") - on_order).cast("decimal(21,2)")
    return (low.join(on_way, PAIR, "left")
            .select("station_fuel_id", "station_id", "fuel_type_id", "current_quantity", "capacity",
                    on_order.alias("on_order"), order.alias("order_quantity"))
            .where(F.col("order_quantity") > 0))


def _last_sale_per_pair(sales: DataFrame, as_of: dt.datetime) -> DataFrame:
    return (sales.where(F.col("sale_datetime") <= ts_lit(as_of))
            .groupBy(*PAIR).agg(F.max("sale_datetime").alias("last_sale_at")))


def idle_tanks(tanks: DataFrame, sales: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Tanks with no sale of their fuel at their station in the ``days`` before ``as_of``."""
    as_of = as_datetime(as_of)
    last = _last_sale_per_pair(sales, as_of)
    cutoff = ts_lit(as_of - dt.timedelta(days=days))
    return (tanks.join(last, PAIR, "left")
            .where(F.col("last_sale_at").isNull() | (F.col("last_sale_at") < cutoff))
            .select("station_fuel_id", "station_id", "fuel_type_id", "is_available", "last_sale_at"))


def lapsed_customers(customers: DataFrame, sales: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Registered customers with no purchase in the ``days`` before ``as_of``, or none at all."""
    as_of = as_datetime(as_of)
    last = (sales.where(F.col("customer_id").isNotNull() & (F.col("sale_datetime") <= ts_lit(as_of)))
            .groupBy("customer_id").agg(F.max("sale_datetime").alias("last_sale_at")))
    cutoff = ts_lit(as_of - dt.timedelta(days=days))
    return (customers.join(last, "customer_id", "left")
            .where(F.col("last_sale_at").isNull() | (F.col("last_sale_at") < cutoff))
            .select("customer_id", "email", "has_loyalty_card", "is_active", "last_sale_at"))


def days_until_stockout(tanks: DataFrame, sales: DataFrame, as_of, window_days: int = 28) -> DataFrame:
    """Days each tank's stock lasts at its average daily sales over the last ``window_days``."""
    as_of = as_datetime(as_of)
    recent = sales.where((F.col("sale_datetime") >= ts_lit(as_of - dt.timedelta(days=window_days)))
                         & (F.col("sale_datetime") < ts_lit(as_of)))
    sold = (once_per_sale(recent, ["station_id", "fuel_type_id", "quantity_sold"])
            .groupBy(*PAIR).agg(F.sum("quantity_sold").alias("sold_in_window")))
    avg = round_half_away(F.coalesce("sold_in_window", F.lit(0)).cast("decimal(20,2)")
                          / F.lit(window_days).cast("decimal(10,0)"), 2).cast("decimal(38,2)")
    out = tanks.join(sold, PAIR, "left").withColumn("avg_daily_sold", avg)
    days_left = (F.when(F.col("avg_daily_sold") <= 0, F.lit(None))
                 .when(F.col("current_quantity") <= 0, F.lit(0))
                 .otherwise(F.floor(F.col("current_quantity").cast("decimal(20,0)") / F.col("avg_daily_sold"))))
    return out.select("station_fuel_id", "station_id", "fuel_type_id", "current_quantity", "avg_daily_sold",
                      days_left.cast("bigint").alias("days_left"))


def pending_deliveries(deliveries: DataFrame, as_of, days: int = 2) -> DataFrame:
    """Deliveries not marked received ``days`` or more after their delivery date."""
    as_of = as_datetime(as_of)
    once = once_per_invoice(deliveries)
    late = once.where(~F.coalesce(F.col("is_received"), F.lit(False))
                      & (F.col("delivery_date") <= ts_lit(as_of - dt.timedelta(days=days))))
    micros = F.timestamp_diff("MICROSECOND", F.col("delivery_date"), ts_lit(as_of))
    pending_days = F.floor(micros / F.lit(86_400_000_000))
    return late.select("delivery_id", "station_id", "supplier_id", "fuel_type_id", "delivery_date", "quantity",
                       "invoice_number", pending_days.cast("int").alias("days_pending"))


def delivery_lead_time(deliveries: DataFrame) -> DataFrame:
    """Per supplier: how long received deliveries took from delivery date to receipt, in hours."""
    received = deliveries.where(F.col("is_received") & F.col("delivery_date").isNotNull()
                                & F.col("received_at").isNotNull())
    once = once_per_invoice(received.select("delivery_id", "invoice_number", "supplier_id", "delivery_date",
                                            "received_at"))
    micros = F.timestamp_diff("MICROSECOND", F.col("delivery_date"), F.col("received_at"))
    hours = micros.cast("double") / F.lit(3_600_000_000.0)
    return (once.withColumn("hours", hours).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("received_count"),
        F.avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"),
        F.count(F.when(F.col("hours") < 0, 1)).alias("negative_count")))



def tank_stock_projection(tanks: DataFrame, deliveries: DataFrame, sales: DataFrame) -> DataFrame:
    """Each tank's stock now: stored stock, plus deliveries received and less sales since its last update.

    The batch counterpart of the streaming tank-stock job. ``received`` sums
    received deliveries after ``last_updated`` (once per invoice) rounded to
    whole litres, ``drawn`` sums each later sale's whole-litre draw (once per
    sale id); ``short`` flags tanks whose projected stock is below zero, where
    recorded sales exceed what the tank could have held.
    """
    from forecourt.functions.expressions import draw_litres
    after = stock_after_deliveries(tanks, deliveries).select("station_fuel_id", "received_quantity")
    t = tanks.select("station_fuel_id", "station_id", "fuel_type_id", "current_quantity", "last_updated")
    sold = once_per_sale(sales.where(F.col("sale_datetime").isNotNull() & F.col("quantity_sold").isNotNull()),
                         ["station_id", "fuel_type_id", "sale_datetime", "quantity_sold"])
    per_pair_time = sold.groupBy(*PAIR, "sale_datetime").agg(F.sum(draw_litres("quantity_sold")).alias("d"))
    drawn = (t.join(per_pair_time, PAIR, "inner")
             .where(F.col("last_updated").isNull() | (F.col("sale_datetime") > F.col("last_updated")))
             .groupBy("station_fuel_id").agg(F.sum("d").alias("drawn")))
    received = whole_litres_half_away("received_quantity")
    out = t.join(after, "station_fuel_id", "left").join(drawn, "station_fuel_id", "left")
    stock = (F.col("current_quantity") + received - F.coalesce("drawn", F.lit(0))).cast("bigint")
    return out.select("station_fuel_id", "station_id", "fuel_type_id", "current_quantity",
                      received.alias("received"), F.coalesce("drawn", F.lit(0)).cast("bigint").alias("drawn"),
                      stock.alias("stock"), (stock < 0).alias("short"))


def tank_refill_schedule(tanks: DataFrame, deliveries: DataFrame, sales: DataFrame, as_of,
                         threshold: float = 15) -> DataFrame:
    """For each tank, the first of the 14 days from ``as_of`` at whose end it holds below ``threshold`` percent.

    Stock starts from the movements known at ``as_of`` (a midnight) and falls
    by the forecast demand of the tank's station and fuel. ``refill_date`` is
    null if the tank lasts or has no capacity; ``projected_stock`` is the
    stock at the end of that day, or of the last day.
    """
    from forecourt.plans.forecast import tank_demand_forecast
    as_of = as_datetime(as_of)
    stock = tank_stock_projection(tanks, deliveries.where(F.col("received_at") < ts_lit(as_of)),
                                  sales.where(F.col("sale_datetime") < ts_lit(as_of)))
    opening = (stock.select("station_fuel_id", *PAIR, F.col("stock").alias("opening_stock"))
               .join(tanks.select("station_fuel_id", "capacity"), "station_fuel_id"))
    so_far = Window.partitionBy(*PAIR).orderBy("forecast_date")
    demand = (tank_demand_forecast(sales, as_of)
              .select(*PAIR, "forecast_date", F.sum("forecast_quantity").over(so_far).alias("used")))
    used = F.coalesce("used", F.lit(0.0))
    low = (F.col("capacity") > 0) & ((F.col("opening_stock") - used) * 100 < F.lit(float(threshold)) * F.col("capacity"))
    return (opening.join(demand, PAIR, "left")
            .groupBy("station_fuel_id", *PAIR, "capacity", "opening_stock")
            .agg(F.min(F.when(low, F.coalesce("forecast_date", F.lit(as_of.date())))).alias("refill_date"),
                 (F.col("opening_stock") - F.coalesce(F.min(F.when(low, used)), F.max(used))).alias("projected_stock")))


def supplier_price_trend(deliveries: DataFrame) -> DataFrame:
    """Per supplier, fuel and month: deliveries, mean and range of unit price, and change from the prior month.

    Deliveries count once per invoice. The month-to-month change is a window
    over one supplier and fuel's months, bounded by the calendar.
    """
    d = once_per_invoice(deliveries.where(F.col("delivery_date").isNotNull() & F.col("unit_price").isNotNull())
                         .select("delivery_id", "invoice_number", "supplier_id", "fuel_type_id", "delivery_date",
                                 "unit_price"))
    monthly = (d.groupBy("supplier_id", "fuel_type_id", F.trunc(F.to_date("delivery_date"), "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("delivery_count"),
                    F.avg("unit_price").cast("decimal(14,6)").alias("avg_unit_price"),
                    F.min("unit_price").alias("min_unit_price"), F.max("unit_price").alias("max_unit_price")))
    w = Window.partitionBy("supplier_id", "fuel_type_id").orderBy("month")
    return monthly.withColumn("change_from_prior_month",
                              (F.col("avg_unit_price") - F.lag("avg_unit_price").over(w)).cast("decimal(15,6)"))


# The same results as SQL statements (DuckDB dialect) over the raw tables;
# the tests check the queries above against them.

STOCK_AFTER_DELIVERIES_SQL = """
WITH d AS (SELECT * FROM fuel_delivery WHERE is_received AND received_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY delivery_id) = 1),
r AS (SELECT t.station_fuel_id, sum(d.quantity) AS q FROM station_fuel t
      JOIN d ON d.station_id = t.station_id AND d.fuel_type_id = t.fuel_type_id
      WHERE t.last_updated IS NULL OR d.received_at > t.last_updated GROUP BY t.station_fuel_id)
SELECT t.station_fuel_id, t.station_id, t.fuel_type_id, t.current_quantity,
       CAST(coalesce(r.q, 0) AS DECIMAL(20,2)) AS received_quantity,
       CAST(round(t.current_quantity + coalesce(r.q, 0), 0) AS BIGINT) AS new_quantity, t.capacity,
       round(t.current_quantity + coalesce(r.q, 0), 0) > t.capacity AS overfilled
FROM station_fuel t LEFT JOIN r ON r.station_fuel_id = t.station_fuel_id
"""

TANK_STOCK_LEDGER_SQL = """
WITH d AS (SELECT * FROM fuel_delivery WHERE is_received AND delivery_date IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY delivery_id) = 1),
i AS (SELECT station_id, fuel_type_id, CAST(delivery_date AS DATE) AS movement_date, sum(quantity) AS dq
      FROM d GROUP BY ALL),
o AS (SELECT station_id, fuel_type_id, CAST(sale_datetime AS DATE) AS movement_date, sum(quantity_sold) AS sq
      FROM (SELECT DISTINCT * FROM fuel_sale WHERE sale_datetime IS NOT NULL) GROUP BY ALL),
m AS (SELECT coalesce(i.station_id, o.station_id) AS station_id, coalesce(i.fuel_type_id, o.fuel_type_id)
             AS fuel_type_id, coalesce(i.movement_date, o.movement_date) AS movement_date,
             CAST(coalesce(dq, 0) AS DECIMAL(20,2)) AS delivered_quantity,
             CAST(coalesce(sq, 0) AS DECIMAL(20,2)) AS sold_quantity
      FROM i FULL OUTER JOIN o ON i.station_id = o.station_id AND i.fuel_type_id = o.fuel_type_id
                               AND i.movement_date = o.movement_date)
SELECT *, CAST(delivered_quantity - sold_quantity AS DECIMAL(21,2)) AS net_change,
       CAST(sum(delivered_quantity - sold_quantity) OVER (PARTITION BY station_id, fuel_type_id
            ORDER BY movement_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(31,2))
           AS cumulative_net_change
FROM m
"""

LOW_STOCK_TANKS_SQL = """
SELECT station_fuel_id, station_id, fuel_type_id, current_quantity, capacity,
       CAST(CAST(sign(current_quantity) * ((2 * abs(CAST(current_quantity AS HUGEINT)) * 10000 + capacity)
            // (2 * capacity)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS fill_percentage
FROM station_fuel
WHERE capacity > 0 AND coalesce(is_available, true) AND current_quantity * 100 < 15 * capacity
"""

DELIVERY_LEAD_TIME_SQL = """
WITH d AS (SELECT * FROM fuel_delivery
           WHERE is_received AND delivery_date IS NOT NULL AND received_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY delivery_id) = 1)
SELECT supplier_id, count(*) AS received_count,
       avg(epoch_us(received_at) - epoch_us(delivery_date)) / 3600000000.0 AS avg_hours,
       max(epoch_us(received_at) - epoch_us(delivery_date)) / 3600000000.0 AS max_hours,
       count(*) FILTER (WHERE received_at < delivery_date) AS negative_count
FROM d GROUP BY supplier_id
"""

TANK_STOCK_PROJECTION_SQL = """
WITH d AS (SELECT * FROM fuel_delivery WHERE is_received AND received_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY delivery_id) = 1),
r AS (SELECT t.station_fuel_id, sum(d.quantity) AS q FROM station_fuel t
      JOIN d ON d.station_id = t.station_id AND d.fuel_type_id = t.fuel_type_id
      WHERE t.last_updated IS NULL OR d.received_at > t.last_updated GROUP BY t.station_fuel_id),
s AS (SELECT DISTINCT * FROM fuel_sale WHERE sale_datetime IS NOT NULL AND quantity_sold IS NOT NULL),
w AS (SELECT t.station_fuel_id, sum(CAST(ceil(s.quantity_sold - 0.5) AS BIGINT)) AS drawn FROM station_fuel t
      JOIN s ON s.station_id = t.station_id AND s.fuel_type_id = t.fuel_type_id
      WHERE t.last_updated IS NULL OR s.sale_datetime > t.last_updated GROUP BY t.station_fuel_id)
SELECT t.station_fuel_id, t.station_id, t.fuel_type_id, t.current_quantity,
       CAST(round(coalesce(r.q, 0), 0) AS BIGINT) AS received, coalesce(w.drawn, 0) AS drawn,
       t.current_quantity + CAST(round(coalesce(r.q, 0), 0) AS BIGINT) - coalesce(w.drawn, 0) AS stock,
       t.current_quantity + CAST(round(coalesce(r.q, 0), 0) AS BIGINT) - coalesce(w.drawn, 0) < 0 AS short
FROM station_fuel t LEFT JOIN r USING (station_fuel_id) LEFT JOIN w USING (station_fuel_id)
"""

STREAM_TANK_STOCK_SQL = f"""
SELECT station_fuel_id, received, drawn, stock FROM ({TANK_STOCK_PROJECTION_SQL})
"""

SUPPLIER_PRICE_TREND_SQL = """
WITH d AS (SELECT * FROM fuel_delivery WHERE delivery_date IS NOT NULL AND unit_price IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY delivery_id) = 1),
m AS (SELECT supplier_id, fuel_type_id, CAST(date_trunc('month', delivery_date) AS DATE) AS month,
             count(*) AS delivery_count,
             CAST(CAST(sign(sum(unit_price)) * ((2 * abs(CAST(sum(unit_price) * 100 AS HUGEINT)) * 10000 + count(*))
                  // (2 * count(*))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6))
                 AS avg_unit_price,
             min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price
      FROM d GROUP BY ALL)
SELECT *, CAST(avg_unit_price - lag(avg_unit_price) OVER (PARTITION BY supplier_id, fuel_type_id ORDER BY month)
               AS DECIMAL(15,6)) AS change_from_prior_month
FROM m
"""
