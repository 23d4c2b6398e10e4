"""Approximate aggregates within their bounds, the seeded pick, and time-relative queries at a fixed as_of."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecourt.plans import inventory, lookups, marts
from forecourt.sources.tables import Network

from compare import diff, duck, rows_of_spark, rows_of_sql

AS_OF = dt.datetime(2026, 12, 20, 6, 30, 0)


def test_approx_unique_customers_within_five_percent(spark, data_dir):
    sales = Network(spark, f"{data_dir}/sf0.1").fuel_sale
    approx = marts.approx_unique_customers(sales)
    exact = (sales.where(F.col("sale_datetime").isNotNull())
             .groupBy("station_id", F.year("sale_datetime").alias("year"), F.quarter("sale_datetime").alias("quarter"))
             .agg(F.count_distinct("customer_id").alias("exact")))
    j = approx.join(exact, ["station_id", "year", "quarter"]).collect()
    assert len(j) == approx.count() == exact.count()
    close = [r for r in j if abs(r["approx_customers"] - r["exact"]) <= 0.05 * r["exact"]]
    assert len(close) >= 0.95 * len(j)
    assert all((r["approx_customers"] == 0) == (r["exact"] == 0) for r in j)


def test_quantiles_within_one_percent_of_rank(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r["fuel_type_id"]: r for r in marts.approx_quantity_quantiles(Network(spark, folder).fuel_sale).collect()}
    s = pd.read_parquet(f"{folder}/fuel_sale.parquet").drop_duplicates("sale_id")
    s = s[s["quantity_sold"].notna()]
    for fuel, grp in s.groupby("fuel_type_id"):
        values = sorted(grp["quantity_sold"])
        n = len(values)
        assert got[fuel]["sales"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[fuel][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_random_pick_is_repeatable_and_split_independent(spark, data_dir):
    stations = Network(spark, f"{data_dir}/sf0.1").station
    picks = {seed: lookups.random_station_pick(stations, seed).first()["station_id"] for seed in range(20)}
    again = {seed: lookups.random_station_pick(stations.repartition(7), seed).first()["station_id"]
             for seed in range(20)}
    assert picks == again
    assert len(set(picks.values())) > 5


CASES = {
    "idle_tanks": (lambda n: inventory.idle_tanks(n.station_fuel, n.fuel_sale, AS_OF, 30), """
        WITH last AS (SELECT station_id, fuel_type_id, max(sale_datetime) AS last_sale_at FROM fuel_sale
                      WHERE sale_datetime <= TIMESTAMP '2026-12-20 06:30:00' GROUP BY ALL)
        SELECT t.station_fuel_id, t.station_id, t.fuel_type_id, t.is_available, l.last_sale_at
        FROM station_fuel t LEFT JOIN last l USING (station_id, fuel_type_id)
        WHERE l.last_sale_at IS NULL OR l.last_sale_at < TIMESTAMP '2026-11-20 06:30:00'"""),
    "lapsed_customers": (lambda n: inventory.lapsed_customers(n.fuel_customer, n.fuel_sale, AS_OF, 90), """
        WITH last AS (SELECT customer_id, max(sale_datetime) AS last_sale_at FROM fuel_sale
                      WHERE customer_id IS NOT NULL AND sale_datetime <= TIMESTAMP '2026-12-20 06:30:00'
                      GROUP BY customer_id)
        SELECT c.customer_id, c.email, c.has_loyalty_card, c.is_active, l.last_sale_at
        FROM fuel_customer c LEFT JOIN last l USING (customer_id)
        WHERE l.last_sale_at IS NULL OR l.last_sale_at < TIMESTAMP '2026-09-21 06:30:00'"""),
    "pending_deliveries": (lambda n: inventory.pending_deliveries(n.fuel_delivery, AS_OF, 2), """
        WITH d AS (SELECT * FROM fuel_delivery
                   QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY delivery_id) = 1)
        SELECT delivery_id, station_id, supplier_id, fuel_type_id, delivery_date, quantity, invoice_number,
               CAST(floor((epoch_us(TIMESTAMP '2026-12-20 06:30:00') - epoch_us(delivery_date)) / 86400000000.0)
                    AS INTEGER) AS days_pending
        FROM d WHERE NOT coalesce(is_received, false) AND delivery_date <= TIMESTAMP '2026-12-18 06:30:00'"""),
    "replenishment_orders": (lambda n: inventory.replenishment_orders(n.station_fuel, n.fuel_delivery, AS_OF, 25), """
        WITH d AS (SELECT * FROM fuel_delivery WHERE NOT coalesce(is_received, false)
                     AND delivery_date > TIMESTAMP '2026-12-13 06:30:00'
                     AND delivery_date <= TIMESTAMP '2026-12-20 06:30:00'
                   QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY delivery_id) = 1),
        w AS (SELECT station_id, fuel_type_id, sum(quantity) AS on_order FROM d GROUP BY ALL),
        r AS (SELECT t.station_fuel_id, t.station_id, t.fuel_type_id, t.current_quantity, t.capacity,
                     CAST(coalesce(w.on_order, 0) AS DECIMAL(20,2)) AS on_order,
                     CAST(t.capacity - t.current_quantity - coalesce(w.on_order, 0) AS DECIMAL(21,2)) AS order_quantity
              FROM station_fuel t LEFT JOIN w USING (station_id, fuel_type_id)
              WHERE t.capacity > 0 AND coalesce(t.is_available, true) AND t.current_quantity * 100 < 25 * t.capacity)
        SELECT * FROM r WHERE order_quantity > 0"""),
    "days_until_stockout": (lambda n: inventory.days_until_stockout(n.station_fuel, n.fuel_sale, AS_OF, 28), """
        WITH s AS (SELECT station_id, fuel_type_id, sum(quantity_sold) AS sold FROM (SELECT DISTINCT * FROM fuel_sale)
                   WHERE sale_datetime >= TIMESTAMP '2026-11-22 06:30:00' AND sale_datetime < TIMESTAMP '2026-12-20 06:30:00'
                   GROUP BY ALL),
        a AS (SELECT t.*, CAST(round(coalesce(s.sold, 0) / 28.0, 2) AS DECIMAL(38,2)) AS avg_daily_sold
              FROM station_fuel t LEFT JOIN s USING (station_id, fuel_type_id))
        SELECT station_fuel_id, station_id, fuel_type_id, current_quantity, avg_daily_sold,
               CASE WHEN avg_daily_sold <= 0 THEN NULL WHEN current_quantity <= 0 THEN 0
                    ELSE CAST(floor(current_quantity / avg_daily_sold) AS BIGINT) END AS days_left
        FROM a"""),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_time_relative_queries_at_a_fixed_time(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    job, sql = CASES[name]
    got = rows_of_spark(job(Network(spark, folder)))
    want = rows_of_sql(duck(folder), sql)
    assert got == want, diff(got, want)
