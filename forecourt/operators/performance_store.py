"""Stored performance figures of every quarter, kept current as later sales files arrive.

The figures lie in one part per quarter. A later file's new sales are kept
beside them, and only the quarters in which they fall are computed again, from
those quarters' sales. Sales and figures enter the tables in one step, so a run
that is repeated after a failure counts no sale twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.expressions import in_range, quarter_start
from forecourt.operators.common import materialise, once_per_sale
from forecourt.sources.listed import ListedTables
from forecourt.sources.schemas import FUEL_SALE, ddl

_FIGURES = ("year int, quarter int, station_id bigint, fuel_type_id bigint, total_quantity_sold decimal(20,2), "
            "total_revenue decimal(20,2), unique_customers bigint, transaction_count bigint, "
            "total_delivery_quantity decimal(20,2), total_delivery_cost decimal(20,2), delivery_count bigint, "
            "gross_profit decimal(21,2), last_gain bigint")
_KEY = ["quarter_start", "station_id", "fuel_type_id"]


def _within(time: str, quarters: list[dt.date] | None) -> Column:
    """Whether a time lies in one of some quarters; all quarters if None. The outer bounds reach the scan."""
    if quarters is None:
        return F.col(time).isNotNull()
    last = max(quarters)
    end = dt.date(last.year + last.month // 10, (last.month + 2) % 12 + 1, 1)
    return in_range(time, min(quarters), end) & quarter_start(time).isin(quarters)


def quarterly_figures(sales: DataFrame, deliveries: DataFrame, quarters: list[dt.date] | None = None) -> DataFrame:
    """Sales, received deliveries and gross profit per quarter, station and fuel with a sale.

    ``sales`` needs ``gain``, the version that added a sale; the result's
    ``last_gain`` is the highest. A delivery counts once per invoice, by its lowest id.
    """
    once = once_per_sale(sales.where(_within("sale_datetime", quarters)), [
        "station_id", "fuel_type_id", "customer_id", "sale_datetime", "quantity_sold", "total_amount", "gain"])
    sold = once.withColumn("quarter_start", quarter_start("sale_datetime")).groupBy(*_KEY).agg(
        F.sum("quantity_sold").alias("quantity"), F.sum("total_amount").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("sales"), F.max("gain").alias("last_gain"))
    originals = deliveries.groupBy("invoice_number").agg(F.min("delivery_id").alias("delivery_id"))
    bought = (deliveries.where(F.col("is_received") & _within("delivery_date", quarters))
              .join(originals, ["invoice_number", "delivery_id"], "left_semi")
              .withColumn("quarter_start", quarter_start("delivery_date")).groupBy(*_KEY)
              .agg(F.sum("quantity").alias("delivered"), F.sum("total_cost").alias("cost"), F.count(F.lit(1)).alias("deliveries")))
    cost = F.coalesce("cost", F.lit(0).cast("decimal(20,2)"))
    values = [F.year("quarter_start"), F.quarter("quarter_start"), "station_id", "fuel_type_id", "quantity", "revenue", "customers",
              "sales", F.coalesce("delivered", F.lit(0).cast("decimal(20,2)")), cost, F.coalesce("deliveries", F.lit(0)),
              F.col("revenue") - cost, "last_gain"]
    types = [column.strip().split(" ") for column in _FIGURES.replace("(20,2)", "(20;2)").replace("(21,2)", "(21;2)").split(",")]
    return (sold.join(bought, _KEY, "left")
            .select("quarter_start", *[(F.col(v) if isinstance(v, str) else v).cast(t.replace(";", ",")).alias(name)
                                       for v, (name, t) in zip(values, types)]))


class PerformanceStore:
    """The figures below ``path`` and the sales added to them since they were first built."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.tables = ListedTables(spark, path)

    def _added(self) -> DataFrame:
        return self.tables.read("added_sales", f"{ddl(FUEL_SALE)}, gain bigint")

    def _write(self, figures: DataFrame) -> list:
        return self.tables.write("figures", figures.repartition("quarter_start").drop("quarter_start"),
                                 F.concat_ws("-", "year", "quarter"))

    def build(self, sales: DataFrame, deliveries: DataFrame) -> None:
        """Compute the figures of all quarters, unless they are stored already."""
        if self.tables.version == 0:
            self.tables.change(self._write(quarterly_figures(sales.withColumn("gain", F.lit(0)), deliveries)), [])

    def add(self, later: DataFrame, sales: DataFrame, deliveries: DataFrame) -> None:
        """Count the sales of a later file whose ids neither ``sales`` nor an earlier file holds."""
        gain = self.tables.version + 1
        stored = sales.select("sale_id").unionAll(self._added().select("sale_id"))
        new = materialise(once_per_sale(later.where("sale_datetime IS NOT NULL")).join(stored, "sale_id", "left_anti")
                          .select(*FUEL_SALE.fieldNames(), F.lit(gain).cast("bigint").alias("gain")))
        # A few rows: the quarters that a file falls in.
        quarters = [r.q for r in new.select(quarter_start("sale_datetime").alias("q")).distinct().collect()]
        if not quarters:
            return
        every = sales.select(*FUEL_SALE.fieldNames(), F.lit(0).cast("bigint").alias("gain")).unionAll(self._added()).unionAll(new)
        figures = self._write(quarterly_figures(every, deliveries, quarters))
        replaced = {p.part for p in figures}
        old = [p for p in self.tables.parts("figures") if p.part in replaced]
        self.tables.change(figures + self.tables.write("added_sales", new, F.lit("all")), old)

    def read(self) -> DataFrame:
        """The figures; ``changed`` marks rows that gained a sale from the latest file that brought any."""
        figures = self.tables.read("figures", _FIGURES)
        latest = self._added().agg(F.max("gain")).first()[0]
        changed = F.lit(False) if latest is None else F.col("last_gain") == latest
        return figures.withColumn("changed", changed).drop("last_gain")


# The figures after the later file, from all sales at once, as an SQL statement (DuckDB dialect) for the tests.
REFRESHED_PERFORMANCE_SQL = """
WITH s AS (SELECT DISTINCT *, false AS later FROM fuel_sale
           UNION ALL SELECT DISTINCT *, true FROM fuel_sale_next WHERE sale_id NOT IN (SELECT sale_id FROM fuel_sale)),
sold AS (SELECT year(sale_datetime) AS y, quarter(sale_datetime) AS q, station_id, fuel_type_id, sum(quantity_sold) AS quantity,
                sum(total_amount) AS revenue, count(DISTINCT customer_id) AS customers, count(*) AS n, bool_or(later) AS changed
         FROM s WHERE sale_datetime IS NOT NULL GROUP BY ALL),
o AS (SELECT * FROM fuel_delivery QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY delivery_id) = 1),
bought AS (SELECT year(delivery_date) AS y, quarter(delivery_date) AS q, station_id, fuel_type_id, sum(quantity) AS delivered,
                  sum(total_cost) AS cost, count(*) AS deliveries FROM o WHERE is_received GROUP BY ALL)
SELECT CAST(y AS INTEGER) AS year, CAST(q AS INTEGER) AS quarter, station_id, fuel_type_id,
       CAST(quantity AS DECIMAL(20,2)) AS total_quantity_sold, CAST(revenue AS DECIMAL(20,2)) AS total_revenue,
       customers AS unique_customers, n AS transaction_count,
       CAST(coalesce(delivered, 0) AS DECIMAL(20,2)) AS total_delivery_quantity,
       CAST(coalesce(cost, 0) AS DECIMAL(20,2)) AS total_delivery_cost, coalesce(deliveries, 0) AS delivery_count,
       CAST(revenue - coalesce(cost, 0) AS DECIMAL(21,2)) AS gross_profit, changed
FROM sold LEFT JOIN bought USING (y, q, station_id, fuel_type_id)
"""
