"""Records that contradict the network's own rules or reference data.

Each finder returns the offending rows with the values that make them
suspect, so a data steward can act on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.expressions import round_half_away, time_of_day
from forecourt.operators.common import once_per_sale



def sales_outside_opening_hours(sales: DataFrame, stations: DataFrame) -> DataFrame:
    """Sales made while their station was closed by its stated hours.

    A 24-hour site is always open. Otherwise a site is open from opening_time
    (inclusive) to closing_time (exclusive), wrapping past midnight when it
    closes at or before it opens. Sales at sites with unknown hours are not
    reported.
    """
    s = once_per_sale(sales.where(F.col("sale_datetime").isNotNull()), ["station_id", "sale_datetime"])
    hours = stations.select("station_id", "opening_time", "closing_time", "is_24hr")
    t = time_of_day("sale_datetime")
    o, c = F.col("opening_time"), F.col("closing_time")
    open_now = F.when(o < c, (t >= o) & (t < c)).otherwise((t >= o) | (t < c))
    closed = ~F.coalesce(F.col("is_24hr"), F.lit(False)) & o.isNotNull() & c.isNotNull() & ~open_now
    return (s.join(hours, "station_id", "inner").where(closed)
            .select("sale_id", "station_id", "sale_datetime", "opening_time", "closing_time", "is_24hr"))


def sale_total_mismatch(sales: DataFrame) -> DataFrame:
    """Sales whose stored total differs from quantity x unit price rounded to cents."""
    s = once_per_sale(sales.where(F.col("quantity_sold").isNotNull() & F.col("unit_price").isNotNull()
                                  & F.col("total_amount").isNotNull()),
                      ["quantity_sold", "unit_price", "total_amount"])
    expected = round_half_away(F.col("quantity_sold") * F.col("unit_price"), 2).cast("decimal(21,2)")
    return (s.withColumn("expected_total", expected)
            .where(F.col("total_amount") != F.col("expected_total"))
            .select("sale_id", "quantity_sold", "unit_price", "total_amount", "expected_total",
                    (F.col("total_amount") - F.col("expected_total")).cast("decimal(22,2)").alias("difference")))


def delivery_cost_mismatch(deliveries: DataFrame) -> DataFrame:
    """Deliveries whose stored total cost differs from quantity x unit price rounded to cents."""
    d = deliveries.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
                         & F.col("total_cost").isNotNull())
    expected = round_half_away(F.col("quantity") * F.col("unit_price"), 2).cast("decimal(21,2)")
    return (d.withColumn("expected_cost", expected)
            .where(F.col("total_cost") != F.col("expected_cost"))
            .select("delivery_id", "invoice_number", "quantity", "unit_price", "total_cost", "expected_cost",
                    (F.col("total_cost") - F.col("expected_cost")).cast("decimal(22,2)").alias("difference")))


def terminated_employee_sales(sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Sales attributed to an employee on a calendar date after their termination."""
    s = once_per_sale(sales.where(F.col("sale_datetime").isNotNull()), ["employee_id", "station_id", "sale_datetime"])
    ended = employees.where(F.col("termination_date").isNotNull()).select("employee_id", "termination_date")
    return (s.join(ended, "employee_id", "inner")
            .where(F.to_date("sale_datetime") > F.col("termination_date"))
            .select("sale_id", "employee_id", "station_id", "sale_datetime", "termination_date"))


def inactive_fuel_sales(sales: DataFrame, fuels: DataFrame) -> DataFrame:
    """Sales of products that the catalogue marks inactive (a null flag counts as active)."""
    inactive = fuels.where(F.col("is_active") == F.lit(False)).select("fuel_type_id", "fuel_name")
    s = once_per_sale(sales, ["station_id", "fuel_type_id", "sale_datetime"])
    return (s.join(inactive, "fuel_type_id", "inner")
            .select("sale_id", "station_id", "fuel_type_id", "fuel_name", "sale_datetime"))


# The same results as SQL statements (DuckDB dialect) over the raw tables;
# the tests check the finders above against them.

SALE_TOTAL_MISMATCH_SQL = """
SELECT sale_id, quantity_sold, unit_price, total_amount,
       CAST(round(quantity_sold * unit_price, 2) AS DECIMAL(21,2)) AS expected_total,
       CAST(total_amount - round(quantity_sold * unit_price, 2) AS DECIMAL(22,2)) AS difference
FROM (SELECT DISTINCT * FROM fuel_sale)
WHERE quantity_sold IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL
  AND total_amount <> round(quantity_sold * unit_price, 2)
"""

DELIVERY_COST_MISMATCH_SQL = """
SELECT delivery_id, invoice_number, quantity, unit_price, total_cost,
       CAST(round(quantity * unit_price, 2) AS DECIMAL(21,2)) AS expected_cost,
       CAST(total_cost - round(quantity * unit_price, 2) AS DECIMAL(22,2)) AS difference
FROM fuel_delivery
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_cost IS NOT NULL
  AND total_cost <> round(quantity * unit_price, 2)
"""

TERMINATED_EMPLOYEE_SALES_SQL = """
SELECT s.sale_id, s.employee_id, s.station_id, s.sale_datetime, e.termination_date
FROM (SELECT DISTINCT * FROM fuel_sale) s JOIN employee e ON e.employee_id = s.employee_id
WHERE e.termination_date IS NOT NULL AND s.sale_datetime IS NOT NULL
  AND CAST(s.sale_datetime AS DATE) > e.termination_date
"""

INACTIVE_FUEL_SALES_SQL = """
SELECT s.sale_id, s.station_id, s.fuel_type_id, f.fuel_name, s.sale_datetime
FROM (SELECT DISTINCT * FROM fuel_sale) s JOIN fuel_type f ON f.fuel_type_id = s.fuel_type_id
WHERE f.is_active = false
"""

SALES_OUTSIDE_OPENING_HOURS_SQL = """
WITH s AS (SELECT DISTINCT * FROM fuel_sale WHERE sale_datetime IS NOT NULL),
j AS (SELECT s.sale_id, s.station_id, s.sale_datetime, st.opening_time, st.closing_time, st.is_24hr,
             strftime(s.sale_datetime, '%H:%M:%S') AS t
      FROM s JOIN station st ON st.station_id = s.station_id)
SELECT sale_id, station_id, sale_datetime, opening_time, closing_time, is_24hr FROM j
WHERE NOT coalesce(is_24hr, false) AND opening_time IS NOT NULL AND closing_time IS NOT NULL
  AND NOT (CASE WHEN opening_time < closing_time THEN t >= opening_time AND t < closing_time
                ELSE t >= opening_time OR t < closing_time END)
"""
