"""The quarterly performance report and its parts.

The report answers: in the newest quarter that has any sale, how much did each
station sell of each fuel, what did it buy in, and what was the gross profit
and markup. Sales and deliveries are aggregated separately by their own keys
before they meet, so the two fact tables never fan out against each other, and
the names of stations and fuels are joined to the few aggregated rows last.

The period is found with one global maximum over ``sale_datetime`` and then
used as a literal time range, so the range filter reaches the parquet scan of
both fact tables (and prunes folders when the facts are laid out by quarter).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.expressions import (
    as_datetime, in_range, quarter_bounds, quarter_of, round_half_away, year_of,
)
from forecourt.operators.common import once_per_sale


REPORT_COLUMNS = [
    "station_id", "station_name", "city", "state_province", "fuel_name", "year", "quarter",
    "total_quantity_sold", "total_revenue", "unique_customers", "transaction_count", "avg_unit_price",
    "total_delivery_quantity", "total_delivery_cost", "delivery_count", "gross_profit",
    "profit_margin_percentage", "sales_per_delivery", "revenue_per_customer", "report_generated_at",
]


def latest_quarter(sales: DataFrame) -> DataFrame:
    """One row (year, quarter) of the newest non-null ``sale_datetime``; no row if there is none."""
    newest = sales.agg(F.max("sale_datetime").alias("newest"))
    return (newest.where(F.col("newest").isNotNull())
            .select(year_of("newest").alias("year"), quarter_of("newest").alias("quarter")))


def latest_period(sales: DataFrame) -> tuple[int, int] | None:
    """The newest (year, quarter) with a sale, as Python values, or None without sales."""
    row = latest_quarter(sales).first()
    return None if row is None else (row["year"], row["quarter"])


def quarterly_sales(sales: DataFrame, year: int, quarter: int) -> DataFrame:
    """Volume, revenue, customers, count and mean price per station and fuel in one quarter."""
    start, end = quarter_bounds(year, quarter)
    period = sales.where(in_range("sale_datetime", start, end))
    once = once_per_sale(period, ["station_id", "fuel_type_id", "customer_id", "quantity_sold",
                                  "unit_price", "total_amount"])
    return once.groupBy("station_id", "fuel_type_id").agg(
        F.sum("quantity_sold").alias("total_quantity_sold"),
        F.sum("total_amount").alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg("unit_price").alias("avg_unit_price"),
    )


def quarterly_deliveries(deliveries: DataFrame, year: int, quarter: int) -> DataFrame:
    """Volume, cost and count of received deliveries per station and fuel, dated by delivery date."""
    start, end = quarter_bounds(year, quarter)
    received = deliveries.where(F.col("is_received") & in_range("delivery_date", start, end)).select(
        "delivery_id", "invoice_number", "station_id", "fuel_type_id", "quantity", "total_cost")
    # A re-sent row never counts, whenever its original is dated and whether or not that was received.
    originals = deliveries.groupBy("invoice_number").agg(F.min("delivery_id").alias("delivery_id"))
    once = received.join(originals, ["invoice_number", "delivery_id"], "left_semi")
    return once.groupBy("station_id", "fuel_type_id").agg(
        F.sum("quantity").alias("total_delivery_quantity"),
        F.sum("total_cost").alias("total_delivery_cost"),
        F.count(F.lit(1)).alias("delivery_count"),
    )


def quarterly_performance_report(sales: DataFrame, deliveries: DataFrame, stations: DataFrame,
                                 fuels: DataFrame, as_of=None, label: str = "as_of") -> DataFrame:
    """Latest-quarter sales, received deliveries, profit and margins per station and fuel.

    ``year`` and ``quarter`` carry the quarter of ``as_of`` (the day the report
    is run), not of the data, unless ``label="data"``. Rows are ordered by gross
    profit descending, then station id and fuel name.
    """
    spark = sales.sparkSession
    as_of = as_datetime(as_of) if as_of is not None else dt.datetime.now()
    period = latest_period(sales)
    empty = spark.createDataFrame([], _report_schema(spark))
    if period is None:
        return empty
    year, quarter = period
    label_year, label_quarter = (year, quarter) if label == "data" else (as_of.year, (as_of.month - 1) // 3 + 1)

    sold = quarterly_sales(sales, year, quarter)
    bought = quarterly_deliveries(deliveries, year, quarter)
    fuel_names = fuels.select("fuel_type_id", "fuel_name")
    places = stations.select("station_id", "station_name", "city", "state_province")

    zero = F.lit(0).cast("decimal(20,2)")
    joined = (sold.join(bought, ["station_id", "fuel_type_id"], "left")
              .join(places, "station_id", "inner")
              .join(fuel_names, "fuel_type_id", "inner"))
    qty = F.coalesce("total_delivery_quantity", zero).cast("decimal(20,2)")
    cost = F.coalesce("total_delivery_cost", zero).cast("decimal(20,2)")
    count = F.coalesce("delivery_count", F.lit(0)).cast("bigint")
    revenue = F.col("total_revenue")
    profit = (revenue - cost).cast("decimal(21,2)")
    report = joined.select(
        "station_id", "station_name", "city", "state_province", "fuel_name",
        F.lit(label_year).cast("int").alias("year"), F.lit(label_quarter).cast("int").alias("quarter"),
        F.col("total_quantity_sold").cast("decimal(20,2)").alias("total_quantity_sold"),
        revenue.cast("decimal(20,2)").alias("total_revenue"),
        F.col("unique_customers").cast("bigint").alias("unique_customers"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        F.col("avg_unit_price").cast("decimal(14,6)").alias("avg_unit_price"),
        qty.alias("total_delivery_quantity"), cost.alias("total_delivery_cost"), count.alias("delivery_count"),
        profit.alias("gross_profit"),
        F.when(cost > 0, round_half_away((revenue - cost) * F.lit(100) / cost, 2))
         .cast("decimal(38,2)").alias("profit_margin_percentage"),
        round_half_away(F.col("total_quantity_sold") / F.greatest(count, F.lit(1)).cast("decimal(20,0)"), 2)
        .cast("decimal(38,2)").alias("sales_per_delivery"),
        round_half_away(revenue / F.greatest(F.col("unique_customers"), F.lit(1)).cast("decimal(20,0)"), 2)
        .cast("decimal(38,2)").alias("revenue_per_customer"),
        F.current_timestamp().alias("report_generated_at"),
    )
    return in_report_order(report)


def in_report_order(report: DataFrame) -> DataFrame:
    """The report's rows by gross profit descending, then station and fuel."""
    return report.orderBy(F.desc("gross_profit"), "station_id", "fuel_name")


def _report_schema(spark):
    from pyspark.sql import types as T
    d = T.DecimalType
    return T.StructType([
        T.StructField("station_id", T.LongType()), T.StructField("station_name", T.StringType()),
        T.StructField("city", T.StringType()), T.StructField("state_province", T.StringType()),
        T.StructField("fuel_name", T.StringType()), T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()), T.StructField("total_quantity_sold", d(20, 2)),
        T.StructField("total_revenue", d(20, 2)), T.StructField("unique_customers", T.LongType()),
        T.StructField("transaction_count", T.LongType()), T.StructField("avg_unit_price", d(14, 6)),
        T.StructField("total_delivery_quantity", d(20, 2)), T.StructField("total_delivery_cost", d(20, 2)),
        T.StructField("delivery_count", T.LongType()), T.StructField("gross_profit", d(21, 2)),
        T.StructField("profit_margin_percentage", d(38, 2)), T.StructField("sales_per_delivery", d(38, 2)),
        T.StructField("revenue_per_customer", d(38, 2)), T.StructField("report_generated_at", T.TimestampType()),
    ])


def publish_report(report: DataFrame, name: str = "quarterly_performance") -> DataFrame:
    """Publish the report as a named temporary view for SQL users and return it."""
    report.createOrReplaceTempView(name)
    return report


def performance_slice(report: DataFrame, city: str, fuel_name: str) -> DataFrame:
    """The report's rows for one city and one fuel (exact text), in the report's order."""
    return (report.where((F.col("city") == F.lit(city)) & (F.col("fuel_name") == F.lit(fuel_name)))
            .orderBy(F.desc("gross_profit"), "station_id", "fuel_name"))


def best_and_worst_stations(report: DataFrame, k: int = 5) -> DataFrame:
    """The k stations with the highest and the k with the lowest summed gross profit.

    The report is already one row per station and fuel, so the per-station sum
    is small; the two rankings are global top-k selections planned as
    ``TakeOrderedAndProject`` rather than full sorts.
    """
    per_station = (report.groupBy("station_id", "station_name")
                   .agg(F.sum("gross_profit").cast("decimal(31,2)").alias("gross_profit")))
    best = per_station.orderBy(F.desc("gross_profit"), "station_id").limit(k)
    worst = per_station.orderBy(F.asc("gross_profit"), "station_id").limit(k)

    def ranked(df: DataFrame, side: str, descending: bool) -> DataFrame:
        from pyspark.sql import Window
        order = F.desc("gross_profit") if descending else F.asc("gross_profit")
        # At most k rows reach this window.
        w = Window.partitionBy(F.lit(side)).orderBy(order, "station_id")
        return df.select(F.lit(side).alias("side"), F.row_number().over(w).cast("int").alias("ranking"),
                         "station_id", "station_name", "gross_profit")

    return ranked(best, "best", True).unionByName(ranked(worst, "worst", False))


# The same results as SQL statements (DuckDB dialect) over the raw tables;
# the tests check the queries above against them.

LATEST_QUARTER_SQL = """
SELECT CAST(year(m) AS INTEGER) AS year, CAST(quarter(m) AS INTEGER) AS quarter
FROM (SELECT max(sale_datetime) AS m FROM fuel_sale) WHERE m IS NOT NULL
"""

# Sales per station and fuel in the newest quarter with a sale; the mean price is rounded in integers.
LATEST_QUARTERLY_SALES_SQL = """
WITH p AS (SELECT year(max(sale_datetime)) AS y, quarter(max(sale_datetime)) AS q FROM fuel_sale),
s AS (SELECT DISTINCT * FROM fuel_sale WHERE sale_datetime IS NOT NULL)
SELECT station_id, fuel_type_id,
       CAST(sum(quantity_sold) AS DECIMAL(20,2)) AS total_quantity_sold,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers, count(*) AS transaction_count,
       CAST(CAST(sign(sum(unit_price)) * ((2 * abs(CAST(sum(unit_price) * 100 AS HUGEINT)) * 10000 + count(*))
                 // (2 * count(*))) AS DECIMAL(20,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6))
           AS avg_unit_price
FROM s, p WHERE year(sale_datetime) = p.y AND quarter(sale_datetime) = p.q
GROUP BY station_id, fuel_type_id
"""

LATEST_QUARTERLY_DELIVERIES_SQL = """
WITH p AS (SELECT year(max(sale_datetime)) AS y, quarter(max(sale_datetime)) AS q FROM fuel_sale),
o AS (SELECT * FROM fuel_delivery QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY delivery_id) = 1),
d AS (SELECT o.* FROM o, p WHERE o.is_received AND year(delivery_date) = p.y AND quarter(delivery_date) = p.q)
SELECT station_id, fuel_type_id, CAST(sum(quantity) AS DECIMAL(20,2)) AS total_delivery_quantity,
       CAST(sum(total_cost) AS DECIMAL(20,2)) AS total_delivery_cost, count(*) AS delivery_count
FROM d GROUP BY station_id, fuel_type_id
"""

BEST_AND_WORST_STATIONS_SQL = """
WITH p AS (SELECT year(max(sale_datetime)) AS y, quarter(max(sale_datetime)) AS q FROM fuel_sale),
s AS (SELECT DISTINCT f.* FROM fuel_sale f, p WHERE year(f.sale_datetime) = p.y AND quarter(f.sale_datetime) = p.q),
sold AS (SELECT station_id, fuel_type_id, sum(total_amount) AS rev FROM s GROUP BY ALL),
o AS (SELECT * FROM fuel_delivery QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY delivery_id) = 1),
d AS (SELECT o.* FROM o, p WHERE o.is_received AND year(o.delivery_date) = p.y AND quarter(o.delivery_date) = p.q),
bought AS (SELECT station_id, fuel_type_id, sum(total_cost) AS cost FROM d GROUP BY ALL),
r AS (SELECT sold.station_id, st.station_name, sold.rev - coalesce(bought.cost, 0) AS gp
      FROM sold JOIN station st ON st.station_id = sold.station_id
      JOIN fuel_type ft ON ft.fuel_type_id = sold.fuel_type_id
      LEFT JOIN bought ON bought.station_id = sold.station_id AND bought.fuel_type_id = sold.fuel_type_id),
per AS (SELECT station_id, station_name, CAST(sum(gp) AS DECIMAL(31,2)) AS gross_profit FROM r GROUP BY ALL),
best AS (SELECT 'best' AS side, CAST(row_number() OVER (ORDER BY gross_profit DESC, station_id) AS INTEGER) AS ranking,
                station_id, station_name, gross_profit FROM per),
worst AS (SELECT 'worst' AS side, CAST(row_number() OVER (ORDER BY gross_profit, station_id) AS INTEGER) AS ranking,
                 station_id, station_name, gross_profit FROM per)
SELECT * FROM best WHERE ranking <= 5 UNION ALL SELECT * FROM worst WHERE ranking <= 5
"""


def _rounded(numerator: str, denominator: str, places: str) -> str:
    """SQL for numerator / denominator rounded halves away from zero, scaled by 10^places, in integers."""
    return (f"CAST(CAST(sign({numerator}) * ((2 * abs({numerator}) + {denominator}) // (2 * {denominator})) "
            f"AS DECIMAL(38,0)) * CAST({places} AS DECIMAL(10,8)) AS DECIMAL(38,2))")


# The report without its run timestamp, labelled with today's quarter, as an SQL statement (DuckDB dialect).
# Money is taken in cents and the ratios are rounded in integer arithmetic.
QUARTERLY_PERFORMANCE_SQL = f"""
WITH p AS (SELECT year(max(sale_datetime)) AS y, quarter(max(sale_datetime)) AS q FROM fuel_sale),
s AS (SELECT DISTINCT f.* FROM fuel_sale f, p WHERE year(f.sale_datetime) = p.y AND quarter(f.sale_datetime) = p.q),
sold AS (SELECT station_id, fuel_type_id, CAST(sum(quantity_sold) * 100 AS HUGEINT) AS qc,
                CAST(sum(total_amount) * 100 AS HUGEINT) AS rc, count(DISTINCT customer_id) AS uc, count(*) AS n,
                CAST(sum(unit_price) * 100 AS HUGEINT) AS pc
         FROM s GROUP BY ALL),
o AS (SELECT * FROM fuel_delivery QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY delivery_id) = 1),
d AS (SELECT o.* FROM o, p WHERE o.is_received AND year(o.delivery_date) = p.y AND quarter(o.delivery_date) = p.q),
bought AS (SELECT station_id, fuel_type_id, CAST(sum(quantity) * 100 AS HUGEINT) AS dq,
                  CAST(sum(total_cost) * 100 AS HUGEINT) AS cc, count(*) AS dn FROM d GROUP BY ALL),
j AS (SELECT sold.*, st.station_name, st.city, st.state_province, ft.fuel_name,
             coalesce(bought.dq, 0) AS dq, coalesce(bought.cc, 0) AS cc, coalesce(bought.dn, 0) AS dn
      FROM sold JOIN station st ON st.station_id = sold.station_id
      JOIN fuel_type ft ON ft.fuel_type_id = sold.fuel_type_id
      LEFT JOIN bought ON bought.station_id = sold.station_id AND bought.fuel_type_id = sold.fuel_type_id)
SELECT station_id, station_name, city, state_province, fuel_name,
       CAST(year(current_date) AS INTEGER) AS year, CAST(quarter(current_date) AS INTEGER) AS quarter,
       CAST(qc / 100 AS DECIMAL(20,2)) AS total_quantity_sold, CAST(rc / 100 AS DECIMAL(20,2)) AS total_revenue,
       uc AS unique_customers, n AS transaction_count,
       CAST(CAST(sign(pc) * ((2 * abs(pc) * 10000 + n) // (2 * n)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6))
            AS DECIMAL(14,6)) AS avg_unit_price,
       CAST(dq / 100 AS DECIMAL(20,2)) AS total_delivery_quantity, CAST(cc / 100 AS DECIMAL(20,2)) AS total_delivery_cost,
       dn AS delivery_count, CAST((rc - cc) / 100 AS DECIMAL(21,2)) AS gross_profit,
       CASE WHEN cc > 0 THEN {_rounded("(rc - cc) * 10000", "cc", "0.01")} END AS profit_margin_percentage,
       {_rounded("qc", "greatest(dn, 1)", "0.01")} AS sales_per_delivery,
       {_rounded("rc", "greatest(uc, 1)", "0.01")} AS revenue_per_customer
FROM j
"""
