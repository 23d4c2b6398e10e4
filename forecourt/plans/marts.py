"""Sales and delivery marts by period, station, fuel, supplier, employee and customer.

Each mart reads only the columns it needs, removes repeated sale rows (or
re-sent deliveries) and aggregates with Spark's partial and final hash
aggregation, so a station that takes a large share of the sales is combined
map-side before any shuffle. Rankings use a salted two-pass top-k.
Dimension tables have unique ids, so they join to the aggregates as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.expressions import quarter_of, year_of
from forecourt.operators.common import once_per_invoice, once_per_sale
from forecourt.operators.ranking import top_k_per_group

DEC20 = "decimal(20,2)"


def _dated_sales(sales: DataFrame, columns: list[str]) -> DataFrame:
    """Sales once per sale id with a time, plus its calendar year and quarter."""
    timed = sales.where(F.col("sale_datetime").isNotNull())
    once = once_per_sale(timed, ["sale_datetime"] + columns)
    return once.withColumn("year", year_of("sale_datetime")).withColumn("quarter", quarter_of("sale_datetime"))


def quarterly_sales_history(sales: DataFrame) -> DataFrame:
    """Volume, revenue, customers and count per calendar quarter, station and fuel."""
    s = _dated_sales(sales, ["station_id", "fuel_type_id", "customer_id", "quantity_sold", "total_amount"])
    return s.groupBy("year", "quarter", "station_id", "fuel_type_id").agg(
        F.sum("quantity_sold").cast(DEC20).alias("total_quantity_sold"),
        F.sum("total_amount").cast(DEC20).alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def network_quarterly_totals(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Network revenue, volume, received purchase cost and gross profit per quarter."""
    s = _dated_sales(sales, ["station_id", "customer_id", "quantity_sold", "total_amount"])
    sold = s.groupBy("year", "quarter").agg(
        F.sum("total_amount").alias("total_revenue"),
        F.sum("quantity_sold").alias("total_quantity_sold"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("station_id").alias("active_stations"),
    )
    received = deliveries.where(F.col("is_received") & F.col("delivery_date").isNotNull())
    d = once_per_invoice(received.select("delivery_id", "invoice_number", "delivery_date", "quantity", "total_cost"))
    bought = (d.withColumn("year", year_of("delivery_date")).withColumn("quarter", quarter_of("delivery_date"))
              .groupBy("year", "quarter").agg(F.sum("total_cost").alias("total_delivery_cost"),
                                              F.sum("quantity").alias("total_delivery_quantity")))
    zero = F.lit(0).cast(DEC20)
    both = sold.join(bought, ["year", "quarter"], "full")
    revenue = F.coalesce("total_revenue", zero).cast(DEC20)
    cost = F.coalesce("total_delivery_cost", zero).cast(DEC20)
    return both.select(
        "year", "quarter", revenue.alias("total_revenue"),
        F.coalesce("total_quantity_sold", zero).cast(DEC20).alias("total_quantity_sold"),
        F.coalesce("transaction_count", F.lit(0)).cast("bigint").alias("transaction_count"),
        F.coalesce("unique_customers", F.lit(0)).cast("bigint").alias("unique_customers"),
        F.coalesce("active_stations", F.lit(0)).cast("bigint").alias("active_stations"),
        cost.alias("total_delivery_cost"),
        F.coalesce("total_delivery_quantity", zero).cast(DEC20).alias("total_delivery_quantity"),
        (revenue - cost).cast("decimal(21,2)").alias("gross_profit"),
    )


def supplier_quarterly_deliveries(deliveries: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier and quarter: deliveries, volume, cost and how many were received."""
    d = once_per_invoice(deliveries.select("delivery_id", "invoice_number", "supplier_id", "delivery_date",
                                           "quantity", "total_cost", "is_received"))
    d = d.where(F.col("delivery_date").isNotNull())
    agg = (d.withColumn("year", year_of("delivery_date")).withColumn("quarter", quarter_of("delivery_date"))
           .groupBy("supplier_id", "year", "quarter").agg(
               F.count(F.lit(1)).alias("delivery_count"),
               F.sum("quantity").cast(DEC20).alias("total_quantity"),
               F.sum("total_cost").cast(DEC20).alias("total_cost"),
               F.count(F.when(F.col("is_received"), 1)).alias("received_count")))
    names = suppliers.select("supplier_id", "supplier_name")
    return (agg.join(names, "supplier_id", "left")
            .select("supplier_id", "supplier_name", "year", "quarter", "delivery_count", "total_quantity",
                    "total_cost", "received_count"))


def employee_quarterly_sales(sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Per employee and quarter: sales handled, volume, revenue and distinct customers."""
    s = _dated_sales(sales, ["employee_id", "customer_id", "quantity_sold", "total_amount"])
    agg = s.groupBy("employee_id", "year", "quarter").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("quantity_sold").cast(DEC20).alias("total_quantity_sold"),
        F.sum("total_amount").cast(DEC20).alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    home = employees.select("employee_id", "station_id")
    return (agg.join(home, "employee_id", "left")
            .select("employee_id", "station_id", "year", "quarter", "transaction_count", "total_quantity_sold",
                    "total_revenue", "unique_customers"))


def customer_lifetime_value(sales: DataFrame) -> DataFrame:
    """Per registered customer: first and last purchase, purchases, spend, volume, stations visited."""
    s = once_per_sale(sales.where(F.col("customer_id").isNotNull()),
                      ["customer_id", "station_id", "sale_datetime", "total_amount", "quantity_sold"])
    return s.groupBy("customer_id").agg(
        F.min("sale_datetime").alias("first_sale_at"),
        F.max("sale_datetime").alias("last_sale_at"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("total_amount").cast(DEC20).alias("total_revenue"),
        F.sum("quantity_sold").cast(DEC20).alias("total_quantity_sold"),
        F.count_distinct("station_id").alias("stations_visited"),
    )


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: how many of the cohort bought, and for how much.

    Sales are first reduced to one row per customer and month, so the first
    month is found, and customers are counted, without distinct counts.
    """
    dated = sales.where(F.col("customer_id").isNotNull() & F.col("sale_datetime").isNotNull())
    monthly = (once_per_sale(dated, ["customer_id", "sale_datetime", "total_amount"])
               .groupBy("customer_id", F.trunc("sale_datetime", "month").alias("month"))
               .agg(F.sum("total_amount").alias("revenue")))
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    months = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int")
    active = (monthly.join(first, "customer_id").groupBy("cohort_month", months.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast(DEC20).alias("total_revenue")))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    share = F.round(F.col("active_customers").cast("decimal(20,0)") * 100 / F.col("cohort_size"), 2).cast("decimal(5,2)")
    return active.join(sizes, "cohort_month").select("cohort_month", "months_since", "cohort_size", "active_customers",
                                                     share.alias("retention_percentage"), "total_revenue")


CUSTOMER_COHORT_RETENTION_SQL = """
WITH s AS (SELECT DISTINCT sale_id, customer_id, CAST(date_trunc('month', sale_datetime) AS DATE) AS month, total_amount
             FROM fuel_sale WHERE customer_id IS NOT NULL AND sale_datetime IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort_month FROM s GROUP BY customer_id),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
a AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since,
             count(DISTINCT customer_id) AS active_customers, sum(total_amount) AS total_revenue
        FROM s JOIN f USING (customer_id) GROUP BY ALL)
SELECT cohort_month, months_since, cohort_size, active_customers,
       CAST((active_customers * 20000 + cohort_size) // (2 * cohort_size) AS DECIMAL(20,0)) * 0.01 AS retention_percentage,
       total_revenue
FROM a JOIN z USING (cohort_month)
"""


def loyalty_revenue_split(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Quarterly revenue and volume of loyalty-card holders, other registered customers and anonymous buyers.

    Sales are first reduced to one row per (quarter, customer), so the join to
    customers carries at most one row per customer and quarter, and anonymous
    sales skip the join entirely.
    """
    s = _dated_sales(sales, ["customer_id", "quantity_sold", "total_amount"])
    per_customer = s.groupBy("year", "quarter", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev"), F.sum("quantity_sold").alias("qty"))
    cards = customers.where(F.col("has_loyalty_card")).select("customer_id").distinct().withColumn("__card", F.lit(True))
    segment = (F.when(F.col("customer_id").isNull(), "anonymous")
               .when(F.col("__card"), "loyalty").otherwise("registered"))
    return (per_customer.join(cards, "customer_id", "left")
            .groupBy("year", "quarter", segment.alias("segment"))
            .agg(F.sum("n").cast("bigint").alias("transaction_count"),
                 F.sum("rev").cast(DEC20).alias("total_revenue"),
                 F.sum("qty").cast(DEC20).alias("total_quantity_sold")))


def payment_method_mix(sales: DataFrame) -> DataFrame:
    """Per station and quarter: count and value of sales by payment method as stored."""
    s = _dated_sales(sales, ["station_id", "payment_method", "total_amount"])
    return s.groupBy("station_id", "year", "quarter", "payment_method").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("total_amount").cast(DEC20).alias("total_revenue"),
    )


def daily_station_sales(sales: DataFrame) -> DataFrame:
    """Daily count, volume and revenue per station and fuel."""
    s = once_per_sale(sales.where(F.col("sale_datetime").isNotNull()),
                      ["station_id", "fuel_type_id", "sale_datetime", "quantity_sold", "total_amount"])
    return (s.withColumn("sale_date", F.to_date("sale_datetime"))
            .groupBy("station_id", "fuel_type_id", "sale_date").agg(
                F.count(F.lit(1)).alias("transaction_count"),
                F.sum("quantity_sold").cast(DEC20).alias("total_quantity_sold"),
                F.sum("total_amount").cast(DEC20).alias("total_revenue")))


def write_daily_station_sales(daily: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the daily mart in folders per month of ``sale_date``."""
    from forecourt.sources.layout import clustered_write
    clustered_write(daily.withColumn("sale_month", F.trunc("sale_date", "month")), path,
                    ["sale_month"], ["station_id", "fuel_type_id", "sale_date"], mode=mode)


def top_stations_per_state(sales: DataFrame, stations: DataFrame, k: int = 3) -> DataFrame:
    """In each state or province and quarter, the k stations with the highest revenue."""
    s = _dated_sales(sales, ["station_id", "total_amount"])
    per_station = s.groupBy("station_id", "year", "quarter").agg(F.sum("total_amount").cast(DEC20).alias("total_revenue"))
    places = stations.select("station_id", "station_name", "state_province")
    joined = per_station.join(places, "station_id", "inner")
    ranked = top_k_per_group(joined, ["state_province", "year", "quarter"],
                             [F.desc("total_revenue"), F.asc("station_id")], k, tiebreak="station_id")
    return ranked.select("state_province", "year", "quarter", "ranking", "station_id", "station_name",
                         "total_revenue")


def top_customers_per_station(sales: DataFrame, k: int = 10) -> DataFrame:
    """For each station, the k registered customers who spent the most there."""
    s = once_per_sale(sales.where(F.col("customer_id").isNotNull()), ["station_id", "customer_id", "total_amount"])
    spend = s.groupBy("station_id", "customer_id").agg(
        F.sum("total_amount").cast(DEC20).alias("total_revenue"), F.count(F.lit(1)).alias("transaction_count"))
    ranked = top_k_per_group(spend, ["station_id"], [F.desc("total_revenue"), F.asc("customer_id")], k,
                             tiebreak="customer_id")
    return ranked.select("station_id", "ranking", "customer_id", "total_revenue", "transaction_count")


def station_hourly_profile(sales: DataFrame) -> DataFrame:
    """Per station and hour of day: number of sales and volume over the whole history."""
    s = once_per_sale(sales.where(F.col("sale_datetime").isNotNull()),
                      ["station_id", "sale_datetime", "quantity_sold"])
    return (s.groupBy("station_id", F.hour("sale_datetime").cast("int").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("quantity_sold").cast(DEC20).alias("total_quantity_sold")))



def station_staffing_cover(sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Per station and hour of day: sales over the history against the staff currently employed there.

    Staff are the station's employees with no termination date whose active
    flag is not false. ``sales_per_staff`` is the hour's sales divided by that
    headcount, to two places, and null for a station with no staff.
    """
    profile = station_hourly_profile(sales)
    staff = (employees.where(F.col("termination_date").isNull() & F.coalesce(F.col("is_active"), F.lit(True)))
             .groupBy("station_id").agg(F.count(F.lit(1)).alias("staff")))
    headcount = F.coalesce(F.col("staff"), F.lit(0)).cast("bigint")
    per_staff = F.when(headcount > 0, F.round(F.col("transaction_count").cast("decimal(20,0)")
                                              / headcount.cast("decimal(20,0)"), 2)).cast("decimal(38,2)")
    return (profile.join(staff, "station_id", "left")
            .select("station_id", "hour_of_day", "transaction_count", "total_quantity_sold",
                    headcount.alias("staff"), per_staff.alias("sales_per_staff")))

def approx_unique_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct registered customers per station and quarter (HyperLogLog++).

    Repeated rows cannot change a distinct-count sketch, so no de-duplicating
    shuffle is needed; the sketches merge map-side.
    """
    timed = sales.where(F.col("sale_datetime").isNotNull())
    return (timed.groupBy("station_id", year_of("sale_datetime").alias("year"),
                          quarter_of("sale_datetime").alias("quarter"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")))


def approx_quantity_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of litres per sale for each fuel.

    ``percentile_approx`` keeps a mergeable sketch per fuel whose rank error is
    at most n / accuracy, well inside one percent of n.
    """
    s = once_per_sale(sales.where(F.col("quantity_sold").isNotNull()), ["fuel_type_id", "quantity_sold"])
    q = F.percentile_approx("quantity_sold", [0.5, 0.9, 0.99], accuracy)
    return (s.groupBy("fuel_type_id").agg(F.count(F.lit(1)).alias("sales"), q.alias("__q"))
            .select("fuel_type_id", "sales",
                    F.col("__q")[0].cast("decimal(10,2)").alias("p50"),
                    F.col("__q")[1].cast("decimal(10,2)").alias("p90"),
                    F.col("__q")[2].cast("decimal(10,2)").alias("p99")))


# The same results as SQL statements (DuckDB dialect) over the raw tables;
# the tests check the marts above against them.

QUARTERLY_SALES_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT * FROM fuel_sale WHERE sale_datetime IS NOT NULL)
SELECT CAST(year(sale_datetime) AS INTEGER) AS year, CAST(quarter(sale_datetime) AS INTEGER) AS quarter,
       station_id, fuel_type_id, CAST(sum(quantity_sold) AS DECIMAL(20,2)) AS total_quantity_sold,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers, count(*) AS transaction_count
FROM s GROUP BY ALL
"""

NETWORK_QUARTERLY_TOTALS_SQL = """
WITH s AS (SELECT DISTINCT * FROM fuel_sale WHERE sale_datetime IS NOT NULL),
sold AS (SELECT year(sale_datetime) AS y, quarter(sale_datetime) AS q, sum(total_amount) AS rev,
                sum(quantity_sold) AS qty, count(*) AS n, count(DISTINCT customer_id) AS c,
                count(DISTINCT station_id) AS st FROM s GROUP BY ALL),
d AS (SELECT * FROM fuel_delivery WHERE is_received AND delivery_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY delivery_id) = 1),
bought AS (SELECT year(delivery_date) AS y, quarter(delivery_date) AS q, sum(total_cost) AS cost,
                  sum(quantity) AS dq FROM d GROUP BY ALL)
SELECT CAST(coalesce(sold.y, bought.y) AS INTEGER) AS year, CAST(coalesce(sold.q, bought.q) AS INTEGER) AS quarter,
       CAST(coalesce(rev, 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(coalesce(qty, 0) AS DECIMAL(20,2)) AS total_quantity_sold,
       coalesce(n, 0) AS transaction_count, coalesce(c, 0) AS unique_customers, coalesce(st, 0) AS active_stations,
       CAST(coalesce(cost, 0) AS DECIMAL(20,2)) AS total_delivery_cost,
       CAST(coalesce(dq, 0) AS DECIMAL(20,2)) AS total_delivery_quantity,
       CAST(coalesce(rev, 0) - coalesce(cost, 0) AS DECIMAL(21,2)) AS gross_profit
FROM sold FULL OUTER JOIN bought ON sold.y = bought.y AND sold.q = bought.q
"""

SUPPLIER_QUARTERLY_DELIVERIES_SQL = """
WITH d AS (SELECT * FROM fuel_delivery
           QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY delivery_id) = 1)
SELECT d.supplier_id, any_value(s.supplier_name) AS supplier_name,
       CAST(year(delivery_date) AS INTEGER) AS year, CAST(quarter(delivery_date) AS INTEGER) AS quarter,
       count(*) AS delivery_count, CAST(sum(quantity) AS DECIMAL(20,2)) AS total_quantity,
       CAST(sum(total_cost) AS DECIMAL(20,2)) AS total_cost,
       count(*) FILTER (WHERE is_received) AS received_count
FROM d LEFT JOIN fuel_supplier s ON s.supplier_id = d.supplier_id
WHERE delivery_date IS NOT NULL
GROUP BY d.supplier_id, year(delivery_date), quarter(delivery_date)
"""

EMPLOYEE_QUARTERLY_SALES_SQL = """
WITH s AS (SELECT DISTINCT * FROM fuel_sale WHERE sale_datetime IS NOT NULL)
SELECT s.employee_id, any_value(e.station_id) AS station_id,
       CAST(year(sale_datetime) AS INTEGER) AS year, CAST(quarter(sale_datetime) AS INTEGER) AS quarter,
       count(*) AS transaction_count, CAST(sum(quantity_sold) AS DECIMAL(20,2)) AS total_quantity_sold,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue, count(DISTINCT customer_id) AS unique_customers
FROM s LEFT JOIN employee e ON e.employee_id = s.employee_id
GROUP BY s.employee_id, year(sale_datetime), quarter(sale_datetime)
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
WITH s AS (SELECT DISTINCT * FROM fuel_sale WHERE customer_id IS NOT NULL)
SELECT customer_id, min(sale_datetime) AS first_sale_at, max(sale_datetime) AS last_sale_at,
       count(*) AS transaction_count, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(quantity_sold) AS DECIMAL(20,2)) AS total_quantity_sold,
       count(DISTINCT station_id) AS stations_visited
FROM s GROUP BY customer_id
"""

LOYALTY_REVENUE_SPLIT_SQL = """
WITH s AS (SELECT DISTINCT * FROM fuel_sale WHERE sale_datetime IS NOT NULL),
cards AS (SELECT DISTINCT customer_id FROM fuel_customer WHERE has_loyalty_card)
SELECT CAST(year(sale_datetime) AS INTEGER) AS year, CAST(quarter(sale_datetime) AS INTEGER) AS quarter,
       CASE WHEN s.customer_id IS NULL THEN 'anonymous' WHEN c.customer_id IS NOT NULL THEN 'loyalty'
            ELSE 'registered' END AS segment,
       count(*) AS transaction_count, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(quantity_sold) AS DECIMAL(20,2)) AS total_quantity_sold
FROM s LEFT JOIN cards c ON c.customer_id = s.customer_id GROUP BY ALL
"""

PAYMENT_METHOD_MIX_SQL = """
WITH s AS (SELECT DISTINCT * FROM fuel_sale WHERE sale_datetime IS NOT NULL)
SELECT station_id, CAST(year(sale_datetime) AS INTEGER) AS year, CAST(quarter(sale_datetime) AS INTEGER) AS quarter,
       payment_method, count(*) AS transaction_count, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM s GROUP BY ALL
"""

DAILY_STATION_SALES_SQL = """
WITH s AS (SELECT DISTINCT * FROM fuel_sale WHERE sale_datetime IS NOT NULL)
SELECT station_id, fuel_type_id, CAST(sale_datetime AS DATE) AS sale_date, count(*) AS transaction_count,
       CAST(sum(quantity_sold) AS DECIMAL(20,2)) AS total_quantity_sold,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM s GROUP BY ALL
"""

TOP_STATIONS_PER_STATE_SQL = """
WITH s AS (SELECT DISTINCT * FROM fuel_sale WHERE sale_datetime IS NOT NULL),
r AS (SELECT st.state_province, CAST(year(sale_datetime) AS INTEGER) AS year,
             CAST(quarter(sale_datetime) AS INTEGER) AS quarter, s.station_id, st.station_name,
             CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue
      FROM s JOIN station st ON st.station_id = s.station_id GROUP BY ALL)
SELECT state_province, year, quarter,
       CAST(row_number() OVER (PARTITION BY state_province, year, quarter
                               ORDER BY total_revenue DESC, station_id) AS INTEGER) AS ranking,
       station_id, station_name, total_revenue
FROM r QUALIFY ranking <= 3
"""

TOP_CUSTOMERS_PER_STATION_SQL = """
WITH s AS (SELECT DISTINCT * FROM fuel_sale WHERE customer_id IS NOT NULL),
r AS (SELECT station_id, customer_id, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
             count(*) AS transaction_count FROM s GROUP BY ALL)
SELECT station_id,
       CAST(row_number() OVER (PARTITION BY station_id ORDER BY total_revenue DESC, customer_id) AS INTEGER)
           AS ranking, customer_id, total_revenue, transaction_count
FROM r QUALIFY ranking <= 10
"""

STATION_HOURLY_PROFILE_SQL = """
WITH s AS (SELECT DISTINCT * FROM fuel_sale WHERE sale_datetime IS NOT NULL)
SELECT station_id, CAST(hour(sale_datetime) AS INTEGER) AS hour_of_day, count(*) AS transaction_count,
       CAST(sum(quantity_sold) AS DECIMAL(20,2)) AS total_quantity_sold
FROM s GROUP BY ALL
"""

STATION_STAFFING_COVER_SQL = """
WITH s AS (SELECT DISTINCT * FROM fuel_sale WHERE sale_datetime IS NOT NULL),
p AS (SELECT station_id, CAST(hour(sale_datetime) AS INTEGER) AS hour_of_day, count(*) AS transaction_count,
             CAST(sum(quantity_sold) AS DECIMAL(20,2)) AS total_quantity_sold FROM s GROUP BY ALL),
e AS (SELECT station_id, count(*) AS staff FROM employee
      WHERE termination_date IS NULL AND coalesce(is_active, true) GROUP BY station_id)
SELECT p.station_id, p.hour_of_day, p.transaction_count, p.total_quantity_sold, coalesce(e.staff, 0) AS staff,
       CASE WHEN coalesce(e.staff, 0) > 0
            THEN CAST(CAST((2 * p.transaction_count * 100 + e.staff) // (2 * e.staff) AS DECIMAL(38,0))
                      * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END AS sales_per_staff
FROM p LEFT JOIN e USING (station_id)
"""
