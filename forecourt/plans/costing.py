"""What the fuel that was sold had cost when it was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.expressions import quarter_of, quotient, round_half_away, year_of
from forecourt.operators.common import once_per_invoice, once_per_sale

PAIR = ["station_id", "fuel_type_id"]


def daily_costs(deliveries: DataFrame, sale_days: DataFrame) -> DataFrame:
    """(station, fuel, day, since, until, cost): which delivery price holds from when to when on each day.

    Every day of ``sale_days`` opens with the last price of the days before it
    (null if there is none), so a sale finds its cost among the rows of its
    own day. Windows run over one pair's days or over one day's deliveries,
    never over sales.
    """
    received = (once_per_invoice(deliveries.select("delivery_id", "invoice_number", *PAIR, "delivery_date",
                                                   "is_received", "unit_price"))
                .where(F.col("is_received") & F.col("delivery_date").isNotNull()))
    changes = (received.groupBy(*PAIR, F.col("delivery_date").alias("since"))
               .agg(F.max_by("unit_price", "delivery_id").alias("cost"))
               .withColumn("day", F.to_date("since")))
    closing = changes.groupBy(*PAIR, "day").agg(F.max_by("cost", "since").alias("closing"))
    earlier = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = (closing.unionByName(sale_days.withColumn("closing", F.lit(None).cast("decimal(10,2)")))
               .groupBy(*PAIR, "day").agg(F.max("closing").alias("closing"))
               .select(*PAIR, F.col("day").cast("timestamp_ntz").alias("since"),
                       F.last("closing", ignorenulls=True).over(earlier).alias("cost"), "day",
                       F.lit(False).alias("delivered")))
    within_day = Window.partitionBy(*PAIR, "day").orderBy("since", "delivered")
    return (opening.unionByName(changes.withColumn("delivered", F.lit(True)))
            .select(*PAIR, "day", "since", F.lead("since").over(within_day).alias("until"), "cost"))


def fuel_margin_at_cost(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Margin per station, fuel and quarter, each sale costed at the latest delivery price before it.

    Sales before a pair's first delivery have no cost: they count in the totals, not in the margin.
    """
    timed = sales.where(F.col("sale_datetime").isNotNull())
    day = F.to_date("sale_datetime").alias("day")
    costs = daily_costs(deliveries, timed.select(*PAIR, day).distinct())
    sold = once_per_sale(timed, [*PAIR, "sale_datetime", "quantity_sold", "total_amount"]).select("*", day)
    costed = (sold.join(costs, [*PAIR, "day"])
              .where((F.col("sale_datetime") >= F.col("since"))
                     & (F.col("until").isNull() | (F.col("sale_datetime") < F.col("until")))))
    has_cost = F.col("cost").isNotNull()

    def total(value, kind: str):
        return F.coalesce(F.sum(value), F.lit(0)).cast(kind)

    sums = costed.groupBy(*PAIR, year_of("sale_datetime").alias("year"), quarter_of("sale_datetime").alias("quarter")).agg(
        total(F.col("quantity_sold"), "decimal(20,2)").alias("total_quantity_sold"),
        total(F.col("total_amount"), "decimal(20,2)").alias("total_revenue"),
        total(F.when(has_cost, F.col("quantity_sold")), "decimal(20,2)").alias("costed_quantity"),
        total(F.when(has_cost, F.col("total_amount")), "decimal(20,2)").alias("costed_revenue"),
        round_half_away(F.coalesce(F.sum(F.col("quantity_sold") * F.col("cost")), F.lit(0)), 2)
        .cast("decimal(30,2)").alias("cost_of_sales"))
    return (sums.withColumn("margin", (F.col("costed_revenue") - F.col("cost_of_sales")).cast("decimal(31,2)"))
            .withColumn("margin_per_litre", quotient("margin", "costed_quantity", 4).cast("decimal(38,4)")))


# The same result as an SQL statement (DuckDB dialect) over the raw tables, for the tests.
FUEL_MARGIN_AT_COST_SQL = """
WITH d AS (SELECT * FROM (SELECT * FROM fuel_delivery
                          QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY delivery_id) = 1)
           WHERE is_received AND delivery_date IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY station_id, fuel_type_id, delivery_date ORDER BY delivery_id DESC) = 1),
s AS (SELECT DISTINCT * FROM fuel_sale WHERE sale_datetime IS NOT NULL),
c AS (SELECT s.*, d.unit_price AS cost FROM s ASOF LEFT JOIN d
      ON d.station_id = s.station_id AND d.fuel_type_id = s.fuel_type_id AND s.sale_datetime >= d.delivery_date),
t AS (SELECT station_id, fuel_type_id, year(sale_datetime) AS year, quarter(sale_datetime) AS quarter,
             sum(quantity_sold) AS total_quantity_sold, sum(total_amount) AS total_revenue,
             coalesce(sum(quantity_sold) FILTER (WHERE cost IS NOT NULL), 0) AS costed_quantity,
             coalesce(sum(total_amount) FILTER (WHERE cost IS NOT NULL), 0) AS costed_revenue,
             round(coalesce(sum(quantity_sold * cost), 0), 2) AS cost_of_sales
      FROM c GROUP BY ALL),
m AS (SELECT *, costed_revenue - cost_of_sales AS margin FROM t)
SELECT *, CASE WHEN costed_quantity > 0 THEN
       CAST(sign(margin) * ((abs(CAST(margin * 100 AS HUGEINT)) * 20000 + CAST(costed_quantity * 100 AS HUGEINT))
            // (2 * CAST(costed_quantity * 100 AS HUGEINT))) AS DECIMAL(34,0)) * CAST(0.0001 AS DECIMAL(5,4)) END
FROM m
"""
