"""Point and range lookups, derived columns and paging.

These are the access paths that indexes served in a row store: sales by time,
stations by place, staff and tanks by station, loyalty-card holders. On
parquet the same lookups are equality or range predicates that Spark pushes
into the scan; with the quarter layout of :mod:`forecourt.sources.layout` a
time range also skips whole folders and row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.expressions import available_percentage, fits_percentage, full_address, full_name, in_range, percentage
from forecourt.operators.common import once_per_sale
from forecourt.operators.ranking import with_positions
from forecourt.sources.schemas import FUEL_SALE

SALE_COLUMNS = FUEL_SALE.fieldNames()

# Fewest parts that the newest sales are looked for in before they are compared with each other.
RECENT_PARTS = 64


def recent_sales(sales: DataFrame, k: int = 100) -> DataFrame:
    """The k newest sales, newest first; ties go to the higher sale id.

    Sales are dealt into parts by id, and each part keeps its k newest. Copies
    of a sale share a rank, so they don't crowd out others.
    """
    timed = sales.where(F.col("sale_datetime").isNotNull())
    # Beyond k = 1,000 Spark sorts each part whole, so there are as many as the session's shuffles have tasks.
    parts = max(RECENT_PARTS, int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    newest = [F.desc("sale_datetime"), F.desc("sale_id")]
    rank = F.dense_rank().over(Window.partitionBy(F.pmod(F.xxhash64("sale_id"), F.lit(parts))).orderBy(*newest))
    return once_per_sale(timed.withColumn("__rank", rank).where(F.col("__rank") <= k).drop("__rank")).orderBy(*newest).limit(k)


def sales_in_range(sales: DataFrame, start, end) -> DataFrame:
    """Every sale with start <= sale_datetime < end, once per sale id."""
    return once_per_sale(sales.where(in_range("sale_datetime", start, end)))


def stations_by_place(stations: DataFrame, city: str, state_province: str, country: str) -> DataFrame:
    """Stations whose city, state or province and country equal the given text exactly."""
    return (stations.where((F.col("city") == F.lit(city)) & (F.col("state_province") == F.lit(state_province))
                           & (F.col("country") == F.lit(country)))
            .select("station_id", "station_name", "address", "city", "state_province", "country", "phone"))


def staff_by_station(employees: DataFrame, station_id: int) -> DataFrame:
    """Every employee assigned to one station, active or not."""
    return (employees.where(F.col("station_id") == F.lit(station_id))
            .select("employee_id", "first_name", "last_name", "email", "position", "hire_date",
                    "termination_date", "is_active"))


def available_tanks_by_station(tanks: DataFrame, fuels: DataFrame, station_id: int) -> DataFrame:
    """The tanks of one station flagged available, with the fuel's name."""
    mine = tanks.where((F.col("station_id") == F.lit(station_id)) & F.col("is_available"))
    names = fuels.select("fuel_type_id", "fuel_name")
    return (mine.join(names, "fuel_type_id", "left")
            .select("station_fuel_id", "fuel_type_id", "fuel_name", "regular_price", "discounted_price",
                    "current_quantity", "capacity"))


def loyalty_card_holders(customers: DataFrame) -> DataFrame:
    """Registered customers whose loyalty-card flag is true."""
    return (customers.where(F.col("has_loyalty_card"))
            .select("customer_id", "first_name", "last_name", "email", "is_active"))


def random_station_pick(stations: DataFrame, seed: int) -> DataFrame:
    """One station chosen by a seeded hash of its id.

    The choice depends only on the seed and the table's rows, never on how
    the table is split, and each station is equally likely over seeds. It is a
    distributed top-1, not a sort.
    """
    score = F.xxhash64(F.lit(int(seed)), F.col("station_id"))
    return (stations.select("station_id", "station_name", score.alias("__score"))
            .orderBy("__score", "station_id").limit(1).drop("__score"))


def station_full_address(stations: DataFrame) -> DataFrame:
    return stations.select("station_id", full_address().alias("full_address"))


def customer_full_name(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", full_name().alias("full_name"))


def tank_fill_percentage(tanks: DataFrame) -> DataFrame:
    """Each tank's stock as a percentage of capacity, and whether decimal(5,2) can hold it."""
    exact = percentage("current_quantity", "capacity")
    return tanks.select(
        "station_fuel_id", exact.alias("exact_percentage"),
        available_percentage().alias("available_percentage"),
        fits_percentage(exact).alias("fits"),
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct first-column values of each named table."""
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.count_distinct(first).alias("distinct_ids"))
                     .select(F.lit(name).alias("table_name"), "row_count", "distinct_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_page(sales: DataFrame, skip: int, n: int) -> DataFrame:
    """The n sales after the first ``skip`` in sale id order.

    Every sale is numbered with a distributed ordered numbering and the page
    is a filter on the position, so no single task holds the skipped rows.
    """
    if skip < 0 or n < 0:
        raise ValueError("skip and n must be non-negative")
    numbered = with_positions(once_per_sale(sales), ["sale_id"], name="__pos")
    return (numbered.where((F.col("__pos") > skip) & (F.col("__pos") <= skip + n))
            .drop("__pos").orderBy("sale_id"))


# The same results as SQL statements (DuckDB dialect) over the raw tables;
# the tests check the lookups above against them.

RECENT_SALES_SQL = """
SELECT DISTINCT * FROM fuel_sale WHERE sale_datetime IS NOT NULL
ORDER BY sale_datetime DESC, sale_id DESC LIMIT 100
"""

LOYALTY_CARD_HOLDERS_SQL = """
SELECT customer_id, first_name, last_name, email, is_active FROM fuel_customer WHERE has_loyalty_card
"""

STATION_FULL_ADDRESS_SQL = """
SELECT station_id, address || ', ' || city || ', ' || state_province || ' ' || postal_code || ', ' || country
       AS full_address FROM station
"""

CUSTOMER_FULL_NAME_SQL = """
SELECT customer_id, first_name || ' ' || last_name AS full_name FROM fuel_customer
"""

# Percentages in hundredths, rounded halves away from zero in integer arithmetic.
TANK_FILL_PERCENTAGE_SQL = """
WITH t AS (SELECT station_fuel_id,
                  CASE WHEN capacity = 0 THEN 0
                       ELSE sign(current_quantity) * ((2 * abs(CAST(current_quantity AS HUGEINT)) * 10000 + capacity)
                            // (2 * capacity)) END AS h
           FROM station_fuel)
SELECT station_fuel_id, CAST(CAST(h AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS exact_percentage,
       CASE WHEN abs(h) < 99999.5 THEN CAST(CAST(h AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) END
           AS available_percentage,
       abs(h) < 99999.5 AS fits
FROM t
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'fuel_type' AS table_name, count(*) AS row_count, count(DISTINCT fuel_type_id) AS distinct_ids FROM fuel_type
UNION ALL SELECT 'fuel_supplier', count(*), count(DISTINCT supplier_id) FROM fuel_supplier
UNION ALL SELECT 'station', count(*), count(DISTINCT station_id) FROM station
UNION ALL SELECT 'station_fuel', count(*), count(DISTINCT station_fuel_id) FROM station_fuel
UNION ALL SELECT 'employee', count(*), count(DISTINCT employee_id) FROM employee
UNION ALL SELECT 'fuel_customer', count(*), count(DISTINCT customer_id) FROM fuel_customer
UNION ALL SELECT 'fuel_delivery', count(*), count(DISTINCT delivery_id) FROM fuel_delivery
UNION ALL SELECT 'fuel_sale', count(*), count(DISTINCT sale_id) FROM fuel_sale
UNION ALL SELECT 'sale_request', count(*), count(DISTINCT request_id) FROM sale_request
UNION ALL SELECT 'column_update', count(*), count(DISTINCT change_id) FROM column_update
"""

SALES_PAGE_SQL = """
SELECT DISTINCT * FROM fuel_sale ORDER BY sale_id LIMIT 100 OFFSET 1000
"""

# The station with the most sale rows (lowest id on ties): the default station of the lookups below.
_BUSIEST_STATION_SQL = """
SELECT station_id FROM fuel_sale GROUP BY station_id ORDER BY count(*) DESC, station_id LIMIT 1
"""

STATIONS_BY_PLACE_SQL = f"""
WITH p AS (SELECT city, state_province, country FROM station
           WHERE station_id = ({_BUSIEST_STATION_SQL}))
SELECT s.station_id, s.station_name, s.address, s.city, s.state_province, s.country, s.phone
FROM station s, p
WHERE s.city = p.city AND s.state_province = p.state_province AND s.country = p.country
"""

STAFF_BY_STATION_SQL = f"""
SELECT employee_id, first_name, last_name, email, position, hire_date, termination_date, is_active
FROM employee WHERE station_id = ({_BUSIEST_STATION_SQL})
"""

AVAILABLE_TANKS_BY_STATION_SQL = f"""
SELECT t.station_fuel_id, t.fuel_type_id, f.fuel_name, t.regular_price, t.discounted_price, t.current_quantity,
       t.capacity
FROM station_fuel t LEFT JOIN fuel_type f ON f.fuel_type_id = t.fuel_type_id
WHERE t.station_id = ({_BUSIEST_STATION_SQL}) AND t.is_available
"""

# The default range: the last full calendar month before the month of the newest sale.
SALES_IN_RANGE_SQL = """
WITH m AS (SELECT date_trunc('month', max(sale_datetime)) AS e FROM fuel_sale)
SELECT DISTINCT s.* FROM fuel_sale s, m
WHERE s.sale_datetime >= m.e - INTERVAL 1 MONTH AND s.sale_datetime < m.e
"""
