"""A consistent synthetic fuel network of any size.

Every value is a function of the row index, so the tables do not depend on
how Spark splits the work, and every row passes the load rules: names and
emails are unique, totals equal quantity x price, each sale's employee works
at the sale's station, and every foreign key has a parent. Rows are built
with ``spark.range`` and column arithmetic; tables that relate to others are
joined on computed keys, never crossed.

Shape: each station stocks the first six active fuels of the catalogue, has
four employees, takes ``deliveries_per_tank`` deliveries and
``sales_per_tank`` sales per available tank over the ``days`` before
``as_of``. Opening hours, buyers and ways to pay are seeded draws with the
shares named below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.expressions import as_datetime, available_percentage, full_address, full_name, ts_lit

# Word lists the synthetic names are drawn from, by index.
PLACE_WORDS = ["Ashford", "Brookmere", "Calder", "Dunmore", "Elmstead", "Fairhaven", "Glenrock", "Harwick",
               "Ivybridge", "Juniper", "Kestrel", "Larchmont", "Millbrook", "Northgate", "Oakridge", "Pinehurst"]
SITE_WORDS = ["Service Station", "Fuel Stop", "Travel Centre", "Energy Point", "Filling Station", "Forecourt"]
STREET_WORDS = ["High Street", "Station Road", "Mill Lane", "Church Road", "Park Avenue", "Bridge Street"]
REGIONS = ["North Region", "South Region", "East Region", "West Region", "Central Region"]
FIRST_NAMES = ["Alex", "Blair", "Casey", "Drew", "Emery", "Finley", "Gray", "Harper", "Indy", "Jordan", "Kai",
               "Logan", "Morgan", "Noel", "Oakley", "Parker", "Quinn", "Riley", "Sage", "Taylor"]
LAST_NAMES = ["Archer", "Baker", "Carter", "Dawson", "Ellis", "Fisher", "Garner", "Hayes", "Irving", "Jennings",
              "Keller", "Lambert", "Mason", "Norris", "Owens", "Porter"]
POSITIONS = ["Site Lead", "Forecourt Host", "Night Host", "Shop Assistant"]
# Hours of the day in which sales fall, repeated by how busy they are.
BUSY_HOURS = [6, 7, 7, 7, 8, 8, 8, 9, 10, 11, 12, 12, 13, 14, 15, 16, 16, 17, 17, 17, 18, 18, 19, 20, 21]
ALWAYS_OPEN = 0.22
KNOWN_BUYERS = 0.62
LOYALTY_CARDS = 0.35
# Known buyers may also pay with points.
PAID_IN_CASH, PAID_WITH_POINTS = 0.24, 0.07
TANK_SIZES = [12000, 20000, 30000, 45000]
COUNTRY = "Aldria"


def _pick(words: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (F.pmod(index, F.lit(len(words))) + 1).cast("int"))


def _chance(key: str, what: str) -> Column:
    """A repeatable number from 0 up to 1 for each key, independent for each ``what``."""
    return F.pmod(F.xxhash64(F.lit(what), key), F.lit(1_000_000)) / 1_000_000


def _amount(low: float, high: float, key: str, what: str) -> Column:
    return (low + (high - low) * _chance(key, what)).cast("decimal(10,2)")


def _half_hour(first: int, last: int, key: str, what: str) -> Column:
    """A full or half hour from ``first`` up to ``last``, as ``HH:mm:ss``."""
    halves = (2 * first + 2 * (last - first) * _chance(key, what)).cast("int")
    return F.format_string("%02d:%02d:00", (halves / 2).cast("int"), halves % 2 * 30)


def generate_network(spark: SparkSession, fuels: DataFrame, stations: int, customers: int, as_of,
                     deliveries_per_tank: int = 18, sales_per_tank: int = 40, days: int = 90,
                     partitions: int | None = None) -> dict[str, DataFrame]:
    """Build stations, suppliers, customers, employees, tanks, deliveries and sales."""
    as_of = as_datetime(as_of)
    now = ts_lit(as_of)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def rng(n: int) -> DataFrame:
        return spark.range(1, n + 1, numPartitions=n_parts).withColumnRenamed("id", "i")

    i = F.col("i")
    station = rng(stations).select(
        i.alias("station_id"),
        F.concat(_pick(PLACE_WORDS, i), F.lit(" "), _pick(SITE_WORDS, i / 16), F.lit(" "), i.cast("string"))
        .alias("station_name"),
        F.concat((i % 900 + 1).cast("string"), F.lit(" "), _pick(STREET_WORDS, i)).alias("address"),
        _pick(PLACE_WORDS, i / 7).alias("city"), _pick(REGIONS, i).alias("state_province"),
        F.lpad((i * 37 % 90000 + 10000).cast("string"), 5, "0").alias("postal_code"),
        F.lit(COUNTRY).alias("country"),
        F.concat(F.lit("+47 "), F.lpad((i * 7919 % 1000000000).cast("string"), 9, "0")).alias("phone"),
        (F.lit(50) + (i % 1000) / F.lit(1000)).cast("decimal(9,6)").alias("latitude"),
        (F.lit(10) + (i % 997) / F.lit(1000)).cast("decimal(9,6)").alias("longitude"),
        _half_hour(5, 8, "i", "opens").alias("opening_time"), _half_hour(19, 23, "i", "closes").alias("closing_time"),
        (_chance("i", "always open") < ALWAYS_OPEN).alias("is_24hr"), (i % 50 + 1).cast("int").alias("owner_id"),
        now.alias("created_at"), now.alias("updated_at"),
    ).withColumn("full_address", full_address())

    supplier = rng(8).select(
        i.alias("supplier_id"), F.concat(_pick(PLACE_WORDS, i * 3), F.lit(" Fuels "), i.cast("string"))
        .alias("supplier_name"),
        F.concat(_pick(FIRST_NAMES, i), F.lit(" "), _pick(LAST_NAMES, i)).alias("contact_person"),
        F.concat(F.lit("orders"), i.cast("string"), F.lit("@supplier.example.net")).alias("email"),
        F.concat(F.lit("+47 "), F.lpad((i * 104729 % 1000000000).cast("string"), 9, "0")).alias("phone"),
        F.concat((i * 11).cast("string"), F.lit(" Depot Road")).alias("address"),
        _pick(PLACE_WORDS, i * 5).alias("city"), _pick(REGIONS, i).alias("state_province"),
        F.lpad((i * 53 % 90000 + 10000).cast("string"), 5, "0").alias("postal_code"),
        F.lit(COUNTRY).alias("country"), F.lit(True).alias("is_active"), now.alias("created_at"))

    customer = rng(customers).select(
        i.alias("customer_id"), _pick(FIRST_NAMES, i).alias("first_name"), _pick(LAST_NAMES, i / 20).alias("last_name"),
        F.concat(F.lit("customer"), i.cast("string"), F.lit("@mail.example.com")).alias("email"),
        F.concat(F.lit("+47 "), F.lpad((i * 15485863 % 1000000000).cast("string"), 9, "0")).alias("phone"),
        F.concat((i % 500 + 1).cast("string"), F.lit(" "), _pick(STREET_WORDS, i / 3)).alias("address"),
        _pick(PLACE_WORDS, i).alias("city"), _pick(REGIONS, i / 5).alias("state_province"),
        F.lpad((i * 31 % 90000 + 10000).cast("string"), 5, "0").alias("postal_code"),
        F.lit(COUNTRY).alias("country"),
        (now - F.make_dt_interval(F.pmod(i * 13, F.lit(700)).cast("int"))).alias("registration_date"),
        (_chance("i", "loyalty card") < LOYALTY_CARDS).alias("has_loyalty_card"), F.lit(True).alias("is_active"),
    ).withColumn("full_name", full_name())

    employee = rng(stations * 4).select(
        i.alias("employee_id"), _pick(FIRST_NAMES, i * 3).alias("first_name"), _pick(LAST_NAMES, i).alias("last_name"),
        F.concat(F.lit("staff"), i.cast("string"), F.lit("@network.example.org")).alias("email"),
        F.concat(F.lit("+47 "), F.lpad((i * 2750159 % 1000000000).cast("string"), 9, "0")).alias("phone"),
        F.concat((i % 700 + 1).cast("string"), F.lit(" "), _pick(STREET_WORDS, i)).alias("address"),
        _pick(PLACE_WORDS, i * 5).alias("city"), _pick(REGIONS, i).alias("state_province"),
        F.lpad((i * 17 % 90000 + 10000).cast("string"), 5, "0").alias("postal_code"),
        F.lit(COUNTRY).alias("country"),
        # Everybody is hired before the first sale.
        F.date_sub(F.lit(as_of.date()), (days + 2 + 1500 * _chance("i", "hired")).cast("int")).alias("hire_date"),
        F.lit(None).cast("date").alias("termination_date"),
        ((i - 1) / 4 + 1).cast("long").alias("station_id"), _pick(POSITIONS, i - 1).alias("position"),
        _amount(16, 34, "i", "rate").alias("hourly_rate"), F.lit(True).alias("is_active"))

    # The first six active fuels, numbered 0..5 in id order (a catalogue-sized table).
    stocked = (fuels.where(F.coalesce(F.col("is_active"), F.lit(True)))
               .select("fuel_type_id", F.row_number().over(Window.orderBy("fuel_type_id")).alias("slot"))
               .where(F.col("slot") <= 6).select("fuel_type_id", (F.col("slot") - 1).alias("slot")))
    tank = (rng(stations * 6)
            .select(i.alias("station_fuel_id"), ((i - 1) / 6 + 1).cast("long").alias("station_id"),
                    F.pmod(i - 1, F.lit(6)).alias("slot"))
            .join(F.broadcast(stocked), "slot")
            .select("station_fuel_id", "station_id", "fuel_type_id",
                    (1.35 + 0.12 * F.col("slot") + 0.2 * _chance("station_id", "price level")).cast("decimal(10,2)")
                    .alias("regular_price"),
                    F.element_at(F.array(*map(F.lit, TANK_SIZES)), (1 + 4 * _chance("station_fuel_id", "size")).cast("int"))
                    .alias("capacity"),
                    (_chance("station_fuel_id", "open") < 0.92).alias("is_available"), now.alias("last_updated"))
            .withColumn("discounted_price", F.when(_chance("station_fuel_id", "offer") < 0.3,
                                                   (F.col("regular_price") * 0.96).cast("decimal(10,2)")))
            .withColumn("current_quantity", (F.col("capacity") * (0.1 + 0.8 * _chance("station_fuel_id", "stock"))).cast("int"))
            .withColumn("available_percentage", available_percentage()))

    t = tank.select("station_fuel_id", "station_id", "fuel_type_id", "regular_price", "is_available", "capacity")
    k = deliveries_per_tank
    delivery = (rng(stations * 6 * k)
                .select(i.alias("delivery_id"), ((i - 1) / k + 1).cast("long").alias("station_fuel_id"),
                        F.pmod(i - 1, F.lit(k)).alias("j"))
                .join(t, "station_fuel_id")
                .withColumn("hours_ago", (days * 24 * (F.col("j") + _chance("delivery_id", "when")) / k + 1).cast("int"))
                .select("delivery_id", "station_id", (1 + 8 * _chance("station_id", "supplier")).cast("long").alias("supplier_id"),
                        "fuel_type_id", (now - F.make_dt_interval(F.lit(0), F.col("hours_ago"))).alias("delivery_date"),
                        # A tanker fills between a third and two thirds of the tank.
                        (F.col("capacity") * (1 + _chance("delivery_id", "load")) / 3).cast("decimal(10,2)").alias("quantity"),
                        (F.col("regular_price") * 0.8).cast("decimal(10,2)").alias("unit_price"),
                        F.concat(F.lit("GEN"), F.lpad(F.col("delivery_id").cast("string"), 12, "0")).alias("invoice_number"),
                        (F.col("hours_ago") > 48).alias("is_received"))
                .withColumn("total_cost", F.round(F.col("quantity") * F.col("unit_price"), 2).cast("decimal(10,2)"))
                .withColumn("received_by", F.when(F.col("is_received"), F.lit("Site Lead")))
                .withColumn("received_at", F.when(F.col("is_received"), F.col("delivery_date") + F.make_dt_interval(
                    F.lit(0), (1 + 5 * _chance("delivery_id", "unloading")).cast("int"))))
                .withColumn("notes", F.lit(None).cast("string")))

    m = sales_per_tank
    paid = _chance("sale_id", "payment")
    sale = (rng(stations * 6 * m)
            .select(i.alias("sale_id"), ((i - 1) / m + 1).cast("long").alias("station_fuel_id"),
                    F.pmod(i - 1, F.lit(m)).alias("j"))
            .join(t.where("is_available"), "station_fuel_id")
            .select("sale_id", "station_id", "fuel_type_id",
                    F.when(_chance("sale_id", "known") < KNOWN_BUYERS, (1 + customers * _chance("sale_id", "buyer")).cast("long"))
                    .alias("customer_id"),
                    (F.col("station_id") * 4 - (4 * _chance("sale_id", "served by")).cast("long")).alias("employee_id"),
                    (F.date_trunc("day", now) - F.make_dt_interval((1 + (days - 1) * _chance("sale_id", "day")).cast("int"))
                     + F.make_dt_interval(F.lit(0), F.element_at(F.array(*map(F.lit, BUSY_HOURS)), (
                         1 + len(BUSY_HOURS) * _chance("sale_id", "hour")).cast("int")),
                         (60 * _chance("sale_id", "minute")).cast("int"))).cast("timestamp_ntz").alias("sale_datetime"),
                    _amount(8, 70, "sale_id", "litres").alias("quantity_sold"),
                    F.col("regular_price").alias("unit_price"))
            .withColumn("total_amount", F.round(F.col("quantity_sold") * F.col("unit_price"), 2).cast("decimal(10,2)"))
            .withColumn("payment_method", F.when(paid < PAID_IN_CASH, "CASH")
                        .when((paid > 1 - PAID_WITH_POINTS) & F.col("customer_id").isNotNull(), "LOYALTY_POINTS").otherwise("CARD"))
            # The authorisation code of a card terminal.
            .withColumn("payment_reference", F.when(F.col("payment_method") == "CARD", F.substring(
                F.hex(F.xxhash64(F.lit("authorisation"), "sale_id")), -8, 8)))
            .withColumn("loyalty_discount_applied", F.lit(False)))
    return {"station": station, "fuel_type": fuels, "fuel_supplier": supplier, "fuel_customer": customer,
            "employee": employee, "station_fuel": tank, "fuel_delivery": delivery, "fuel_sale": sale}

