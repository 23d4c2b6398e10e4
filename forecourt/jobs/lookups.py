"""Lookup, derived-column and paging jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.jobs._params import busiest_station, station_place
from forecourt.operators.common import scratch_path
from forecourt.plans import lookups, nearest
from forecourt.sources import layout
from forecourt.sources.tables import Network


def recent_sales(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return lookups.recent_sales(Network(spark, folder).fuel_sale, k)


def sales_in_range(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Sales in [start, end); by default the last full calendar month that has a sale."""
    sales = Network(spark, folder).fuel_sale
    if start is None or end is None:
        newest = sales.agg(F.max("sale_datetime")).first()[0]
        if newest is None:
            return lookups.sales_in_range(sales, dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 1))
        first_of_month = dt.datetime(newest.year, newest.month, 1)
        end = first_of_month
        start = (first_of_month - dt.timedelta(days=1)).replace(day=1)
    return lookups.sales_in_range(sales, start, end)


def layout_sales_by_quarter(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write sales by quarter and read them back; the output folder defaults to a new one under the checkpoint folder."""
    n = Network(spark, folder)
    path = out_path or scratch_path(spark, "sales_by_quarter")
    layout.layout_sales_by_quarter(n.fuel_sale, path)
    return layout.read_sales_by_quarter(spark, path)


def stations_by_place(spark: SparkSession, folder: str, city: str | None = None, state_province: str | None = None,
                      country: str | None = None) -> DataFrame:
    """Stations at one place; by default the place of the busiest station."""
    n = Network(spark, folder)
    if city is None or state_province is None or country is None:
        city, state_province, country = station_place(n.station, busiest_station(n.fuel_sale))
    return lookups.stations_by_place(n.station, city, state_province, country)


def staff_by_station(spark: SparkSession, folder: str, station_id: int | None = None) -> DataFrame:
    n = Network(spark, folder)
    return lookups.staff_by_station(n.employee, station_id if station_id is not None else busiest_station(n.fuel_sale))


def available_tanks_by_station(spark: SparkSession, folder: str, station_id: int | None = None) -> DataFrame:
    n = Network(spark, folder)
    sid = station_id if station_id is not None else busiest_station(n.fuel_sale)
    return lookups.available_tanks_by_station(n.station_fuel, n.fuel_type, sid)


def loyalty_card_holders(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.loyalty_card_holders(Network(spark, folder).fuel_customer)


def random_station_pick(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return lookups.random_station_pick(Network(spark, folder).station, seed)


def station_full_address(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.station_full_address(Network(spark, folder).station)


def customer_full_name(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.customer_full_name(Network(spark, folder).fuel_customer)


def tank_fill_percentage(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.tank_fill_percentage(Network(spark, folder).station_fuel)


MONITORED_TABLES = ("fuel_type", "fuel_supplier", "station", "station_fuel", "employee", "fuel_customer",
                    "fuel_delivery", "fuel_sale", "sale_request", "column_update")


def table_row_counts(spark: SparkSession, folder: str, tables=MONITORED_TABLES) -> DataFrame:
    n = Network(spark, folder)
    return lookups.table_row_counts({name: n.table(name) for name in tables})


def sales_page(spark: SparkSession, folder: str, skip: int = 1000, n: int = 100) -> DataFrame:
    return lookups.sales_page(Network(spark, folder).fuel_sale, skip, n)


def nearest_fuel_alternative(spark: SparkSession, folder: str) -> DataFrame:
    """For each station that cannot serve a fuel it stocks, the nearest other station that can."""
    n = Network(spark, folder)
    return nearest.nearest_fuel_alternative(n.station, n.station_fuel)
