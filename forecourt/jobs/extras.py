"""Record linkage, demand forecast and sample-network jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.jobs._params import now
from forecourt.operators import generate, linkage, quality
from forecourt.operators.common import materialise
from forecourt.plans import forecast, inventory
from forecourt.sources.tables import Network


def customer_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.customer_duplicate_groups(Network(spark, folder).fuel_customer)


def merge_duplicate_customers(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Merge the records of one person into one and count all its purchases.

    With ``out_path``, also write the merged ``fuel_customer``, the
    ``fuel_sale`` rows under the kept ids, and ``kept_customer``, which says
    which id became which.
    """
    n = Network(spark, folder)
    kept = materialise(linkage.kept_customers(n.fuel_customer))
    merged = linkage.merge_customers(n.fuel_customer, n.fuel_sale, kept)
    if out_path:
        tables = {"fuel_customer": merged, "fuel_sale": linkage.move_purchases(n.fuel_sale, kept), "kept_customer": kept}
        for name, rows in tables.items():
            rows.write.parquet(f"{out_path.rstrip('/')}/{name}")
    return merged


def backtest_as_of(sales: DataFrame, horizon_days: int = 14) -> dt.datetime | None:
    """Midnight ``horizon_days`` before the last sale date, so a forecast can be scored on held-out days."""
    newest = sales.agg(F.max("sale_datetime")).first()[0]
    if newest is None:
        return None
    return dt.datetime(newest.year, newest.month, newest.day) - dt.timedelta(days=horizon_days)


def tank_demand_forecast(spark: SparkSession, folder: str, as_of=None, horizon_days: int = 14,
                         weeks: int = 8) -> DataFrame:
    """Forecast daily litres per station and fuel for ``horizon_days`` from ``as_of``.

    Without ``as_of`` the forecast starts on the day after the latest sale.
    To score it on days already sold, pass :func:`backtest_as_of`.
    """
    sales = Network(spark, folder).fuel_sale
    if as_of is None:
        as_of = backtest_as_of(sales, -1) or now()
    return forecast.tank_demand_forecast(sales, as_of, horizon_days, weeks)


def tank_refill_schedule(spark: SparkSession, folder: str, as_of=None, threshold: float = 15) -> DataFrame:
    """The day each tank is forecast to fall below ``threshold`` percent, from the day after the latest sale."""
    n = Network(spark, folder)
    as_of = as_of or backtest_as_of(n.fuel_sale, -1) or now()
    return inventory.tank_refill_schedule(n.station_fuel, n.fuel_delivery, n.fuel_sale, as_of, threshold)


def generate_sample_network(spark: SparkSession, folder: str, stations: int | None = None,
                            customers: int | None = None, as_of=None, out_path: str | None = None) -> DataFrame:
    """Build a consistent synthetic network and return its integrity audit (all zeros when consistent).

    By default the network has as many stations and customers as the
    folder's own tables, with the folder's fuel catalogue.
    """
    n = Network(spark, folder)
    if stations is None:
        stations = max(n.station.count(), 1)
    if customers is None:
        customers = max(n.fuel_customer.count(), 1)
    tables = generate.generate_network(spark, n.fuel_type, stations, customers, as_of or now())
    if out_path:
        for name, df in tables.items():
            df.write.parquet(f"{out_path.rstrip('/')}/{name}")
    return quality.integrity_audit(tables).summary
