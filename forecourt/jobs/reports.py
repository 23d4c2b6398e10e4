"""Report jobs: the quarterly performance report and its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs._params import busiest_station, now, station_place
from forecourt.plans import reports
from forecourt.sources.tables import Network


def quarterly_performance_report(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The flagship report, published as the temporary view ``quarterly_performance``."""
    n = Network(spark, folder)
    report = reports.quarterly_performance_report(n.fuel_sale, n.fuel_delivery, n.station, n.fuel_type,
                                                  as_of=as_of or now())
    return reports.publish_report(report)


def latest_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_quarter(Network(spark, folder).fuel_sale)


def _period(n: Network, year, quarter):
    if year is None or quarter is None:
        period = reports.latest_period(n.fuel_sale)
        if period is None:
            return None
        year, quarter = period
    return year, quarter


def quarterly_sales(spark: SparkSession, folder: str, year: int | None = None, quarter: int | None = None) -> DataFrame:
    """Sales per station and fuel in one quarter; by default the newest quarter with a sale."""
    n = Network(spark, folder)
    period = _period(n, year, quarter)
    if period is None:
        return reports.quarterly_sales(n.fuel_sale.limit(0), 1970, 1)
    return reports.quarterly_sales(n.fuel_sale, *period)


def quarterly_deliveries(spark: SparkSession, folder: str, year: int | None = None,
                         quarter: int | None = None) -> DataFrame:
    """Received deliveries per station and fuel in one quarter; by default the newest quarter with a sale."""
    n = Network(spark, folder)
    period = _period(n, year, quarter)
    if period is None:
        return reports.quarterly_deliveries(n.fuel_delivery.limit(0), 1970, 1)
    return reports.quarterly_deliveries(n.fuel_delivery, *period)


def performance_slice(spark: SparkSession, folder: str, as_of=None, city: str | None = None,
                      fuel_name: str = "Diesel") -> DataFrame:
    """The report for one city and fuel; by default the city of the busiest station."""
    n = Network(spark, folder)
    if city is None:
        city = station_place(n.station, busiest_station(n.fuel_sale))[0]
    report = reports.quarterly_performance_report(n.fuel_sale, n.fuel_delivery, n.station, n.fuel_type,
                                                  as_of=as_of or now())
    return reports.performance_slice(report, city, fuel_name)


def best_and_worst_stations(spark: SparkSession, folder: str, as_of=None, k: int = 5) -> DataFrame:
    n = Network(spark, folder)
    report = reports.quarterly_performance_report(n.fuel_sale, n.fuel_delivery, n.station, n.fuel_type,
                                                  as_of=as_of or now())
    return reports.best_and_worst_stations(report, k)
