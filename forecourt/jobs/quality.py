"""Integrity-check jobs over the eight network tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import quality
from forecourt.sources.schemas import NETWORK_TABLES
from forecourt.sources.tables import Network


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    n = Network(spark, folder)
    return {name: n.table(name) for name in NETWORK_TABLES}


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_required_columns(_tables(spark, folder))


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_type_bounds(_tables(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_keys(_tables(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_keys(_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(_tables(spark, folder))


def check_delivery_date(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_delivery_date(Network(spark, folder).fuel_delivery)


def check_quantity_sold(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_quantity_sold(Network(spark, folder).fuel_sale)


def check_capacity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_capacity(Network(spark, folder).station_fuel)


def check_hourly_rate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_hourly_rate(Network(spark, folder).employee)


def check_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_payment_method(Network(spark, folder).fuel_sale)


def check_business_hours(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_business_hours(Network(spark, folder).station)


def check_employment_period(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_employment_period(Network(spark, folder).employee)


def integrity_audit(spark: SparkSession, folder: str, findings_path: str | None = None,
                    strict: bool = False) -> DataFrame:
    """Violation counts per check and table; writes the offending rows and fails when asked."""
    result = quality.integrity_audit(_tables(spark, folder))
    if findings_path:
        quality.write_findings(result, findings_path)
    if strict:
        quality.assert_clean(result.summary)
    return result.summary
