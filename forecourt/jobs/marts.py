"""Mart, inventory and anomaly jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs._params import now
from forecourt.plans import anomalies, costing, inventory, marts
from forecourt.sources.tables import Network


def quarterly_sales_history(spark: SparkSession, folder: str) -> DataFrame:
    return marts.quarterly_sales_history(Network(spark, folder).fuel_sale)


def network_quarterly_totals(spark: SparkSession, folder: str) -> DataFrame:
    n = Network(spark, folder)
    return marts.network_quarterly_totals(n.fuel_sale, n.fuel_delivery)


def supplier_quarterly_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    n = Network(spark, folder)
    return marts.supplier_quarterly_deliveries(n.fuel_delivery, n.fuel_supplier)


def employee_quarterly_sales(spark: SparkSession, folder: str) -> DataFrame:
    n = Network(spark, folder)
    return marts.employee_quarterly_sales(n.fuel_sale, n.employee)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return marts.customer_lifetime_value(Network(spark, folder).fuel_sale)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return marts.customer_cohort_retention(Network(spark, folder).fuel_sale)


def loyalty_revenue_split(spark: SparkSession, folder: str) -> DataFrame:
    n = Network(spark, folder)
    return marts.loyalty_revenue_split(n.fuel_sale, n.fuel_customer)


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    return marts.payment_method_mix(Network(spark, folder).fuel_sale)


def daily_station_sales(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The daily mart; written in folders per month when ``out_path`` is given."""
    daily = marts.daily_station_sales(Network(spark, folder).fuel_sale)
    if out_path:
        marts.write_daily_station_sales(daily, out_path)
    return daily


def top_stations_per_state(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    n = Network(spark, folder)
    return marts.top_stations_per_state(n.fuel_sale, n.station, k)


def top_customers_per_station(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return marts.top_customers_per_station(Network(spark, folder).fuel_sale, k)


def station_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return marts.station_hourly_profile(Network(spark, folder).fuel_sale)


def station_staffing_cover(spark: SparkSession, folder: str) -> DataFrame:
    n = Network(spark, folder)
    return marts.station_staffing_cover(n.fuel_sale, n.employee)


def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    return marts.approx_unique_customers(Network(spark, folder).fuel_sale)


def approx_quantity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return marts.approx_quantity_quantiles(Network(spark, folder).fuel_sale)


def stock_after_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    n = Network(spark, folder)
    return inventory.stock_after_deliveries(n.station_fuel, n.fuel_delivery)


def tank_stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    n = Network(spark, folder)
    return inventory.tank_stock_ledger(n.fuel_sale, n.fuel_delivery)


def low_stock_tanks(spark: SparkSession, folder: str, threshold: float = 15) -> DataFrame:
    return inventory.low_stock_tanks(Network(spark, folder).station_fuel, threshold)


def replenishment_orders(spark: SparkSession, folder: str, as_of=None, threshold: float = 25) -> DataFrame:
    n = Network(spark, folder)
    return inventory.replenishment_orders(n.station_fuel, n.fuel_delivery, as_of or now(), threshold)


def idle_tanks(spark: SparkSession, folder: str, as_of=None, days: int = 30) -> DataFrame:
    n = Network(spark, folder)
    return inventory.idle_tanks(n.station_fuel, n.fuel_sale, as_of or now(), days)


def lapsed_customers(spark: SparkSession, folder: str, as_of=None, days: int = 90) -> DataFrame:
    n = Network(spark, folder)
    return inventory.lapsed_customers(n.fuel_customer, n.fuel_sale, as_of or now(), days)


def days_until_stockout(spark: SparkSession, folder: str, as_of=None, window_days: int = 28) -> DataFrame:
    n = Network(spark, folder)
    return inventory.days_until_stockout(n.station_fuel, n.fuel_sale, as_of or now(), window_days)


def fuel_margin_at_cost(spark: SparkSession, folder: str) -> DataFrame:
    n = Network(spark, folder)
    return costing.fuel_margin_at_cost(n.fuel_sale, n.fuel_delivery)


def tank_stock_projection(spark: SparkSession, folder: str) -> DataFrame:
    n = Network(spark, folder)
    return inventory.tank_stock_projection(n.station_fuel, n.fuel_delivery, n.fuel_sale)


def supplier_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.supplier_price_trend(Network(spark, folder).fuel_delivery)


def pending_deliveries(spark: SparkSession, folder: str, as_of=None, days: int = 2) -> DataFrame:
    return inventory.pending_deliveries(Network(spark, folder).fuel_delivery, as_of or now(), days)


def delivery_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.delivery_lead_time(Network(spark, folder).fuel_delivery)


def sales_outside_opening_hours(spark: SparkSession, folder: str) -> DataFrame:
    n = Network(spark, folder)
    return anomalies.sales_outside_opening_hours(n.fuel_sale, n.station)


def sale_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.sale_total_mismatch(Network(spark, folder).fuel_sale)


def delivery_cost_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.delivery_cost_mismatch(Network(spark, folder).fuel_delivery)


def terminated_employee_sales(spark: SparkSession, folder: str) -> DataFrame:
    n = Network(spark, folder)
    return anomalies.terminated_employee_sales(n.fuel_sale, n.employee)


def inactive_fuel_sales(spark: SparkSession, folder: str) -> DataFrame:
    n = Network(spark, folder)
    return anomalies.inactive_fuel_sales(n.fuel_sale, n.fuel_type)
