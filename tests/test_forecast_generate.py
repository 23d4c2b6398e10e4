"""Demand forecast quality on held-out days, and the synthetic network's consistency."""

from __future__ import annotations

from forecourt.jobs import extras
from forecourt.operators import generate, quality
from forecourt.plans import forecast
from forecourt.sources.tables import Network

from compare import rows_of_spark


def test_forecast_beats_repeating_last_week(spark, data_dir):
    sales = Network(spark, f"{data_dir}/sf0.01").fuel_sale
    as_of = extras.backtest_as_of(sales)
    f = forecast.tank_demand_forecast(sales, as_of)
    errors = forecast.forecast_errors(f, sales, as_of).first()
    assert errors["model_error"] <= errors["naive_error"]
    assert f.where("forecast_quantity < 0").count() == 0
    pairs = f.select("station_id", "fuel_type_id").distinct().count()
    assert f.count() == 14 * pairs


def test_generated_network_is_consistent_and_split_independent(spark, data_dir):
    fuels = Network(spark, f"{data_dir}/sf0.001").fuel_type
    a = generate.generate_network(spark, fuels, 12, 50, "2026-06-01", partitions=2)
    b = generate.generate_network(spark, fuels, 12, 50, "2026-06-01", partitions=5)
    summary = quality.integrity_audit(a).summary
    assert summary.where("violations > 0").count() == 0
    for name in ("station", "station_fuel", "fuel_sale", "fuel_delivery"):
        assert rows_of_spark(a[name]) == rows_of_spark(b[name])
    assert a["fuel_sale"].count() > 0
    hired = a["fuel_sale"].join(a["employee"].select("employee_id", "hire_date"), "employee_id")
    assert hired.where("hire_date >= to_date(sale_datetime)").count() == 0
    assert a["station_fuel"].where("current_quantity not between 0 and capacity").count() == 0
