"""Integrity checks at their boundaries; a null passes every check but not-null."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from forecourt.operators import quality
from forecourt.sources.schemas import EMPLOYEE, FUEL_DELIVERY, FUEL_SALE, STATION, STATION_FUEL


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_delivery_date_boundary(spark):
    d = _rows(spark, FUEL_DELIVERY, [{"delivery_id": 1, "delivery_date": dt.datetime(2024, 1, 1, 0, 0, 1)},
                                     {"delivery_id": 2, "delivery_date": dt.datetime(2024, 1, 1)},
                                     {"delivery_id": 3}])
    assert [r["delivery_id"] for r in quality.check_delivery_date(d).collect()] == [2]


def test_quantity_capacity_rate_and_payment(spark):
    s = _rows(spark, FUEL_SALE, [{"sale_id": 1, "quantity_sold": Decimal("0.01"), "payment_method": "CARD"},
                                 {"sale_id": 2, "quantity_sold": Decimal("0.00"), "payment_method": "card"},
                                 {"sale_id": 3, "quantity_sold": Decimal("-1.00"), "payment_method": "CHEQUE"},
                                 {"sale_id": 3, "quantity_sold": Decimal("-1.00"), "payment_method": "CHEQUE"},
                                 {"sale_id": 4}])
    assert sorted(r["sale_id"] for r in quality.check_quantity_sold(s).collect()) == [2, 3]
    assert sorted(r["sale_id"] for r in quality.check_payment_method(s).collect()) == [2, 3]
    t = _rows(spark, STATION_FUEL, [{"station_fuel_id": 1, "capacity": 1}, {"station_fuel_id": 2, "capacity": 0},
                                    {"station_fuel_id": 3}])
    assert [r["station_fuel_id"] for r in quality.check_capacity(t).collect()] == [2]
    e = _rows(spark, EMPLOYEE, [{"employee_id": 1, "hourly_rate": Decimal("15.00")},
                                {"employee_id": 2, "hourly_rate": Decimal("14.99")}])
    assert [r["employee_id"] for r in quality.check_hourly_rate(e).collect()] == [2]


def test_business_hours_and_employment_period(spark):
    st = _rows(spark, STATION, [
        {"station_id": 1, "opening_time": "22:00:00", "closing_time": "06:00:00", "is_24hr": True},
        {"station_id": 2, "opening_time": "22:00:00", "closing_time": "06:00:00", "is_24hr": None},
        {"station_id": 3, "opening_time": "22:00:00", "closing_time": "06:00:00", "is_24hr": False},
        {"station_id": 4, "opening_time": "08:00:00", "closing_time": "08:00:00", "is_24hr": False},
        {"station_id": 5, "opening_time": "08:00:00", "closing_time": "20:00:00", "is_24hr": False}])
    assert sorted(r["station_id"] for r in quality.check_business_hours(st).collect()) == [3, 4]
    day = dt.date(2025, 1, 10)
    e = _rows(spark, EMPLOYEE, [{"employee_id": 1, "hire_date": day},
                                {"employee_id": 2, "hire_date": day, "termination_date": dt.date(2025, 1, 11)},
                                {"employee_id": 3, "hire_date": day, "termination_date": day}])
    assert [r["employee_id"] for r in quality.check_employment_period(e).collect()] == [3]


def test_type_bounds_and_primary_keys(spark):
    st = _rows(spark, STATION, [{"station_id": 1, "phone": "1" * 15}, {"station_id": 2, "phone": "1" * 16},
                                {"station_id": 2, "phone": "1" * 16}])
    bounds = quality.check_type_bounds({"station": st}).collect()
    assert [(r["row_id"], r["column_name"], r["text_length"]) for r in bounds] == [(2, "phone", 16)]
    pk = quality.check_primary_keys({"station": st}).collect()
    assert [(r["id"], r["occurrences"], r["identical"]) for r in pk] == [(2, 2, True)]


def test_every_planted_fault_is_found(spark, data_dir):
    from forecourt.jobs.quality import integrity_audit
    summary = {(r["check_name"], r["table_name"]): r["violations"]
               for r in integrity_audit(spark, f"{data_dir}/odd").collect()}
    for check in [("check_primary_keys", "fuel_sale"), ("check_unique_keys", "fuel_customer"),
                  ("check_foreign_keys", "fuel_sale"), ("check_payment_method", "fuel_sale"),
                  ("check_quantity_sold", "fuel_sale"), ("check_type_bounds", "fuel_customer")]:
        assert summary[check] > 0, check
    assert summary[("check_primary_keys", "station")] == 0
