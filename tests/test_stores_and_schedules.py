"""Posting into a store, moving purchases to merged customers, refill dates and delivery costs on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from forecourt.jobs import posting as posting_jobs
from forecourt.operators.linkage import kept_customers, move_purchases
from forecourt.plans.costing import fuel_margin_at_cost
from forecourt.plans.inventory import tank_refill_schedule
from forecourt.sources.schemas import RAW_SCHEMAS

from compare import rows_of_spark


def table(spark, name, rows):
    """Rows of a network table; columns that are not given are null."""
    return spark.createDataFrame([tuple(r.get(f) for f in RAW_SCHEMAS[name].fieldNames()) for r in rows], RAW_SCHEMAS[name])


def sale(sale_id, at, litres, total="10.00", customer=None):
    return {"sale_id": sale_id, "station_id": 1, "fuel_type_id": 1, "customer_id": customer, "employee_id": 1,
            "sale_datetime": at, "quantity_sold": Decimal(litres), "unit_price": Decimal("1.00"), "total_amount": Decimal(total)}


def delivery(delivery_id, at, price, invoice=None, received=True):
    return {"delivery_id": delivery_id, "station_id": 1, "fuel_type_id": 1, "supplier_id": 1, "delivery_date": at,
            "received_at": at, "quantity": Decimal("100.00"), "unit_price": Decimal(price), "is_received": received,
            "total_cost": Decimal("1.00"), "invoice_number": invoice or f"I{delivery_id}"}


def test_store_grows_by_each_request_once(spark, sf_small, tmp_out, monkeypatch):
    store = f"{tmp_out}/store"
    expected = rows_of_spark(posting_jobs.add_posted_sales(spark, sf_small))
    write_part, calls = posting_jobs._add_part, []

    def fail_before_stock(spark, store, tables):
        calls.append(store)
        if len(calls) == 2:
            tables["fuel_sale"].write.parquet(f"{store}/fuel_sale/000001-unfinished")
            raise RuntimeError("lost")
        write_part(spark, store, tables)

    monkeypatch.setattr(posting_jobs, "_add_part", fail_before_stock)
    with pytest.raises(RuntimeError):
        posting_jobs.add_posted_sales(spark, sf_small, store)
    monkeypatch.undo()
    assert rows_of_spark(posting_jobs.add_posted_sales(spark, sf_small, store)) == expected
    stock = rows_of_spark(posting_jobs.stored_tables(spark, store)["station_fuel"])
    assert rows_of_spark(posting_jobs.add_posted_sales(spark, sf_small, store)) == expected
    assert rows_of_spark(posting_jobs.stored_tables(spark, store)["station_fuel"]) == stock


def test_purchases_move_to_the_kept_customer(spark):
    people = table(spark, "fuel_customer", [
        {"customer_id": 7, "email": "a@example.com", "phone": "1", "last_name": "A"},
        {"customer_id": 3, "email": " A@example.com", "phone": "2", "last_name": "A"},
        {"customer_id": 5, "email": "b@example.com", "phone": "3", "last_name": "B"}])
    at = dt.datetime(2026, 1, 1)
    sales = table(spark, "fuel_sale", [sale(i, at, "1.00", customer=c) for i, c in enumerate([7, 3, 5, 99, None])])
    moved = move_purchases(sales, kept_customers(people))
    assert moved.columns == sales.columns
    assert {r.sale_id: r.customer_id for r in moved.collect()} == {0: 3, 1: 3, 2: 5, 3: 99, 4: None}


def test_sales_cost_the_latest_delivery_before_them(spark):
    day = dt.datetime(2026, 3, 1)
    hour = dt.timedelta(hours=1)
    deliveries = table(spark, "fuel_delivery", [
        delivery(1, day, "0.50"), delivery(2, day + 30 * hour, "0.60"), delivery(3, day + 30 * hour, "0.70"),
        delivery(4, day + 31 * hour, "9.00", received=False), delivery(5, day + 31 * hour, "9.00", invoice="I1")])
    sales = table(spark, "fuel_sale", [
        sale(1, day - hour, "5.00"), sale(2, day, "1.00"), sale(3, day + 29 * hour, "2.00"),
        sale(4, day + 30 * hour, "4.00"), sale(5, day + 200 * hour, "8.00"), sale(5, day + 200 * hour, "8.00")])
    row = fuel_margin_at_cost(sales, deliveries).first()
    # 1 and 2 litres at 0.50, 4 and 8 litres at 0.70; the first sale comes before any delivery.
    assert (row.total_quantity_sold, row.costed_quantity, row.cost_of_sales) == (Decimal(20), Decimal(15), Decimal("9.90"))
    assert (row.margin, row.margin_per_litre) == (Decimal("30.10"), Decimal("2.0067"))


def test_refill_date_is_the_first_day_that_ends_low(spark):
    as_of = dt.datetime(2026, 3, 1)
    # 10 litres on each of the 56 days before.
    sales = table(spark, "fuel_sale", [sale(d, as_of - dt.timedelta(days=d, hours=-3), "10.00") for d in range(1, 57)]
                  + [sale(100, as_of, "500.00")])
    tank = {"station_id": 1, "fuel_type_id": 1, "capacity": 200, "last_updated": as_of}
    tanks = table(spark, "station_fuel", [
        tank | {"station_fuel_id": 1, "current_quantity": 55}, tank | {"station_fuel_id": 2, "current_quantity": 200},
        tank | {"station_fuel_id": 3, "current_quantity": 5}, tank | {"station_fuel_id": 4, "current_quantity": 5, "capacity": 0},
        tank | {"station_fuel_id": 5, "current_quantity": 29, "fuel_type_id": 2}])
    out = {r.station_fuel_id: (r.refill_date, r.projected_stock)
           for r in tank_refill_schedule(tanks, table(spark, "fuel_delivery", []), sales, as_of).collect()}
    assert out == {1: (dt.date(2026, 3, 3), 25.0), 2: (None, 60.0), 3: (dt.date(2026, 3, 1), -5.0), 4: (None, -135.0),
                   5: (dt.date(2026, 3, 1), 29.0)}
