"""Keyed updates, change tables and referential deletes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.operators import mutations
from forecourt.sources.schemas import EMPLOYEE, FUEL_CUSTOMER, FUEL_SALE, FUEL_TYPE, STATION, STATION_FUEL


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


STAMP = dt.datetime(2026, 1, 1, 8, 0, 0)


@pytest.fixture(scope="module")
def tables(spark):
    base = {"address": "1 Main St", "city": "Oakton", "state_province": "North", "postal_code": "1000",
            "country": "Aldria", "phone": "123", "latitude": Decimal("1.0"), "longitude": Decimal("1.0"),
            "opening_time": "06:00:00", "closing_time": "22:00:00", "is_24hr": False, "owner_id": 1,
            "created_at": STAMP, "updated_at": STAMP}
    stations = _rows(spark, STATION, [{**base, "station_id": 1, "station_name": "One"},
                                      {**base, "station_id": 2, "station_name": "Two"},
                                      {**base, "station_id": 3, "station_name": "Three", "city": "Elm"}])
    person = {"first_name": "A", "last_name": "B", "phone": "1", "address": "x", "city": "y",
              "state_province": "z", "postal_code": "1", "country": "c", "hire_date": dt.date(2020, 1, 1),
              "position": "Cashier", "hourly_rate": Decimal("16.00"), "is_active": True}
    employees = _rows(spark, EMPLOYEE, [{**person, "employee_id": 1, "email": "e1@example.com", "station_id": 2},
                                        {**person, "employee_id": 2, "email": "e2@example.com", "station_id": 2}])
    tanks = _rows(spark, STATION_FUEL, [
        {"station_fuel_id": 1, "station_id": 1, "fuel_type_id": 1, "regular_price": Decimal("1.50"),
         "current_quantity": 10, "capacity": 100},
        {"station_fuel_id": 2, "station_id": 2, "fuel_type_id": 1, "regular_price": Decimal("1.50"),
         "current_quantity": 10, "capacity": 100}])
    customers = _rows(spark, FUEL_CUSTOMER, [{"customer_id": 1, "first_name": "A", "last_name": "B",
                                              "email": "c1@example.com", "phone": "1"},
                                             {"customer_id": 2, "first_name": "C", "last_name": "D",
                                              "email": "c2@example.com", "phone": "2"}])
    sales = _rows(spark, FUEL_SALE, [{"sale_id": 1, "station_id": 2, "fuel_type_id": 1, "customer_id": 1,
                                      "employee_id": 1}])
    return {"station": stations, "employee": employees, "station_fuel": tanks, "fuel_customer": customers,
            "fuel_sale": sales}


def _apply(spark, tables, changes):
    df = spark.createDataFrame([(i, *c) for i, c in enumerate(changes, start=1)],
                               "change_id long, table_name string, key_column string, key_value string, "
                               "column_name string, new_value string")
    result = mutations.apply_changes(tables, df)
    outcomes = {r["change_id"]: (r["success"], r["reason"], r["rows_matched"]) for r in result.outcomes.collect()}
    return outcomes, result


def test_update_ladder(spark, tables):
    outcomes, result = _apply(spark, tables, [
        ("station", "station_id", "1", "address", "9 New Rd"),
        ("stations", "station_id", "1", "address", "x"),
        ("station", "station_code", "1", "phone", "1"),
        ("station", "station_id", "1", "colour", "red"),
        ("station", "station_id", "1", "full_address", "x"),
        ("station", "station_id", "1", "station_id", "9"),
        ("station", "station_id", "99", "phone", "1"),
        ("employee", "employee_id", "1", "hourly_rate", "18.50"),
        ("employee", "employee_id", "2", "hourly_rate", "14.00"),
        ("employee", "employee_id", "2", "hourly_rate", "abc"),
        ("employee", "employee_id", "2", "hourly_rate", " 1e2"),
        ("employee", "employee_id", "2", "email", "e1@example.com"),
        ("employee", "employee_id", "2", "is_active", "No"),
        ("station", "city", "Oakton", "phone", "555"),
    ])
    assert outcomes == {
        1: (True, "ok", 1), 2: (False, "unknown_table", 0), 3: (False, "unknown_key_column", 0),
        4: (False, "unknown_column", 1), 5: (False, "derived_column", 1), 6: (False, "referenced_key", 1),
        7: (False, "no_match", 0), 8: (True, "ok", 1), 9: (False, "rule_broken", 1), 10: (False, "bad_value", 1),
        11: (True, "ok", 1), 12: (False, "rule_broken", 1), 13: (True, "ok", 1), 14: (True, "ok", 2)}
    stations = {r["station_id"]: r for r in result.tables["station"].collect()}
    assert stations[1]["full_address"] == "9 New Rd, Oakton, North 1000, Aldria"
    assert stations[1]["updated_at"] == STAMP
    assert stations[1]["phone"] == "555" and stations[3]["phone"] == "123"
    staff = {r["employee_id"]: r for r in result.tables["employee"].collect()}
    assert staff[1]["hourly_rate"] == Decimal("18.50") and staff[2]["hourly_rate"] == Decimal("100.00")
    assert staff[2]["is_active"] is False
    assert result.changed == {"station", "employee"}


def test_changes_see_earlier_changes(spark, tables):
    outcomes, result = _apply(spark, tables, [
        ("station", "station_id", "3", "city", "Oakton"),
        ("station", "city", "Oakton", "phone", "777"),
        ("station", "station_id", "1", "phone", "888"),
        ("station", "station_id", "1", "closing_time", "05:00:00"),
    ])
    assert outcomes[2] == (True, "ok", 3)
    assert outcomes[4] == (False, "rule_broken", 1)
    phones = {r["station_id"]: r["phone"] for r in result.tables["station"].collect()}
    assert phones == {1: "888", 2: "777", 3: "777"}


def test_delete_stations_cascade(spark, tables):
    ids = spark.createDataFrame([(1,), (2,), (5,)], "id long")
    outcomes, stations, tanks = mutations.delete_stations_cascade(
        tables["station"], tables["station_fuel"], tables["employee"], tables["fuel_sale"],
        tables["fuel_sale"].limit(0).select("station_id"), ids)
    got = {r["station_id"]: (r["found"], r["blocked_by"], r["deleted"], r["tanks_removed"]) for r in outcomes.collect()}
    assert got == {1: (True, [], True, 1), 2: (True, ["employee", "fuel_sale"], False, 0), 5: (False, [], False, 0)}
    assert sorted(r["station_id"] for r in stations.collect()) == [2, 3]
    assert [r["station_fuel_id"] for r in tanks.collect()] == [2]


def test_delete_customers_set_null(spark, tables):
    ids = spark.createDataFrame([(1,), (7,)], "id long")
    outcomes, customers, sales = mutations.delete_customers_set_null(tables["fuel_customer"], tables["fuel_sale"], ids)
    assert {r["customer_id"]: (r["deleted"], r["sales_anonymised"]) for r in outcomes.collect()} == \
        {1: (True, 1), 7: (False, 0)}
    assert [r["customer_id"] for r in customers.collect()] == [2]
    assert [r["customer_id"] for r in sales.collect()] == [None]


def test_delete_parents_restrict(spark, tables):
    ids = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    outcomes, remaining = mutations.delete_parents_restrict(tables, "employee", ids)
    assert {r["id"]: (r["found"], r["children"], r["deleted"]) for r in outcomes.collect()} == \
        {1: (True, 1, False), 2: (True, 0, True), 3: (False, 0, False)}
    assert [r["employee_id"] for r in remaining.collect()] == [1]


def test_a_new_id_replaces_the_row(spark, tables):
    fuels = _rows(spark, FUEL_TYPE, [{"fuel_type_id": 1, "fuel_name": "Diesel"}])
    outcomes, result = _apply(spark, {**tables, "fuel_type": fuels},
                              [("station_fuel", "station_fuel_id", "2", "station_fuel_id", "9")])
    assert outcomes[1] == (True, "ok", 1)
    assert sorted(r.station_fuel_id for r in result.tables["station_fuel"].collect()) == [1, 9]


def test_duplicates_among_other_rows_do_not_block_a_change(spark, tables):
    person = tables["fuel_customer"].where("customer_id = 1")
    twice = person.withColumn("customer_id", F.lit(3).cast("long")).withColumn("email", F.lit("c2@example.com"))
    more = {**tables, "fuel_customer": tables["fuel_customer"].unionByName(twice)}
    outcomes, _ = _apply(spark, more, [
        ("fuel_customer", "customer_id", "1", "email", "new@example.com"),
        ("fuel_customer", "email", "c2@example.com", "last_name", "Z"),
        ("fuel_customer", "customer_id", "1", "email", "c2@example.com"),
        ("fuel_customer", "last_name", "Z", "email", "same@example.com")])
    assert [outcomes[i][1] for i in (1, 2, 3, 4)] == ["ok", "ok", "rule_broken", "rule_broken"]


def test_refused_parents_do_not_count(spark, tables):
    change = spark.createDataFrame([(1, "employee", "employee_id", "1", "station_id", "3")],
                                   "change_id long, table_name string, key_column string, key_value string, "
                                   "column_name string, new_value string")
    accepted = {"station": tables["station"].where("station_id < 3").select("station_id")}
    assert mutations.apply_changes(tables, change).outcomes.first().reason == "ok"
    assert mutations.apply_changes(tables, change, accepted).outcomes.first().reason == "rule_broken"


def test_changes_together_equal_changes_one_at_a_time(spark, tables):
    changes = [("station", "station_id", "3", "city", "Oakton"), ("station", "city", "Oakton", "closing_time", "05:00:00"),
               ("station", "station_id", "1", "is_24hr", "yes"), ("station", "station_id", "1", "closing_time", "05:00:00"),
               ("station", "closing_time", "05:00:00", "phone", "9")]
    together, result = _apply(spark, tables, changes)
    state, single = tables, {}
    for number, change in enumerate(changes, start=1):
        outcome, step = _apply(spark, state, [change])
        single[number], state = outcome[1], step.tables
    assert together == single == {1: (True, "ok", 1), 2: (False, "rule_broken", 3), 3: (True, "ok", 1), 4: (True, "ok", 1), 5: (True, "ok", 1)}
    columns = result.tables["station"].columns
    assert sorted(result.tables["station"].collect()) == sorted(state["station"].select(columns).collect())
