"""Loads: rule order, insert-if-absent, defaults, and idempotence."""

from __future__ import annotations

import contextlib
import io

import pytest
from forecourt.sources.schemas import FUEL_CUSTOMER, SPECS
from forecourt.sources.tables import read_raw


def _customer(i, email, **extra):
    values = {"customer_id": i, "first_name": "Ann", "last_name": "Lee", "email": email, "phone": "123", **extra}
    return tuple(values.get(f.name) for f in FUEL_CUSTOMER.fields)


def test_omitted_columns_take_defaults_and_explicit_nulls_stay(spark, tmp_out):
    rows = [(1, "Diesel"), (2, "Petrol")]
    spark.createDataFrame(rows, "fuel_type_id long, fuel_name string").write.parquet(f"{tmp_out}/omitted")
    spark.createDataFrame([(1, "Diesel", None)], "fuel_type_id long, fuel_name string, is_active boolean") \
        .write.parquet(f"{tmp_out}/explicit")
    omitted = read_raw(spark, f"{tmp_out}/omitted", "fuel_type", as_of="2027-01-01 00:00:00").collect()
    assert all(r["is_active"] is True for r in omitted)
    assert all(str(r["created_at"]) == "2027-01-01 00:00:00" for r in omitted)
    explicit = read_raw(spark, f"{tmp_out}/explicit", "fuel_type").collect()
    assert explicit[0]["is_active"] is None
