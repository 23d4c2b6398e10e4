"""Posting sale requests: a worked example, and agreement with one-at-a-time posting."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from forecourt.jobs import posting as posting_jobs

from sequential_posting import post_sequentially

T0 = dt.datetime(2027, 1, 1, 8, 0, 0)


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


EXPECTED = {1: "ok", 2: "insufficient_stock", 3: "unknown_employee", 4: "insufficient_stock", 5: "ok",
            6: "invalid_sale", 7: "ok", 8: "invalid_sale", 9: "invalid_sale", 10: "insufficient_stock", 11: "ok",
            12: "unknown_station", 13: "unknown_fuel", 14: "not_stocked", 15: "unavailable"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_agrees_with_one_at_a_time_posting(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"

    def rd(t):
        return pd.read_parquet(f"{folder}/{t}.parquet")

    base = int(rd("fuel_sale")["sale_id"].max())
    want = post_sequentially(rd("sale_request"), rd("station"), rd("fuel_type"), rd("station_fuel"),
                             rd("employee"), base)
    got = {r["request_id"]: (r["reason"], r["transaction_id"])
           for r in posting_jobs.post_sale_requests(spark, folder).collect()}
    assert got == {k: (v[0], v[1]) for k, v in want.items()}
    draws = {r["request_id"]: r["draw"] for r in posting_jobs.allocate_tank_stock(spark, folder).collect()}
    assert all(draws[k] == want[k][2] for k in draws)


def test_stock_never_below_zero_when_it_starts_above(spark, data_dir):
    folder = f"{data_dir}/odd"
    alloc = posting_jobs.allocate_tank_stock(spark, folder)
    tanks = spark.read.parquet(f"{folder}/station_fuel.parquet").select("station_fuel_id", "current_quantity")
    low = alloc.join(tanks, "station_fuel_id").where("current_quantity >= 0 and stock_after < 0")
    assert low.count() == 0
