"""Inventory queries against plain pandas versions."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd

from forecourt.jobs.marts import supplier_price_trend


def test_supplier_price_trend_matches_pandas(spark, data_dir):
    folder = f"{data_dir}/odd"
    d = pd.read_parquet(f"{folder}/fuel_delivery.parquet")
    d = d[d["delivery_date"].notna() & d["unit_price"].notna()]
    d = d.sort_values("delivery_id").drop_duplicates("invoice_number", keep="first")
    d["month"] = d["delivery_date"].dt.to_period("M").dt.to_timestamp().dt.date
    g = d.groupby(["supplier_id", "fuel_type_id", "month"])["unit_price"]
    want = {k: (len(v), min(v), max(v)) for k, v in g}
    got = {(r["supplier_id"], r["fuel_type_id"], r["month"]): r for r in supplier_price_trend(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (n, lo, hi) in want.items():
        assert (got[k]["delivery_count"], got[k]["min_unit_price"], got[k]["max_unit_price"]) == (n, lo, hi)
    first = [r for r in got.values() if r["change_from_prior_month"] is None]
    assert len(first) == len({(k[0], k[1]) for k in want})
    assert all(isinstance(r["avg_unit_price"], Decimal) for r in got.values())
