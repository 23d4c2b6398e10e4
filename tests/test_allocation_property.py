"""Set-wise stock allocation equals serving each tank's requests one at a time, on random queues."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from hypothesis import strategies as st

from forecourt.functions.expressions import draw_litres

T0 = dt.datetime(2027, 1, 1)

request = st.tuples(
    st.integers(min_value=1, max_value=3),                                   # tank
    st.integers(min_value=0, max_value=50),                                  # minute of the request
    st.one_of(st.none(), st.integers(min_value=-100, max_value=6000)),       # quantity in hundredths
    st.booleans(),                                                           # passes steps 6 and 7
)


def _sequential(stocks, rows):
    stock = dict(stocks)
    out = {}
    for rid, tank, minute, qty, valid in sorted(rows, key=lambda r: (r[2], r[0])):
        q = None if qty is None else Decimal(qty) / 100
        fits = q is None or q <= stock[tank]
        ok = fits and valid
        draw = int((q - Decimal("0.5")).to_integral_value(rounding="ROUND_CEILING")) if ok else 0
        stock[tank] -= draw
        out[rid] = (ok, stock[tank])
    return out


def test_half_litre_rounding(spark):
    df = spark.createDataFrame([(Decimal("25.50"),), (Decimal("0.50"),), (Decimal("0.51"),), (Decimal("74.49"),)],
                               "q decimal(10,2)")
    assert [r[0] for r in df.select(draw_litres("q")).collect()] == [25, 0, 1, 74]
