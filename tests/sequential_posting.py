"""A one-request-at-a-time posting, written plainly in Python, to check the Spark job against."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

CODES = {"CASH", "CARD", "LOYALTY_POINTS"}
MAX_TOTAL = Decimal("99999999.99")


def _none(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def post_sequentially(requests: pd.DataFrame, stations: pd.DataFrame, fuels: pd.DataFrame, tanks: pd.DataFrame,
                      employees: pd.DataFrame, base_sale_id: int, order: str = "request_ts",
                      id_by_request: bool = False) -> dict[int, tuple[str, int | None, int]]:
    """request_id -> (reason, transaction_id, draw), handling requests in (order, request_id) order.

    Sale ids are the base plus the request's rank in that order, or plus its
    request id when ``id_by_request`` is set.
    """
    first = requests.sort_values(["ingested_at", "request_id"]).drop_duplicates("request_id", keep="first")
    first = first.sort_values([order, "request_id"])
    station_ids = stations.dropna(subset=["station_name"]).groupby("station_name")["station_id"].min().to_dict()
    fuel_ids = fuels.dropna(subset=["fuel_name"]).groupby("fuel_name")["fuel_type_id"].min().to_dict()
    tank_ids = tanks.groupby(["station_id", "fuel_type_id"])["station_fuel_id"].min().to_dict()
    emp_ids = employees.dropna(subset=["email"]).groupby("email")["employee_id"].min().to_dict()
    stock = dict(zip(tanks["station_fuel_id"], tanks["current_quantity"].astype(int)))
    available = dict(zip(tanks["station_fuel_id"], tanks["is_available"]))
    out = {}
    for k, r in enumerate(first.itertuples(index=False), start=1):
        sid = station_ids.get(_none(r.station_name))
        fid = fuel_ids.get(_none(r.fuel_name))
        tid = tank_ids.get((sid, fid)) if sid is not None and fid is not None else None
        q = _none(r.quantity_sold)
        q = Decimal(str(q)) if q is not None else None
        p = _none(r.unit_price)
        p = Decimal(str(p)) if p is not None else None
        draw = 0
        if sid is None:
            reason = "unknown_station"
        elif fid is None:
            reason = "unknown_fuel"
        elif tid is None:
            reason = "not_stocked"
        elif _none(available[tid]) is False:
            reason = "unavailable"
        elif q is not None and q > stock[tid]:
            reason = "insufficient_stock"
        elif emp_ids.get(_none(r.employee_email)) is None:
            reason = "unknown_employee"
        elif (q is None or q <= 0 or p is None or _none(r.payment_method) not in CODES
              or abs((q * p).quantize(Decimal("0.01"), ROUND_HALF_UP)) > MAX_TOTAL):
            reason = "invalid_sale"
        else:
            reason = "ok"
            draw = int((q - Decimal("0.5")).to_integral_value(rounding="ROUND_CEILING"))
            stock[tid] -= draw
        new_id = base_sale_id + (int(r.request_id) if id_by_request else k)
        out[int(r.request_id)] = (reason, new_id if reason == "ok" else None, draw)
    return out
