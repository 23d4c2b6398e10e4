"""Column expressions shared by the jobs.

All money and volume stays decimal. Spark's ``round`` on decimals rounds halves
away from zero, which is the rounding the network's reports use; stock draws
round halves down instead, because stock is whole litres lowered by a
fractional sale.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: str | Column, scale: int = 2) -> Column:
    """Round a decimal to ``scale`` places, halves away from zero."""
    return F.round(col(c), scale)


def quotient(part: str, whole: str, scale: int) -> Column:
    """Column ``part`` / ``whole`` (decimals of equal scale) to ``scale`` places, halves away from zero.

    Null unless ``whole`` is above 0. The digits come from a whole-number division, as a decimal
    division rounds once by itself and a second rounding could then turn the wrong way.
    """
    steps = F.expr(f"(abs({part}) * {2 * 10 ** scale} + {whole}) div (2 * nullif({whole}, 0))")
    signed = F.when(F.col(part) < 0, -steps).otherwise(steps)
    return F.when(F.col(whole) > 0, signed.cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-scale)))


def whole_litres_half_away(c: str | Column) -> Column:
    """Round a decimal volume to whole litres, halves away from zero."""
    return F.round(col(c), 0).cast("bigint")


def draw_litres(quantity: str | Column) -> Column:
    """Whole litres a sale takes from stock: the quantity rounded, halves down.

    25.50 draws 25 and 0.50 draws nothing.
    """
    return F.ceil(col(quantity) - F.lit(Decimal("0.5"))).cast("bigint")


def percentage(part: str | Column, whole: str | Column) -> Column:
    """part x 100 / whole to two places, halves away from zero; 0 when whole is 0."""
    num = col(part).cast("decimal(20,0)") * F.lit(100)
    den = col(whole).cast("decimal(20,0)")
    return (F.when(den == 0, F.lit(0))
            .otherwise(F.round(num / den, 2))
            .cast("decimal(38,2)"))


def fits_percentage(exact: Column) -> Column:
    """Whether a two-place percentage fits decimal(5,2)."""
    return F.abs(exact) < F.lit(Decimal("999.995"))


def available_percentage(current: str | Column = "current_quantity", capacity: str | Column = "capacity") -> Column:
    """The stored fill percentage of a tank: null when it does not fit decimal(5,2)."""
    exact = percentage(current, capacity)
    return F.when(fits_percentage(exact), exact).cast("decimal(5,2)")


def full_address() -> Column:
    """``address, city, state_province postal_code, country``; null if any part is null."""
    return F.concat(F.col("address"), F.lit(", "), F.col("city"), F.lit(", "), F.col("state_province"),
                    F.lit(" "), F.col("postal_code"), F.lit(", "), F.col("country"))


def full_name() -> Column:
    """First name, one space, last name; null if either is null."""
    return F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))


def year_of(ts: str | Column) -> Column:
    return F.year(col(ts)).cast("int")


def quarter_of(ts: str | Column) -> Column:
    return F.quarter(col(ts)).cast("int")


def quarter_start(ts: str | Column) -> Column:
    """First day of the calendar quarter of a timestamp or date."""
    return F.trunc(F.to_date(col(ts)), "quarter")


def time_of_day(ts: str | Column) -> Column:
    """The time of day as zero-padded ``HH:mm:ss`` text, comparable with stored opening hours."""
    return F.date_format(col(ts), "HH:mm:ss")


def quarter_bounds(year: int, quarter: int) -> tuple[dt.datetime, dt.datetime]:
    """Half-open [start, end) of a calendar quarter as naive datetimes."""
    start = dt.datetime(year, 3 * (quarter - 1) + 1, 1)
    end = dt.datetime(year + 1, 1, 1) if quarter == 4 else dt.datetime(year, 3 * quarter + 1, 1)
    return start, end


def ts_lit(value) -> Column:
    """A timestamp-without-zone literal from a datetime, date or text."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def in_range(ts: str | Column, start, end) -> Column:
    """start <= ts < end with literal bounds, so the filter reaches the parquet scan."""
    return (col(ts) >= ts_lit(start)) & (col(ts) < ts_lit(end))


def as_datetime(value) -> dt.datetime:
    """Normalise an ``as_of`` argument (datetime, date or ISO text) to a naive datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=None)


def fails(predicate: Column) -> Column:
    """True when a check's predicate is false; a null predicate passes, as table checks do."""
    return ~F.coalesce(predicate, F.lit(True))
