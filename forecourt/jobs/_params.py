"""Defaults that jobs derive from the data when a parameter is not given."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def now() -> dt.datetime:
    """The run time, the default ``as_of`` of time-relative jobs."""
    return dt.datetime.now().replace(microsecond=0)


def busiest_station(sales: DataFrame) -> int | None:
    """The station with the most sale rows, lowest id on ties (one aggregated row reaches the driver)."""
    row = (sales.groupBy("station_id").count()
           .orderBy(F.desc("count"), "station_id").limit(1).first())
    return None if row is None else row["station_id"]


def station_place(stations: DataFrame, station_id: int | None) -> tuple[str | None, str | None, str | None]:
    row = (stations.where(F.col("station_id") == F.lit(station_id))
           .select("city", "state_province", "country").first()) if station_id is not None else None
    return (None, None, None) if row is None else (row["city"], row["state_province"], row["country"])
