"""Nearest other station that can serve a fuel.

Stations are points on the unit sphere in space, where neither the poles nor
the 180th meridian need care, and space is cut into cubes. Whatever lies
within one cube's width of a station is in its own cube or one that touches
it, so a join on cubes finds the nearest station if one is that close. The
stations that found none look again with wider cubes; the widest hold the
whole sphere. A dense region is settled with small cubes, where few stations meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.common import materialise

EARTH_RADIUS_KM = 6371.0
# Cube widths in parts of the sphere's radius, from about 12 km to all of it.
CUBE_WIDTHS = (1 / 512, 1 / 128, 1 / 32, 1 / 8, 1 / 2, 2.0)


def _metres(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in whole metres."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.sin((a - b) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin((F.radians(lon_a) - F.radians(lon_b)) / 2) ** 2
    return F.round(2 * EARTH_RADIUS_KM * 1000 * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).cast("long")


def _placed(stations: DataFrame) -> DataFrame:
    """Stations with valid coordinates, and their point in space."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return (stations.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
            .select("station_id", F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"),
                    F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)).alias("at")))


def _cube(point: Column, width: float, shift: tuple[int, int, int] = (0, 0, 0)) -> Column:
    return F.struct(*[(F.floor(point[i] / width) + shift[i]).alias(axis) for i, axis in enumerate("xyz")])


def nearest_fuel_alternative(stations: DataFrame, tanks: DataFrame) -> DataFrame:
    """(station_id, fuel_type_id, nearest_station_id, distance_km) where a station has a tank of a fuel but cannot serve it.

    A tank serves if it holds fuel and is not marked unavailable. Equal
    distances, in whole metres, go to the lowest station id; a station at the
    same coordinates is the same site. Both results are null if no other
    station serves the fuel. Stations without valid coordinates take no part.
    """
    serves = (F.col("current_quantity") > 0) & F.coalesce(F.col("is_available"), F.lit(True))
    pairs = (tanks.groupBy("station_id", "fuel_type_id").agg(F.max(F.coalesce(serves, F.lit(False))).alias("serves"))
             .join(_placed(stations), "station_id"))
    pairs = materialise(pairs)
    servers = pairs.where("serves").select("fuel_type_id", F.col("station_id").alias("nearest_station_id"),
                                           F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), F.col("at").alias("to"))
    asking = pairs.where(~F.col("serves")).drop("serves")
    around = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
    settled = []
    for width in CUBE_WIDTHS:
        near = asking.withColumn("cube", F.explode(F.array(*[_cube(F.col("at"), width, s) for s in around])))
        met = (near.join(servers.withColumn("cube", _cube(F.col("to"), width)), ["fuel_type_id", "cube"])
               .where((F.col("lat") != F.col("to_lat")) | (F.col("lon") != F.col("to_lon")))
               .withColumn("metres", _metres(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))))
        best = met.groupBy("station_id", "fuel_type_id").agg(F.min(F.struct("metres", "nearest_station_id")).alias("best"))
        # All stations this close are in the cubes looked at, those a rounding error further away included.
        reach = F.lit(2 * EARTH_RADIUS_KM * 1000) * F.asin(F.lit(min(width / 2, 1.0))) - 1
        sure = F.lit(True) if width == CUBE_WIDTHS[-1] else F.coalesce(F.col("best.metres") < reach, F.lit(False))
        looked = materialise(asking.join(best, ["station_id", "fuel_type_id"], "left").withColumn("sure", sure))
        settled.append(looked.where("sure").select("station_id", "fuel_type_id", "best.nearest_station_id",
                                                   (F.col("best.metres") / 1000).alias("distance_km")))
        asking = looked.where(~F.col("sure")).drop("best", "sure")
        if asking.isEmpty():
            break
    return reduce(DataFrame.unionByName, settled)


# The same result as an SQL statement (DuckDB dialect) that compares all pairs of stations.
NEAREST_FUEL_ALTERNATIVE_SQL = """
WITH t AS (SELECT station_id, fuel_type_id, bool_or(current_quantity > 0 AND coalesce(is_available, true)) AS serves
           FROM station_fuel GROUP BY ALL),
p AS (SELECT t.*, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon FROM t JOIN station USING (station_id)
      WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
d AS (SELECT a.station_id, a.fuel_type_id, b.station_id AS other,
             CAST(round(12742000 * asin(sqrt(least(1, sin(radians(a.lat - b.lat) / 2) ** 2
                  + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2)))) AS BIGINT) AS metres
      FROM p a LEFT JOIN p b ON b.fuel_type_id = a.fuel_type_id AND b.serves AND (a.lat <> b.lat OR a.lon <> b.lon)
      WHERE NOT a.serves)
SELECT station_id, fuel_type_id, other AS nearest_station_id, metres / 1000 AS distance_km
FROM d QUALIFY row_number() OVER (PARTITION BY station_id, fuel_type_id ORDER BY metres, other) = 1
"""
