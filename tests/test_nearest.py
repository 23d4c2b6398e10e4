"""Nearest station that serves a fuel, against all pairs of stations."""

from __future__ import annotations

import math
import random

from forecourt.plans.nearest import nearest_fuel_alternative


def metres(a: tuple[float, float], b: tuple[float, float]) -> int:
    p, q = math.radians(a[0]), math.radians(b[0])
    half = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(a[1] - b[1]) / 2) ** 2
    return round(2 * 6371000 * math.asin(math.sqrt(min(1, half))))


def test_equals_all_pairs_across_the_poles_and_the_180th_meridian(spark):
    draw = random.Random(4)
    places = {i: (draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(60)}
    places |= {100 + i: (draw.choice([-1, 1]) * draw.uniform(89.7, 90), draw.uniform(-180, 180)) for i in range(20)}
    places |= {200 + i: (draw.uniform(-0.2, 0.2), draw.choice([-1, 1]) * draw.uniform(179.8, 180)) for i in range(30)}
    places |= {300 + i: (48 + i % 6 / 1000, 11 + i // 6 / 1000) for i in range(30)}
    places |= {400: places[300], 401: (91.0, 0.0), 402: (0.0, 181.0)}
    places = {i: (round(a, 6), round(b, 6)) for i, (a, b) in places.items()}
    tanks = [(i, fuel, draw.choice([0, 0, 5]), draw.choice([True, None, False])) for i in [*places, 999] for fuel in (1, 2)]
    tanks += [(0, 3, 0, True), (300, 4, 0, True), (400, 4, 9, True)]
    got = nearest_fuel_alternative(
        spark.createDataFrame([(i, *p) for i, p in places.items()], "station_id long, latitude double, longitude double"),
        spark.createDataFrame(tanks, "station_id long, fuel_type_id long, current_quantity int, is_available boolean")).collect()
    valid = {i for i, (a, b) in places.items() if abs(a) <= 90 and abs(b) <= 180}
    serves = {(s, f) for s, f, litres, on in tanks if litres > 0 and on is not False and s in valid}
    want = {}
    for s, f, *_ in tanks:
        if s in valid and (s, f) not in serves:
            near = min(((metres(places[s], places[o]), o) for o, g in serves if g == f and places[o] != places[s]), default=None)
            want[s, f] = near and (near[1], near[0] / 1000)
    found = {(r.station_id, r.fuel_type_id): None if r.nearest_station_id is None else (r.nearest_station_id, r.distance_km) for r in got}
    assert found == want
    assert want[0, 3] is None and want[300, 4] is None
