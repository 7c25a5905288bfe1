"""The transport plan against the day's surpluses and shortages, and against a plain search for the closest pair."""

import math
from collections import defaultdict

import pandas as pd
import pytest

from landfall.plans import bikes
from landfall.plans.rebalancing import bike_rebalancing_plan, plan_day


def _km(a, b):
    (lat, lon), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    cosine = math.sin(lat) * math.sin(lat2) + math.cos(lat) * math.cos(lat2) * math.cos(lon - lon2)
    return 6371 * math.acos(min(1.0, cosine))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_plan_moves_what_it_can_as_closely_as_a_plain_search(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    places = {r.station_id: (r.latitude, r.longitude) for r in bikes.station_snapshot(spark, tables_dir).collect()}
    changes = defaultdict(dict)
    for r in bikes.station_daily_balance(spark, tables_dir).collect():
        if str(r.station_id) in places and r.arrivals != r.departures:
            changes[r.day][r.station_id] = r.arrivals - r.departures
    plan = defaultdict(list)
    for r in bike_rebalancing_plan(spark, tables_dir).collect():
        plan[r.day].append((r.from_station_id, r.to_station_id, r.bikes))
    cost = best = 0
    for day, change in changes.items():
        moved = defaultdict(int)
        for giver, taker, n in plan[day]:
            assert n >= 1 and change[giver] > 0 > change[taker]
            moved[giver] += n
            moved[taker] -= n
            cost += n * _km(places[str(giver)], places[str(taker)])
        assert all(abs(n) <= abs(change[s]) for s, n in moved.items())
        surplus, shortage = (sum(n * sign for n in change.values() if n * sign > 0) for sign in (1, -1))
        assert sum(n for *_, n in plan[day]) == min(surplus, shortage)
        left = dict(change)
        pairs = sorted((_km(places[str(a)], places[str(b)]), a, b) for a in change for b in change if change[a] > 0 > change[b])
        for km, a, b in pairs:
            n = min(left[a], -left[b])
            left[a], left[b], best = left[a] - n, left[b] + n, best + n * km
    assert 0 < cost <= 1.001 * best


def test_a_day_with_surpluses_only_has_no_moves():
    day = pd.DataFrame({"day": ["2016-08-01"] * 2, "station_id": [1, 2], "change": [3, 1], "latitude": [1.0, 2.0], "longitude": [0.0, 0.0]})
    assert plan_day(day).empty
