"""Comparable listings: the same as comparing all pairs, without meeting all of them."""

from __future__ import annotations

import math
import random
from datetime import datetime

from stay_analytics.operators.comparables import EARTH_RADIUS_M, comparable_listings

SCHEMA = "id bigint, last_scraped timestamp, price string, latitude double, longitude double, room_type string, accommodates int"


def listing(id, lat, lon, price="$50", room="Private room", size=2, day=1):
    return (id, datetime(2025, 3, day), price, lat, lon, room, size)


def metres(a, b):
    half = lambda x, y: math.sin((math.radians(y) - math.radians(x)) / 2) ** 2
    part = half(a[3], b[3]) + math.cos(math.radians(a[3])) * math.cos(math.radians(b[3])) * half(a[4], b[4])
    return math.floor(2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(part, 1))) + 0.5)


def all_pairs(latest, k):
    found = []
    for a in latest:
        others = [b for b in latest if b[0] != a[0] and None not in (a[5], b[2]) and b[5:] == a[5:]]
        nearest = sorted((metres(a, b), b[0], float(b[2].strip("$"))) for b in others)[:k]
        found += [(a[0], rank, id, distance, price) for rank, (distance, id, price) in enumerate(nearest, 1)]
    return sorted(found)


def joined_rows(node) -> int:
    """Rows that the joins below a plan node with a distance in their condition gave out."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return joined_rows(node.executedPlan())
    if name.endswith("QueryStage"):
        return joined_rows(node.plan())
    below = node.children()
    own = node.metrics().apply("numOutputRows").value() if "Join" in name and "comparable_id" in node.toString().split("\n")[0] else 0
    return own + sum(joined_rows(below.apply(i)) for i in range(below.size()))


def test_odd_places_equal_all_pairs(spark):
    dice = random.Random(5)
    rows = [listing(i, 52 + dice.gauss(0, 0.02), 4.9 + dice.gauss(0, 0.02)) for i in range(150)]
    rows += [listing(200 + i, 52.001, 4.901) for i in range(30)]  # one building
    rows += [listing(300 + i, 52.3 + i / 10, 5.5, price=None if i % 2 else "$70") for i in range(6)]  # far apart
    rows += [listing(400 + i, lat, lon) for i, (lat, lon) in enumerate([(0.0, 180.0), (0.0, -180.0), (90.0, 0.0), (-90.0, 10.0), (-52.0, -175.1)])]
    rows += [listing(500 + i, 52 + i / 1000, 4.9, room="Entire home/apt") for i in range(4)]  # fewer than k
    rows += [listing(600, 52.0, 4.9, size=9), listing(601, 52.0, 4.9, room=None), listing(602, 52.0, 4.9, room=None)]
    again = [listing(3, 10.0, 10.0, day=1), rows[5]]
    latest = [r if r[0] != 3 else listing(3, r[3], r[4], day=2) for r in rows]
    for k in (1, 10):
        got = comparable_listings(spark.createDataFrame(latest + again, SCHEMA), k)
        assert sorted(tuple(r) for r in got.collect()) == all_pairs(latest, k)
    assert comparable_listings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_listing_meets_dozens_not_hundreds(spark):
    dice = random.Random(6)
    rows = [listing(i, 52 + dice.random() / 5, 4.8 + dice.random() / 3) for i in range(4000)]
    nearest = comparable_listings(spark.createDataFrame(rows, SCHEMA))
    assert len(nearest.collect()) == 40_000
    assert 80_000 <= joined_rows(nearest._jdf.queryExecution().executedPlan()) < 100 * len(rows)
