"""Values taken from other places, against plain Python over all places."""

import math
import random
from statistics import mean

import pytest

from terrasana.operators.nearest import nearest
from terrasana.plans import estimates
from terrasana.plans.daily import daily_sun_means_all_places_job
from terrasana.plans.places import latest_place_records, type_place_records
from terrasana.schemas import SUN_MEASURES
from terrasana.sources.raw import RawTables


def km(a, b):
    (p, x), (q, y) = (map(math.radians, c) for c in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_nearest_over_the_whole_sphere(spark):
    rnd = random.Random(3)
    spot = lambda: (rnd.choice([90.0, -90.0, rnd.uniform(-90, 90), 40 + rnd.random()]),
                    rnd.choice([180.0, -180.0, rnd.uniform(-180, 180), 10 + rnd.random()]))
    points, donors = ([(f"{i:03d}", *spot()) for i in range(n)] for n in (150, 60))
    donors += [("!first", *donors[0][1:]), ("none", None, 1.0)]
    schema = "name string, lat double, lon double"
    got = {r.name: r for r in nearest(spark.createDataFrame(points, schema), spark.createDataFrame(donors, schema),
                                      ["name"]).collect()}
    assert len(got) == len(points)
    for name, *at in points:
        distance = {n: km(at, c) for n, *c in donors if c[0] is not None}
        assert got[name].distance_km == pytest.approx(min(distance.values()), abs=1e-6)
        assert distance[got[name].donor.name] == pytest.approx(min(distance.values()), abs=1e-6)
    assert "000" not in {r.donor.name for r in got.values()}  # "!first" is as near and comes first


def test_nearest_weather_of_all_places(spark, small_dir):
    records = RawTables(spark, small_dir).place_records
    places = {(r.stateabbr, r.placename): (r.lat, r.lon) for r in latest_place_records(type_place_records(records)).collect()}
    means = {(r.stateabbr, r.placename): r for r in daily_sun_means_all_places_job(spark, small_dir).collect()}
    got = {(r.stateabbr, r.placename): r for r in estimates.nearest_weather_fill_job(spark, small_dir).collect()}
    located = {k for k, c in places.items() if None not in c}
    assert set(got) == located - set(means) and got
    for place, r in got.items():
        least = min(km(places[place], places[d]) for d in located & set(means))
        assert r.distance_km == pytest.approx(least, abs=1e-6)
        assert [r[m] for m in SUN_MEASURES] == [means[r.from_state, r.from_place][m] for m in SUN_MEASURES]


def test_depression_estimates(spark, small_dir):
    rows = estimates.depression_estimates_job(spark, small_dir).collect()
    assert len(rows) == len({(r.stateabbr, r.placename) for r in rows})
    known = [r for r in rows if r.depression is not None]
    for r in rows:
        others = [o for o in known if o is not r]
        near = [o.depression for o in others if o.stateabbr == r.stateabbr]
        assert r.estimate == pytest.approx(mean(near or [o.depression for o in others]))
