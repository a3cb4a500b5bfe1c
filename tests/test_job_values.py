"""Jobs that follow the original order-dependent rules, and the capped load, against plain Python."""

import os

import numpy as np
import pandas as pd
import pytest

from helpers import close, largest_places
from terrasana.plans import climate, daily, reports, warehouse
from terrasana.sources.raw import RawTables

WINTER = {11, 12, 1, 2, 3}
FIELDS = ["temp", "pressure", "humidity", "clouds"]


def chosen_responses(folder, table, payload):
    """The last usable response of each of the largest places."""
    places = {r[:2] for r in largest_places(pd.read_parquet(os.path.join(folder, "place_records.parquet")))}
    rows = pd.read_parquet(os.path.join(folder, f"{table}.parquet"))
    rows = rows[(rows.http_status == 200) & rows[payload].notna()].sort_values(["fetched_at", "fetch_id"])
    return {(r.stateabbr, r.placename): getattr(r, payload) for r in rows.itertuples() if (r.stateabbr, r.placename) in places}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_prefix_means_stop_at_the_first_bad_record(spark, request, folder):
    folder = request.getfixturevalue(folder)
    want = {}
    for place, months in chosen_responses(folder, "climate_normals", "result").items():
        if not len(months) or months[0]["month"] not in WINTER:
            continue
        taken = []
        for r in months:
            if r["month"] is None or np.isnan(r["month"]):
                break
            if r["month"] in WINTER:
                medians = [r[f] and r[f]["median"] for f in FIELDS]
                if any(m is None for m in medians):
                    break
                taken.append(medians)
        if taken:
            want[place] = np.mean(taken, axis=0).tolist()
    got = {(r.stateabbr, r.placename): [r[f"{f}_medium"] for f in FIELDS] for r in climate.winter_mean_prefix_job(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    assert all(close(a, b) for place in want for a, b in zip(got[place], want[place]))


def test_reference_daylight_takes_one_hour_digit(spark, small_dir):
    want = {}
    for place, series in chosen_responses(small_dir, "daily_series", "daily").items():
        light = [(60 * int(b[-5:-3]) + int(b[-2:]) - 60 * int(a[-4]) - int(a[-2:]), 60 * int(b[-5:-3]) + int(b[-2:]) - 60 * int(a[-5:-3]) - int(a[-2:]))
                 for _, a, b in zip(series["time"], series["sunrise"], series["sunset"]) if a and b]
        if len(series["time"]):
            want[place] = np.mean(light, axis=0).tolist() if light else [None, None]
    got = {(r.stateabbr, r.placename): r for r in daily.daylight_reference_parse_job(spark, small_dir).collect()}
    assert got.keys() == want.keys() and want
    for place, (reference, right) in want.items():
        r = got[place]
        assert abs(r.sunlight_reference - reference) < 0.00501 and abs(r.sunlight_hours - right) < 0.00501
        assert close(r.difference, r.sunlight_reference - r.sunlight_hours)


def test_points_in_the_views_of_the_charts(spark, small_dir):
    tables = warehouse.build_tables(RawTables(spark, small_dir))
    bounds = {"sunlight": (580, 680), "radiation": (0, 20), "temperature": (20, 90), "elevation": (-100, 2000)}
    want = {}
    for kind, frame, columns in [
            ("state", reports.sun_by_state(tables), {"sunlight": "sunlight_hours", "radiation": "radiation"}),
            ("city", reports.sun_by_city(tables), {"sunlight": "sunlight_hours", "radiation": "radiation"}),
            ("city", reports.temperature_by_city(tables), {"temperature": "temperature"}),
            ("city", reports.elevation_by_city(tables), {"elevation": "elevation"})]:
        for r in frame.collect():
            for view, column in columns.items():
                x, (low, high) = r[column], bounds[view]
                seen = x is not None and r.depression is not None and low <= x <= high and 12 <= r.depression <= 30
                want[f"{kind}_{view}", r.state if kind == "state" else f"{r.state}/{r.city_name}"] = (x, r.depression, seen)
    got = {(r.chart, r.point): (r.x, r.y, r.in_view) for r in reports.scatter_viewport_job(spark, small_dir).collect()}
    assert got == want and {v[2] for v in want.values()} == {True, False}
