import datetime as dt
import os

import numpy as np
import pandas as pd
from pyspark.sql import Row

from helpers import close
from terrasana import schemas
from terrasana.plans import climate, daily

WINTER = {11, 12, 1, 2, 3}


def _latest_usable(df, status_ok, payload):
    ok = df[(df.http_status == 200) & df[payload].notna()]
    return ok.sort_values(["fetched_at", "fetch_id"]).groupby(["stateabbr", "placename"]).tail(1)


def test_winter_means_all_places_match_brute_force(spark, odd_dir, out_dir):
    raw = pd.read_parquet(os.path.join(odd_dir, "climate_normals.parquet"))
    want = {}
    for r in _latest_usable(raw, 200, "result").itertuples(index=False):
        recs = [m for m in r.result if m["month"] in WINTER]
        fields = [("temp", "median"), ("pressure", "median"), ("humidity", "median"), ("clouds", "median")]
        if not recs or any(m[f] is None or m[f][g] is None for m in recs for f, g in fields):
            continue
        want[(r.stateabbr, r.placename)] = [np.mean([m[f][g] for m in recs]) for f, g in fields]
    got = climate.winter_climate_all_places_job(spark, odd_dir, out_dir).collect()
    assert {(g.stateabbr, g.placename) for g in got} == set(want)
    for g in got:
        w = want[(g.stateabbr, g.placename)]
        assert all(close(a, b) for a, b in zip(
            [g.temp_medium, g.pressure_medium, g.humidity_medium, g.clouds_medium], w))


def _climate_row(fid, months, status=200):
    # Made-up climate response: one record per given month, medians from the month number.
    result = None if months is None else [
        Row(month=m, temp=None if t is None else Row(median=t, mean=t, record_min=t, record_max=t),
            pressure=Row(median=1000.0 + m, mean=1000.0), humidity=Row(median=50.0, mean=50.0),
            clouds=Row(median=10.0 * m, mean=1.0))
        for m, t in months]
    return Row(fetch_id=fid, stateabbr="AA", placename=f"P{fid}", lat=1.0, lon=2.0,
               fetched_at=dt.datetime(2021, 1, 1, 0, 0, fid), http_status=status,
               error=None if status == 200 else "boom", result=result)


def test_climate_quarantine_reasons(spark):
    rows = [_climate_row(1, [(1, 270.0), (6, 290.0)]), _climate_row(2, None, 500),
            _climate_row(3, []), _climate_row(4, [(6, 290.0), (7, 291.0)]),
            _climate_row(5, [(12, None), (1, 270.0)])]
    df = spark.createDataFrame(rows, schemas.CLIMATE_NORMALS)
    got = {r.fetch_id: r.reason for r in climate.quarantine(df).collect()}
    assert got == {2: "failed", 3: "empty", 4: "no_winter", 5: "bad_record"}
    means = {r.placename: r for r in climate.winter_means(df, _no_overrides(spark)).collect()}
    assert set(means) == {"P1"}
    assert close(means["P1"].temp_medium, 270.0) and close(means["P1"].clouds_medium, 10.0)


def _no_overrides(spark):
    return spark.createDataFrame([], schemas.NAME_OVERRIDES)


def _daily_row(fid, days, temps, sunrise, sunset):
    # Made-up daily series: parallel arrays, some shorter than time or holding nulls.
    numeric = {v: temps for v in schemas.DAILY_NUMERIC}
    return Row(fetch_id=fid, stateabbr="AA", placename=f"D{fid}", latitude=1.0, longitude=2.0,
               timezone="America/Los_Angeles", fetched_at=dt.datetime(2021, 4, 1), http_status=200,
               error=None, daily={"time": days, "sunrise": sunrise, "sunset": sunset, **numeric})


def test_series_means_short_arrays_and_nulls(spark):
    days = ["2020-11-01", "2020-11-02", "2020-11-03"]
    rows = [
        _daily_row(1, days, [1.0, None, 4.0], ["2020-11-01T06:30", "2020-11-02T10:05", "2020-11-03T07:00"],
                   ["2020-11-01T17:00", "2020-11-02T18:00", "2020-11-03T17:30"]),
        _daily_row(2, days, [3.0, 5.0], ["2020-11-01T06:00"] * 3, ["2020-11-01T16:00"] * 3),
        _daily_row(3, [], [], [], []),
    ]
    df = spark.createDataFrame(rows, schemas.DAILY_SERIES)
    got = {r.placename: r for r in daily.series_means(df, None).collect()}
    assert set(got) == {"D1", "D2"}
    assert close(got["D1"].temp, 2.5)
    # Daylight from the whole HH:mm: 630, 475 and 630 minutes.
    assert close(got["D1"].sunlight_hours, round((630 + 475 + 630) / 3, 2))
    assert close(got["D2"].temp, 4.0) and close(got["D2"].sunlight_hours, 600.0)
    reasons = {r.fetch_id: r.reason for r in daily.quarantine(df).collect()}
    assert reasons == {1: "null_value", 2: "misaligned", 3: "empty"}


def test_daily_means_all_places_match_brute_force(spark, odd_dir, out_dir):
    raw = pd.read_parquet(os.path.join(odd_dir, "daily_series.parquet"))
    want = {}
    for r in _latest_usable(raw, 200, "daily").itertuples(index=False):
        d = r.daily
        n = len(d["time"])
        if n == 0:
            continue
        vals = [x for x in list(d["temperature_2m_mean"])[:n] if x is not None and not np.isnan(x)]
        light = []
        for a, b in zip(list(d["sunrise"])[:n], list(d["sunset"])[:n]):
            if a is None or b is None:
                continue
            light.append(int(b[-5:-3]) * 60 + int(b[-2:]) - int(a[-5:-3]) * 60 - int(a[-2:]))
        want[(r.stateabbr, r.placename)] = (np.mean(vals) if vals else None,
                                            np.mean(light) if light else None)
    got = daily.daily_sun_means_all_places_job(spark, odd_dir, out_dir).collect()
    assert {(g.stateabbr, g.placename) for g in got} == set(want)
    for g in got:
        t, s = want[(g.stateabbr, g.placename)]
        assert (g.temp is None) == (t is None) and (t is None or abs(g.temp - t) <= 0.005 + 1e-9)
        assert (g.sunlight_hours is None) == (s is None)
        assert s is None or abs(g.sunlight_hours - s) <= 0.005 + 1e-9
