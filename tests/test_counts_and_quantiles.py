"""Approximate statistics and hourly arrivals against plain Python over the same rows."""

from collections import defaultdict
from math import ceil

import pytest

from terrasana.plans import daily, places
from terrasana.plans.daily import usable_daily
from terrasana.sources.raw import RawTables
from terrasana.streaming import jobs


def at_share(values, share):
    return sorted(values)[max(0, ceil(share * len(values)) - 1)]


def test_distinct_places_and_median(spark, small_dir):
    codes, values = defaultdict(set), defaultdict(list)
    records = RawTables(spark, small_dir).place_records
    last = {}
    for r in sorted(places.type_place_records(records).collect(), key=lambda r: r.record_seq):
        codes[r.stateabbr].add(r.placefips)
        last[r.stateabbr, r.placename] = r.depression
    for (state, _), depression in last.items():
        if depression is not None:
            values[state].append(depression)
    got = {r.stateabbr: r.approx_places for r in places.approx_distinct_places_job(spark, small_dir).collect()}
    assert set(got) == set(codes)
    assert all(got[s] == pytest.approx(len(c - {None}), rel=0.05, abs=0.5) for s, c in codes.items())
    medians = {r.stateabbr: (r.n, r.median_depression) for r in places.approx_depression_median_job(spark, small_dir).collect()}
    assert medians == {s: (len(v), at_share(v, 0.5)) for s, v in values.items()}


def test_temperature_quantiles(spark, small_dir):
    last, values = {}, defaultdict(list)
    for r in sorted(usable_daily(RawTables(spark, small_dir).daily_series).collect(), key=lambda r: (r.fetched_at, r.fetch_id)):
        last[r.stateabbr, r.placename] = (r.daily.temperature_2m_mean or [])[:len(r.daily.time or [])]
    for (state, _), temperatures in last.items():
        values[state] += [t for t in temperatures if t is not None]
    got = {r.stateabbr: r for r in daily.approx_state_temperature_quantiles_job(spark, small_dir).collect()}
    assert set(got) == {s for s, v in values.items() if v}
    for state, r in got.items():
        assert r.n == len(values[state])
        assert (r.p10, r.p50, r.p90) == tuple(at_share(values[state], q) for q in (0.1, 0.5, 0.9))


def test_hourly_arrivals(spark, small_dir):
    raw, want = RawTables(spark, small_dir), defaultdict(lambda: [0, 0, set()])
    tables = {"climate": raw.climate_normals, "daily": raw.daily_series,
              "elevation": raw.elevation_responses.dropDuplicates(["fetch_id"])}
    for service, rows in tables.items():
        for r in rows.select("fetched_at", "http_status", "stateabbr", "placename").collect():
            found = want[service, r.fetched_at.replace(minute=0, second=0, microsecond=0)]
            found[0] += 1
            found[1] += r.http_status != 200
            found[2].add((r.stateabbr, r.placename))
    got = {(r.service, r.hour_start): (r.responses, r.failed, r.places)
           for r in jobs.response_arrivals_hourly_job(spark, small_dir).collect()}
    assert got == {k: (n, failed, len(found)) for k, (n, failed, found) in want.items()}
