"""Answers of the services parsed into raw tables and loaded; bodies in this file are made up for the tests."""

import json
from collections import defaultdict

from terrasana import schemas
from terrasana.plans import matching, refresh
from terrasana.plans.places import MEASURE_FIELDS


def loads(body, kind):
    try:
        value = json.loads(body or "")
    except ValueError:
        return None
    return value if isinstance(value, kind) else None


def test_pages_against_plain_python(spark, small_dir):
    last = {}
    for p in sorted(refresh.recorded_pages(spark, small_dir).collect(), key=lambda p: p.response_id):
        places = loads(p.body, list) if p.http_status == 200 else None
        if places is not None:
            last[p.extract_threshold, p.page_no] = places
    want = [(t, x["stateabbr"], x["placename"], x.get("totalpopulation"), x.get("depression_crudeprev"))
            for (t, n), places in sorted(last.items(), key=lambda item: item[0][1]) for x in places]
    got = refresh.health_extract_fetch_job(spark, small_dir)
    assert got.schema.names == schemas.PLACE_RECORDS.names
    assert [(r.extract_threshold, r.stateabbr, r.placename, r.totalpopulation, r.depression_crudeprev)
            for r in got.orderBy("record_seq").collect()] == want and want


def test_answers_against_plain_python(spark, small_dir):
    recorded = {r.response_id: r for r in refresh.recorded_answers(spark, small_dir).collect()}
    jobs = {"climate": (refresh.climate_normals_fetch_job, "result"), "daily": (refresh.daily_series_fetch_job, "daily"),
            "elevation": (refresh.elevation_fetch_job, "elevation")}
    for service, (job, field) in jobs.items():
        got = job(spark, small_dir).collect()
        assert got and any(r.error is None for r in got), service
        for r in got:
            answer = recorded.get(r.fetch_id)
            value = loads(answer.body, dict) if answer and answer.http_status == 200 else None
            value = (value or {}).get(field)
            data = r.response.elevation if service == "elevation" and r.response else r[-1]
            assert (value is None) == (data is None) == (r.error is not None), r
            if value is not None:
                assert len(data["time"] if service == "daily" else data) == len(value["time"] if service == "daily" else value)


def test_odd_bodies_lose_only_their_own_data(spark):
    place = '{"stateabbr":"AA","placename":"Caf\\u00e9","totalpopulation":"5"}'
    bodies = [f"[{place}]", f"[{place}] and more", f"[{place}", "", None, '{"error":true}', "<html>", "[]", f" [null,{place}]"]
    rows = [(i, 1, i, None, 200, body) for i, body in enumerate(bodies)] + [(50, 1, 0, None, 500, "[]"), (51, 1, 0, None, 200, "[")]
    got = refresh.parse_pages(spark.createDataFrame(rows, refresh.PAGES)).collect()
    pages = defaultdict(list)
    for r in got:
        pages[r.record_seq >> 20].append(r.placename)
    assert pages == {0: ["Café"], 8: ["Café"]}


def test_second_refresh_uses_saved_answers(spark, small_dir, out_dir):
    first = refresh.refresh_from_services_job(spark, small_dir, out_dir)
    rows = sorted(map(tuple, first.collect()))
    store = refresh.TableStore(spark, out_dir, schemas.WAREHOUSE)
    nothing = [spark.createDataFrame([], s) for s in (refresh.PAGES, refresh.ANSWERS)]
    again = refresh.refresh(*nothing, refresh.RawTables(spark, small_dir).name_overrides, store)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(rows, key=str) and rows


def test_extract_changes_against_plain_python(spark, small_dir):
    """Whole answers only, as a damaged one could hide a difference in this comparison too."""
    last = {}
    for p in sorted(refresh.recorded_pages(spark, small_dir).collect(), key=lambda p: (p.received_at, p.response_id)):
        places = loads(p.body, list) if p.http_status == 200 else None
        if places is not None:
            last[p.extract_threshold, p.page_no] = places
    number = lambda text, kind: kind(text) if text and text.strip() else None

    def values(r):
        point = ((r.get("geolocation") or {}).get("coordinates") or [])[:2]
        lon, lat = point if len(point) == 2 else (None, None)
        return {"population": number(r.get("totalpopulation"), int), "lat": lat, "lon": lon,
                **{name: number(r.get(field), float) for name, field in MEASURE_FIELDS.items()}}

    new = {(r["stateabbr"], r["placename"]): values(r) for _, places in sorted(last.items()) for r in places}
    records = refresh.RawTables(spark, small_dir).place_records
    old = {(r.stateabbr, r.placename): values(r.asDict(recursive=True)) for r in records.orderBy("record_seq").collect()}
    assert {(r.stateabbr, r.placename): tuple(r)[2:] for r in matching.extract_refresh_changes_job(spark, small_dir).collect()} == differences(old, new)
    # Leave some places out on either side.
    fewer = "placename NOT LIKE '{}%'"
    answers = refresh.parse_pages(refresh.recorded_pages(spark, small_dir), last_by=["received_at", "response_id"])
    got = matching.extract_changes(records.where(fewer.format("V")), answers.where(fewer.format("F")))
    want = differences({k: v for k, v in old.items() if k[1][0] != "V"}, {k: v for k, v in new.items() if k[1][0] != "F"})
    assert {(r.stateabbr, r.placename): tuple(r)[2:] for r in got.collect()} == want
    assert {v[0] for v in want.values()} == {"new", "not_returned", "changed"}


def differences(old, new):
    want = {}
    for key in old.keys() | new.keys():
        a, b = old.get(key), new.get(key)
        if a != b:
            kind = "new" if a is None else "not_returned" if b is None else "changed"
            fields = sorted(f for f in a if a[f] != b[f]) if kind == "changed" else None
            want[key] = (kind, fields, *[side and side[f] for f in ("population", "depression") for side in (a, b)])
    return want
