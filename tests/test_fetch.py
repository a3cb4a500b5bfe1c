"""Requests through the ledger against plain Python; bodies in this file are made up for the tests."""

import contextlib
import io
import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from terrasana.functions import is_json
from terrasana.plans import refresh, requests
from terrasana.sources import extract
from terrasana.sources.fetch import fetch_responses
from terrasana.sources.ledger import RequestLedger


def valid(body):
    try:
        json.loads(body if body is not None else "")
        return True
    except ValueError:
        return False


def test_json_is_one_whole_value(spark):
    bodies = ['{"a":1}', ' [1,2]\n', '"x"', "1", "null", "", "  ", None, '{"a":1} x', '{"a":1},"b":2', "1]", "[1]}", "1,2", "1} x",
              '{"a":1', "<html>", '[{"a":"\\u00e9"}]', "[1],[2]", '1]"', "{'a':1}"]
    got = spark.createDataFrame([(b,) for b in bodies], "b string").select("b", F.coalesce(is_json("b"), F.lit(False)).alias("ok"))
    assert {r.b: r.ok for r in got.collect()} == {b: valid(b) for b in bodies}


def test_fetch_against_plain_python(spark, small_dir, out_dir):
    recorded = defaultdict(list)
    for r in refresh.recorded_pages(spark, small_dir).collect():
        recorded["health", str(r.extract_threshold), str(r.page_no)].append(r)
    for r in refresh.recorded_answers(spark, small_dir).collect():
        recorded[r.service, r.latitude, r.longitude].append(r)
    got = requests.resumable_fetch_job(spark, small_dir, out_dir).collect()
    built = {(r.service, r.stateabbr, r.placename): r.params for r in requests.fetch_request_build_job(spark, small_dir).collect()}
    pages = {k for k in recorded if k[0] == "health"}
    assert len(got) == len(built) + len(pages) and {(r.service, r.scope, r.item) for r in got} == built.keys() | pages
    for r in got:
        if r.service == "health":
            assert r.params == {"$where": f"totalpopulation > {r.scope}"}
            key = (r.service, r.scope, r.item)
        else:
            assert r.params == built[r.service, r.scope, r.item]
            lat, lon = ("lat", "lon") if r.service == "climate" else ("latitude", "longitude")
            key = (r.service, float(r.params[lat]), float(r.params[lon]))
        tries = sorted(recorded[key], key=lambda x: (x.received_at, x.response_id))
        for n in (1, 2, 3):
            last = tries[min(n, len(tries)) - 1] if tries else None
            answered = bool(last) and last.http_status == 200 and valid(last.body)
            if answered:
                break
        assert (r.attempts, r.answered) == (n, answered), r
        assert (r.last_status, r.response_id) == ((last.http_status, last.response_id) if last else (None, None)), r
    again = requests.resumable_fetch_job(spark, small_dir, out_dir).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    log = spark.read.parquet(os.path.join(out_dir, "ledger"))
    assert log.count() == sum(r.attempts for r in got)  # the second run asked nothing


def test_stopped_run_asks_only_what_is_open(spark, out_dir):
    """A made-up service that fails for every third request, and a run that breaks off while asking."""
    wanted = spark.createDataFrame([("s", str(i), {"n": str(i)}) for i in range(40)], "service string, item string, params map<string,string>")

    def service(name, params):
        return (500, "down", None) if int(params["n"]) % 3 == 0 else (200, '{"n": 1}', None)

    asked, stop_after = Counter(), [3]

    def ask(due):
        if not stop_after[0]:
            raise RuntimeError("stopped")
        stop_after[0] -= 1
        asked.update(r["item"] for r in due.collect())
        return fetch_responses(due, service, 2)

    with pytest.raises(RuntimeError):
        RequestLedger(spark, out_dir + "/ledger", ["service", "item"], attempts=2, at_once=8).run(wanted, ask)
    before = Counter(asked)
    assert 0 < len(before) < 40
    stop_after[0] = 100
    got = {r["item"]: r for r in RequestLedger(spark, out_dir + "/ledger", ["service", "item"], attempts=2, at_once=8).run(wanted, ask).collect()}
    assert asked == {str(i): 2 if i % 3 == 0 else 1 for i in range(40)}
    assert all((r.attempts, r.answered) == ((2, False) if int(i) % 3 == 0 else (1, True)) for i, r in got.items()) and len(got) == 40


def test_threshold_reaches_the_source(spark, small_dir, out_dir, monkeypatch):
    pages = refresh.recorded_pages(spark, small_dir)
    records = refresh.parse_pages(pages).collect()
    for population in (5_000, 25_000, 10**9):
        threshold = max(t for t in {r.extract_threshold for r in records} if t <= population)
        want = [(r.stateabbr, r.placename, int(r.totalpopulation), r.depression_crudeprev) for r in records
                if r.extract_threshold == threshold and int(r.totalpopulation) > population]
        got = refresh.places_above(pages, population)
        assert sorted(map(str, map(tuple, got.select("stateabbr", "placename", "population", "depression_crudeprev").collect()))) == sorted(
            map(str, want))
    extract.save_pages(pages, out_dir + "/pages")
    plan = io.StringIO()

    def explained(df, path):
        with contextlib.redirect_stdout(plan):
            df.explain("formatted")
        return df

    monkeypatch.setattr(extract, "write_table", explained)
    rows = extract.ask_extracts(spark, out_dir + "/pages", (F.col("population") > 25_000) & (F.col("stateabbr") != "AA")).collect()
    assert "PushedFilters: [GreaterThan(population,25000)" in plan.getvalue()
    assert len(rows) == len([r for r in records if int(r.totalpopulation) > 25_000 and r.stateabbr != "AA"]) > 0
