import os

import pandas as pd
import pytest
from pyspark.sql import Row

from helpers import close, largest_places, parse_decimal
from terrasana import schemas
from terrasana.plans import places
from terrasana.sources.outputs import read_keyed_documents


def _records(folder):
    return pd.read_parquet(os.path.join(folder, "place_records.parquet"))


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_largest_places_match_brute_force(spark, request, folder, out_dir):
    d = request.getfixturevalue(folder)
    got = places.largest_places_job(spark, d, out_dir).collect()
    got = sorted((r.stateabbr, r.placename, r.population, r.lat, r.lon, r.rank) for r in got)
    assert got == largest_places(_records(d))


def test_selected_points_round_trip(spark, small_dir, out_dir):
    selected = places.largest_places_job(spark, small_dir, out_dir)
    docs = read_keyed_documents(spark, "stateabbr", os.path.join(out_dir, "selected_points"))
    back = places.read_points(docs)
    want = sorted(selected.select("stateabbr", "placename", "rank", "lat", "lon").collect())
    assert sorted(back.collect()) == want


def test_keyed_documents_keep_odd_names(spark, out_dir):
    # Made-up places whose names need escaping in JSON.
    rows = [("AA", 'Quote "Town"', 1, 1.5, -2.25), ("AA", "Señora\\Back", 2, None, 3.0),
            ("BB", "Ünïcode ñ", 1, 0.1, None)]
    df = spark.createDataFrame(rows, "stateabbr string, placename string, rank int, lat double, lon double")
    path = os.path.join(out_dir, "points")
    from terrasana.sources.outputs import write_keyed_documents
    docs = write_keyed_documents(places.selected_points(df), "stateabbr", path)
    assert sorted(places.read_points(docs).collect()) == sorted(
        df.select("stateabbr", "placename", "rank", "lat", "lon").collect())


def test_health_measures_parse_text(spark):
    # Made-up extract records covering the text forms a measure can take.
    texts = [" 12.5 ", "", "abc", None, "1e1", "7", "-.5", "NaN", "1.2.3"]
    rows = [Row(record_seq=i, extract_threshold=2000, extracted_at=None, stateabbr="AA",
                placename=f"P{i}", placefips=f"{i:09d}", totalpopulation=str(5000 + i),
                geolocation=Row(type="Point", coordinates=[-90.0, 30.0 + i]), data_year="2020",
                depression_crudeprev=t, mhlth_crudeprev=t, sleep_crudeprev=t, lpa_crudeprev=t)
            for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schemas.PLACE_RECORDS)
    typed = {r.placename: r.depression for r in places.type_place_records(df).collect()}
    for i, t in enumerate(texts):
        assert close(typed[f"P{i}"], parse_decimal(t)), t


def test_population_ties_go_to_latitude_then_first_record(spark):
    # Made-up records: equal populations, one place revised later, one bad population.
    def rec(seq, name, pop, lat):
        return Row(record_seq=seq, extract_threshold=2000, extracted_at=None, stateabbr="ZZ",
                   placename=name, placefips="000000001", totalpopulation=pop,
                   geolocation=Row(type="Point", coordinates=[-100.0, lat]) if lat is not None else None,
                   data_year="2020", depression_crudeprev="1", mhlth_crudeprev="1",
                   sleep_crudeprev="1", lpa_crudeprev="1")
    rows = [rec(1, "A", "100", 10.0), rec(2, "B", "100", 20.0), rec(3, "C", "100", None),
            rec(4, "D", "100", 20.0), rec(5, "E", "90", 50.0), rec(6, "E", "110", 50.0),
            rec(7, "F", "x1", 60.0)]
    df = spark.createDataFrame(rows, schemas.PLACE_RECORDS)
    got = [(r.placename, r.rank) for r in places.select_largest_places(df).orderBy("rank").collect()]
    assert got == [("E", 1), ("B", 2), ("D", 3)]


def test_state_health_all_places_against_pandas(spark, odd_dir):
    recs = _records(odd_dir).sort_values("record_seq").groupby(["stateabbr", "placename"]).tail(1)
    recs = recs.assign(dep=recs.depression_crudeprev.map(parse_decimal))
    want = recs.groupby("stateabbr").agg(places=("placename", "size"), dep=("dep", "mean"))
    got = {r.stateabbr: r for r in places.state_health_all_places_job(spark, odd_dir).collect()}
    assert set(got) == set(want.index)
    for st, w in want.iterrows():
        assert got[st].places == w.places
        assert close(got[st].depression, None if pd.isna(w.dep) else float(w.dep))


def test_fetch_requests_coordinates_round_trip(spark, small_dir):
    from terrasana.plans.requests import build_requests
    selected = places.select_largest_places(spark.read.parquet(os.path.join(small_dir, "place_records.parquet")))
    coords = {(r.stateabbr, r.placename): (r.lat, r.lon) for r in selected.collect()}
    reqs = build_requests(selected).collect()
    assert len(reqs) == 3 * sum(1 for la, lo in coords.values() if la is not None and lo is not None)
    for r in reqs:
        la, lo = coords[(r.stateabbr, r.placename)]
        key = "lat" if r.service == "climate" else "latitude"
        assert float(r.params[key]) == la and len(r.params[key]) <= len(repr(la))
        assert len(r.params) == {"daily": 8, "climate": 2, "elevation": 2}[r.service]


def test_coordinate_text_small_values(spark):
    from terrasana.plans.requests import coordinate_text
    vals = [0.0001, -0.00012345, 1e-7, 30.0, -92.108946, 0.1 + 0.2]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r.t for r in df.select(coordinate_text(df.x).alias("t")).collect()]
    assert [float(t) for t in got] == vals and all("E" not in t for t in got)


def test_fetch_responses_keep_failures(spark):
    from terrasana.sources.fetch import fetch_responses

    # A made-up service: fails for one place, raises for another.
    def fake(service, params):
        if params.get("lat") == "2":
            return 500, None, "server error"
        if params.get("lat") == "3":
            raise TimeoutError("slow")
        return 200, '{"ok": true}', None

    reqs = spark.createDataFrame([("climate", "AA", f"P{i}", {"lat": str(i)}) for i in range(1, 5)],
                                 "service string, stateabbr string, placename string, params map<string,string>")
    got = {r.placename: r for r in fetch_responses(reqs, fake, 2).collect()}
    assert got["P1"].http_status == 200 and got["P1"].body == '{"ok": true}'
    assert got["P2"].http_status == 500 and got["P2"].error == "server error"
    assert got["P3"].http_status == 599 and "TimeoutError" in got["P3"].error
