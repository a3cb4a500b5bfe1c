"""Rows that the sample tables lack; all are made up for these tests."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from terrasana import schemas
from terrasana.operators.fit import pearson
from terrasana.plans import climate, daily, reports, warehouse
from terrasana.sources.raw import RawTables, read_raw
from terrasana.streaming import warehouse_load


def test_response_without_month_or_winter_record_is_rejected(spark):
    month = {"month": None, "temp": None, "pressure": None, "humidity": None, "clouds": None}
    row = {f: None for f in schemas.RAW["climate_normals"].fieldNames()} | {
        "fetch_id": 1, "http_status": 200, "result": [month, month | {"month": 7}]}
    responses = spark.createDataFrame([row], schemas.RAW["climate_normals"])
    assert responses.select(climate.winter_reject_reason(responses)).first()[0] == "no_winter"


def test_correlation_keeps_groups_without_pairs(spark):
    rows = [("a", 1.0, 2.0), ("a", 2.0, 4.0), ("a", None, 9.0), ("b", None, 1.0), ("b", 1.0, None)]
    got = pearson(spark.createDataFrame(rows, "g string, x double, y double"), "x", "y", ["g"]).collect()
    assert {r.g: (r.n, r.r and round(r.r, 9)) for r in got} == {"a": (2, 1.0), "b": (0, None)}


def test_text_report_keeps_long_values(spark):
    names = [f"{m}_{k}" for m in reports.RADAR_AXES for k in ("raw", "text")]
    row = spark.range(1).select(F.lit("A long state name").alias("state"),
                                *[(F.lit(1234567890123.5) if n.endswith("raw") else F.lit("0.500")).alias(n) for n in names])
    line = reports.fixed_width_lines(row).first()[0]
    assert line.startswith("A long state name ") and line.count("1234567890123.500") == len(reports.RADAR_AXES)


def test_longest_freezes_against_plain_python(spark, small_dir):
    raw = RawTables(spark, small_dir)
    got = {(r.stateabbr, r.placename): r for r in daily.longest_freezes(raw.daily_series, raw.place_records).collect()}
    latest = {}
    for r in raw.daily_series.collect():
        key = (r.stateabbr, r.placename)
        if r.http_status == 200 and r.daily is not None:
            latest[key] = max(latest.get(key, r), r, key=lambda x: (x.fetched_at, x.fetch_id))
    latest = {k: r for k, r in latest.items() if r.daily.time}
    assert set(got) == set(latest)
    for key, r in latest.items():
        cold = {datetime.date.fromisoformat(d) for d, v in zip(r.daily.time, r.daily.temperature_2m_mean or [])
                if v is not None and v < 32}
        best = (0, None)
        for start in sorted(d for d in cold if d - datetime.timedelta(1) not in cold):
            length = 0
            while start + datetime.timedelta(length) in cold:
                length += 1
            best = max(best, (length, start), key=lambda b: b[0])
        assert (got[key].freezing_days, got[key].longest_spell, got[key].spell_start) == (len(cold), *best), key


@pytest.mark.parametrize("last", ["state", "sun"])
def test_load_stopped_between_commits_is_completed(spark, small_dir, out_dir, monkeypatch, last):
    names = warehouse_load.STREAMED
    batch = warehouse_load.summary_rows({n: read_raw(spark, small_dir, n) for n in names})
    sink = warehouse_load.WarehouseBatchSink(spark, os.path.join(out_dir, "load"), read_raw(spark, small_dir, "name_overrides"))
    commit = sink.store.commit

    def stopped(name, df, label=""):
        if name in warehouse.TABLES[warehouse.TABLES.index(last) + 1:] or (last == "sun" and name in ("health", "finished")):
            raise RuntimeError("stopped")
        return commit(name, df, label)

    monkeypatch.setattr(sink.store, "commit", stopped)
    with pytest.raises(RuntimeError):
        sink(batch, 0)
    again = warehouse_load.WarehouseBatchSink(spark, os.path.join(out_dir, "load"), sink.overrides)
    again(batch, 0)
    want = warehouse.build_tables(RawTables(spark, small_dir))
    for name in warehouse.TABLES:
        assert again.store.read(name).count() == want[name].count() > 0, name


def test_namesakes_within_a_state_keep_their_own_rows(spark, small_dir):
    """One selected place is renamed to another of its state; each city still has one row with its own values."""
    raw = RawTables(spark, small_dir)
    plain = reports.city_profiles(warehouse.build_tables(raw)).where("elevation IS NOT NULL AND rad IS NOT NULL")
    cities = {}
    for r in plain.orderBy("city_id").collect():
        cities.setdefault(r.state, []).append(r)
    state, (one, other) = next((s, rows[:2]) for s, rows in cities.items() if len(rows) > 1)
    taken = spark.createDataFrame([(state, other.city_name, one.city_name)], schemas.NAME_OVERRIDES)
    frames = {name: getattr(raw, name) for name in schemas.RAW} | {"name_overrides": raw.name_overrides.union(taken)}
    tables = warehouse.build_tables(RawTables.from_frames(spark, frames))
    before = warehouse.build_tables(raw)
    for name in ("health", "elevation", "sun"):
        rows = {r.city_id: r.asDict() for r in tables[name].collect()}
        assert len(rows) == tables[name].count() == before[name].count(), name
        was = {r.city_id: r.asDict() for r in before[name].collect()}
        assert rows[other.city_id] == was[other.city_id] | {"city_name": one.city_name}, name
        assert rows[one.city_id] == was[one.city_id], name


def test_micro_batch_reads_only_the_states_it_touches(spark, small_dir, out_dir):
    load = os.path.join(out_dir, "load")
    rows = {n: read_raw(spark, small_dir, n) for n in warehouse_load.STREAMED}
    sink = warehouse_load.WarehouseBatchSink(spark, load, read_raw(spark, small_dir, "name_overrides"))
    sink(warehouse_load.summary_rows(rows), 0)
    first = {n: {tuple(r) for r in sink.store.read(n).collect()} for n in warehouse.TABLES}
    state = rows["place_records"].first().stateabbr
    for folder in os.listdir(os.path.join(load, "summaries", "batch=0")):
        if folder.startswith("stateabbr=") and folder != f"stateabbr={state}":
            for file in os.listdir(os.path.join(load, "summaries", "batch=0", folder)):
                with open(os.path.join(load, "summaries", "batch=0", folder, file), "w") as f:
                    f.write("damaged for this test")  # reading it would fail
    # Made-up record: a new largest place of one state.
    top = rows["place_records"].where(F.col("stateabbr") == state).limit(1).withColumns({
        "placename": F.lit("Newest Town"), "totalpopulation": F.lit("99999999"), "record_seq": F.lit(1 << 40)})
    weather = rows["climate_normals"].where("http_status = 200 AND size(result) = 12").limit(1).withColumns({
        "placename": F.lit("Newest Town"), "stateabbr": F.lit(state), "fetch_id": F.lit(1 << 40)})
    nothing = {n: df.limit(0) for n, df in rows.items()}
    sink(warehouse_load.summary_rows(nothing | {"place_records": top, "climate_normals": weather}), 1)
    now = {n: {tuple(r) for r in sink.store.read(n).collect()} for n in warehouse.TABLES}
    assert now["state"] == first["state"]
    number = next(i for i, code in now["state"] if code == state)
    assert "Newest Town" in {r[1] for r in now["weather"]}
    for name in warehouse.TABLES[1:]:
        assert {r for r in now[name] if r[2] != number} == {r for r in first[name] if r[2] != number}, name
        assert len([r for r in now[name] if r[2] == number]) <= 3
