import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from terrasana.plans import daily, places, warehouse
from terrasana.sources.raw import RawTables
from terrasana.sources.store import TableStore
from terrasana.streaming import jobs
from terrasana.streaming.sinks import UpdateSink


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_warehouse_rerun_changes_nothing_and_references_agree(spark, small_dir, out_dir):
    store = TableStore(spark, os.path.join(out_dir, "wh"), warehouse.schemas.WAREHOUSE)
    raw = RawTables(spark, small_dir)
    first = {k: _rows(v) for k, v in warehouse.commit_warehouse(raw, store).items()}
    second = {k: _rows(v) for k, v in warehouse.commit_warehouse(raw, store, label="again").items()}
    assert first == second
    tables = warehouse.commit_warehouse(raw, store, label="third")
    weather_ids = {r.id for r in tables["weather"].collect()}
    state_ids = {r.id for r in tables["state"].collect()}
    assert len(weather_ids) == tables["weather"].count()
    assert {r.state_id for r in tables["weather"].collect()} <= state_ids
    for child in ("health", "elevation", "sun"):
        ids = [r.city_id for r in tables[child].collect()]
        assert len(ids) == len(set(ids)) and set(ids) <= weather_ids


def test_table_job_matches_warehouse_build(spark, small_dir):
    report = {r.table_name: r for r in warehouse.warehouse_build_job(spark, small_dir).collect()}
    assert report["state"].row_count == warehouse.state_table_job(spark, small_dir).count()
    assert report["sun"].row_count == warehouse.sun_table_job(spark, small_dir).count()


def _land_in_parts(src_dir, name, dest_root, parts):
    """Split a raw table into ``parts`` chunks of shuffled rows (late rows included)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    order = np.random.default_rng(11).permutation(table.num_rows)
    folder = os.path.join(dest_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    chunks = [table.take(order[i::parts]) for i in range(parts)]
    return folder, chunks


def _write_chunk(folder, i, chunk):
    pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))


def test_latest_places_stream_resumes_after_restart(spark, small_dir, out_dir):
    landing = os.path.join(out_dir, "landing")
    state = os.path.join(out_dir, "state")
    folder, chunks = _land_in_parts(small_dir, "place_records", landing, 3)
    _write_chunk(folder, 0, chunks[0])
    jobs.run_latest_places(spark, landing, state)
    for i in (1, 2):
        _write_chunk(folder, i, chunks[i])
    got = jobs.run_latest_places(spark, landing, state)
    raw = RawTables(spark, small_dir)
    want = places.latest_place_records(places.type_place_records(raw.place_records)).select(
        *got.columns)
    assert _rows(got) == _rows(want)


def test_sun_means_stream_equals_batch_means(spark, small_dir, out_dir):
    landing = os.path.join(out_dir, "landing")
    state = os.path.join(out_dir, "state")
    folder, chunks = _land_in_parts(small_dir, "daily_series", landing, 2)
    _write_chunk(folder, 0, chunks[0])
    jobs.run_sun_means(spark, landing, state)
    _write_chunk(folder, 1, chunks[1])
    got = jobs.run_sun_means(spark, landing, state)
    raw = RawTables(spark, small_dir)
    want = daily.series_means(raw.daily_series, None, keep_fetch_id=True).select(*got.columns)
    assert _rows(got) == _rows(want)


def test_elevation_stream_drops_repeats_across_restart(spark, small_dir, out_dir):
    landing = os.path.join(out_dir, "landing")
    state = os.path.join(out_dir, "state")
    folder, chunks = _land_in_parts(small_dir, "elevation_responses", landing, 2)
    _write_chunk(folder, 0, chunks[0])
    jobs.run_elevation_dedup(spark, landing, state)
    # The second file repeats every row of the first one: redelivery after a restart.
    _write_chunk(folder, 1, pa.concat_tables([chunks[1], chunks[0]]))
    got = {(r.stateabbr, r.placename): r for r in jobs.run_elevation_dedup(spark, landing, state).collect()}
    raw = pd.read_parquet(os.path.join(small_dir, "elevation_responses.parquet")).drop_duplicates("fetch_id")
    counts = raw.groupby(["stateabbr", "placename"]).size().to_dict()
    distinct = spark.read.parquet(os.path.join(state, "elevation_distinct"))
    assert distinct.count() == len(raw)
    assert distinct.select("fetch_id").distinct().count() == len(raw)
    for key, r in got.items():
        assert r.deliver_count == counts[key]


def test_elevation_job_returns_with_every_distinct_response(spark, small_dir, out_dir, monkeypatch):
    monkeypatch.setattr(jobs, "_run", lambda *args, **kwargs: None)  # the elevations per place are ready at once
    jobs.run_elevation_dedup(spark, small_dir, out_dir)
    distinct = spark.read.parquet(os.path.join(out_dir, "elevation_distinct"))
    raw = pd.read_parquet(os.path.join(small_dir, "elevation_responses.parquet"))
    assert sorted(r.fetch_id for r in distinct.collect()) == sorted(raw.fetch_id.unique())


def test_incremental_load_after_restart_equals_full_build(spark, small_dir, out_dir):
    from terrasana.streaming.warehouse_load import run_incremental_load
    landing = os.path.join(out_dir, "landing")
    state = os.path.join(out_dir, "state")
    names = ["place_records", "climate_normals", "daily_series", "elevation_responses"]
    staged = {n: _land_in_parts(small_dir, n, landing, 2) for n in names}
    for n in names:
        _write_chunk(staged[n][0], 0, staged[n][1][0])
    os.symlink(os.path.join(small_dir, "name_overrides.parquet"),
               os.path.join(landing, "name_overrides.parquet"))
    run_incremental_load(spark, landing, state)
    for n in names:
        _write_chunk(staged[n][0], 1, staged[n][1][1])
    got = run_incremental_load(spark, landing, state)
    store = TableStore(spark, os.path.join(out_dir, "full"), warehouse.schemas.WAREHOUSE)
    want = warehouse.commit_warehouse(RawTables(spark, small_dir), store)
    for name in warehouse.TABLES:
        assert got[name].count() == want[name].count(), name
    # Ids may differ; compare the rows by their natural keys.
    def cities(t):
        w = t["weather"].join(t["state"].withColumnRenamed("id", "state_id"), "state_id")
        return sorted((r.state_abbr, r.city_name, r.temp) for r in w.collect())
    assert cities(got) == cities(want)


def test_report_suite_manifest_counts_stored_reports(spark, small_dir, out_dir):
    from terrasana.plans import reports
    suite_dir = os.path.join(out_dir, "suite")
    manifest = {r.report: r.row_count
                for r in reports.report_suite_job(spark, small_dir, suite_dir).collect()}
    assert set(manifest) == set(reports.SUITE)
    for name, count in manifest.items():
        assert spark.read.parquet(os.path.join(suite_dir, name)).count() == count


def test_report_suite_writes_no_manifest_when_a_report_fails(spark, small_dir, out_dir,
                                                              monkeypatch):
    from terrasana.plans import reports

    def broken(tables):
        raise ValueError("report failed")

    monkeypatch.setitem(reports.SUITE, "broken_report", broken)
    suite_dir = os.path.join(out_dir, "suite")
    with pytest.raises(ValueError):
        reports.report_suite_job(spark, small_dir, suite_dir)
    assert not os.path.exists(os.path.join(suite_dir, "_manifest"))


def test_replayed_updates_change_nothing(spark, out_dir):
    schema = "k string, v int, keep boolean"
    frame = lambda *rows: spark.createDataFrame(list(rows), schema)
    sink = UpdateSink(TableStore(spark, out_dir), "t", ["k"], frame().schema, "keep")
    rows = lambda: sorted(map(tuple, sink.merge().collect()))
    assert rows() == []
    first, second = frame(("a", 1, True), ("b", 1, True)), frame(("a", 2, True), ("b", None, False), ("c", 5, True))
    sink(first, 0)
    assert rows() == [("a", 1), ("b", 1)]
    sink(second, 1)
    sink(second, 1)
    assert rows() == rows() == [("a", 2), ("c", 5)]
    sink(frame(("b", 7, True)), 2)
    assert rows() == [("a", 2), ("b", 7), ("c", 5)]


def test_single_files_stream_from_another_store(spark, small_dir, out_dir):
    """The tables are reached through an address that isn't a local path."""
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.streamed.link./tables", f"file://{os.path.realpath(small_dir)}")
    assert os.path.isfile(os.path.join(small_dir, "elevation_responses.parquet"))
    got = jobs.run_elevation_dedup(spark, "viewfs://streamed/tables", os.path.join(out_dir, "far"))
    want = jobs.run_elevation_dedup(spark, small_dir, os.path.join(out_dir, "near"))
    assert _rows(got) == _rows(want) != []
