"""Calculations along a global order, with rows and groups that cross partitions, against plain Python."""

import random
from itertools import groupby, zip_longest

import pytest
from pyspark.sql import functions as F

from helpers import close
from terrasana.operators import ordered
from terrasana.plans import daily
from terrasana.sources.raw import RawTables


@pytest.fixture(scope="module")
def rows():
    random.seed(11)
    return [(random.choice("aaaaaaab"), random.randint(0, 400), random.choice([None, None, float(i)]), i) for i in range(500)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "g string, t int, v double, i int").coalesce(1)


def test_positions_are_gapless_and_keep_ties_in_source_order(spark, rows):
    got = ordered.number_rows(frame(spark, rows), [F.col("t").desc()], "p", start=10, partitions=7)
    assert got.columns == ["g", "t", "v", "i", "p"]
    want = sorted(rows, key=lambda r: -r[1])
    assert [tuple(r)[:4] for r in sorted(got.collect(), key=lambda r: r.p)] == want
    assert sorted(r.p for r in got.collect()) == list(range(10, 510))
    assert ordered.number_rows(frame(spark, rows).limit(0), [F.col("t")]).count() == 0


def test_totals_of_earlier_rows(spark, rows):
    got = ordered.total_before(frame(spark, rows), [F.col("i")], "t", partitions=7).orderBy("i").collect()
    assert [r.before for r in got] == [sum(r[1] for r in rows[:i]) for i in range(len(rows))]
    assert ordered.total_before(frame(spark, rows).limit(0), [F.col("i")], "t").count() == 0


def test_values_are_carried_over_partitions(spark, rows):
    for sparse in (rows, [(g, t, v if i == 250 else None, i) for g, t, v, i in rows]):
        got = ordered.fill_forward(frame(spark, sparse), [F.col("i")], ["v", "g"], partitions=9).orderBy("i").collect()
        last = None
        for r, (g, t, v, i) in zip(got, sparse, strict=True):
            last = (v, g) if v is not None else last
            assert (r.v, r.g, r.t, r.i) == (*(last or (None, g)), t, i)


def test_running_means_of_groups_that_cross_partitions(spark, rows):
    got = ordered.running_mean(frame(spark, rows), ["g"], [F.col("t"), F.col("i")], "v", partitions=9)
    found = {r.i: r.running_mean for r in got.collect()}
    assert len(found) == 500
    for _, members in groupby(sorted(rows, key=lambda r: (r[0], r[1], r[3])), key=lambda r: r[0]):
        seen = []
        for _, _, v, i in members:
            seen += [] if v is None else [v]
            assert close(found[i], sum(seen) / len(seen), 1e-9) if seen else found[i] is None


def test_running_means_keep_the_number_of_partitions_asked_for(spark, rows):
    got = ordered.running_mean(frame(spark, rows), ["g"], [F.col("t"), F.col("i")], "v", partitions=40)
    assert got.rdd.getNumPartitions() >= 30  # small partitions aren't joined, so a task sorts no more rows


def test_tasks_of_temperature_to_date_grow_in_number(spark, small_dir, monkeypatch):
    series = RawTables(spark, small_dir).daily_series
    monkeypatch.setattr(daily, "DAYS_PER_TASK", 200)
    assert daily.temperature_to_date(series).rdd.getNumPartitions() >= 20
    none = daily.temperature_to_date(series.limit(0))
    assert none.count() == 0 and none.columns == ["stateabbr", "placename", "day", "temperature", "temperature_to_date"]


def test_temperature_to_date_against_plain_python(spark, small_dir):
    series = RawTables(spark, small_dir).daily_series
    latest = {}
    for r in series.collect():
        if r.http_status == 200 and r.daily is not None:
            key = (r.stateabbr, r.placename)
            latest[key] = max(latest.get(key, r), r, key=lambda x: (x.fetched_at, x.fetch_id))
    got = {(r.stateabbr, r.placename, str(r.day)): r for r in daily.temperature_to_date(series).collect()}
    assert len(got) == sum(len(r.daily.time) for r in latest.values())
    for key, r in latest.items():
        seen = []
        for day, value in zip_longest(r.daily.time, (r.daily.temperature_2m_mean or [])[:len(r.daily.time)]):
            seen += [] if value is None else [value]
            found = got[*key, day]
            assert found.temperature == value
            assert close(found.temperature_to_date, sum(seen) / len(seen), 1e-9) if seen else found.temperature_to_date is None
