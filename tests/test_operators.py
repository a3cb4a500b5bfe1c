import random

import numpy as np
import pytest

from helpers import close
from terrasana.operators.bounded import keep_keys
from terrasana.operators.dedup import greedy_two_key_dedup
from terrasana.operators.fit import ols, pearson
from terrasana.operators.latest import earliest_per_key
from terrasana.operators.scaling import min_max_scale


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(60, 3))
    y = 2.0 + x @ np.array([1.5, -0.5, 0.25]) + rng.normal(scale=0.1, size=60)
    rows = [(float(a), float(b), float(c), float(d)) for (a, b, c), d in zip(x, y)]
    rows.append((None, 1.0, 1.0, 1.0))  # incomplete rows are skipped
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    got = {r.term: r for r in ols(df, "y", ["a", "b", "c"]).collect()}
    design = np.column_stack([np.ones(60), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ beta
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    for term, b in zip(["intercept", "a", "b", "c"], beta):
        assert close(got[term].coefficient, float(b), 1e-7)
        assert got[term].n == 60 and close(got[term].r2, float(r2), 1e-7)


def test_ols_singular_and_too_few_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.0, 5.0), (3.0, 6.0, 7.5)],
                               "a double, b double, y double")
    assert all(r.coefficient is None and r.r2 is None for r in ols(df, "y", ["a", "b"]).collect())
    few = df.limit(2)
    assert all(r.coefficient is None and r.n == 2 for r in ols(few, "y", ["a", "b"]).collect())


def test_pearson_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=40)
    y = 0.3 * x + rng.normal(size=40)
    rows = [("g", float(a), float(b)) for a, b in zip(x, y)] + [("flat", 1.0, 2.0), ("flat", 1.0, 3.0)]
    got = {r.g: r for r in pearson(spark.createDataFrame(rows, "g string, x double, y double"),
                                   "x", "y", ["g"]).collect()}
    assert close(got["g"].r, float(np.corrcoef(x, y)[0, 1]), 1e-9)
    assert got["flat"].r is None


def _sequential(rows):
    seen_a, seen_b, out = set(), set(), {}
    for order, a, b in sorted(rows):
        ok = a not in seen_a and b not in seen_b
        if ok:
            seen_a.add(a)
            seen_b.add(b)
        out[order] = ok
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_greedy_two_key_dedup_matches_sequential_rule(spark, seed):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice("abcdefg"), rnd.choice([1, 2, 3, 4, None])) for i in range(40)]
    df = spark.createDataFrame(rows, "o int, a string, b int")
    got = {r.o: r.accepted for r in greedy_two_key_dedup(df, "o", ["a"], ["b"]).collect()}
    assert got == _sequential(rows)


def test_long_chain_of_conflicts_is_decided_in_few_rounds(spark):
    """Each row shares one key with the row before it, so one round for each accepted row would never end in time."""
    rows = [(i, i // 2, (i + 1) // 2, 1) for i in range(10_000)] + [(20_000 + i, -1, i, 1) for i in range(50)]
    df = spark.createDataFrame(rows, "o int, x int, y int, a int").repartition(4)
    got = {r.o: r.accepted for r in greedy_two_key_dedup(df, "o", ["x"], ["y"]).collect()}
    assert got == _sequential([r[:3] for r in rows])


def test_min_max_scale_nulls_and_flat_columns(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 3.0, 5.0), ("c", None, 5.0), ("d", 2.0, None)],
                               "k string, x double, y double")
    got = {r.k: r for r in min_max_scale(df, ["x", "y"]).collect()}
    assert close(got["a"].x, 0.0) and close(got["b"].x, 1.0) and close(got["d"].x, 0.5)
    assert got["c"].x is None and got["a"].y is None


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_keep_keys_same_rows_broadcast_or_shuffled(spark, threshold):
    rows = spark.createDataFrame(
        [("CA", "A", 1), ("CA", "A", 2), ("CA", "B", 3), ("NY", "A", 4), (None, "A", 5), ("NY", None, 6)],
        "s string, p string, v int")
    keys = spark.createDataFrame([("CA", "A"), ("NY", "A"), ("NY", "A"), (None, None)], "s string, p string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        kept = keep_keys(rows, keys, ["s", "p"])
        assert sorted(r.v for r in kept.collect()) == [1, 2, 4]
        assert ("BroadcastExchange" in _plan(kept)) == (threshold != "-1")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_earliest_per_key(spark):
    rows = spark.createDataFrame([("a", 3, "x"), ("a", 1, None), ("b", 2, "y"), ("a", 2, "z")], "k string, o int, v string")
    assert {r.k: (r.o, r.v) for r in earliest_per_key(rows, ["k"], ["o"]).collect()} == {"a": (1, None), "b": (2, "y")}
