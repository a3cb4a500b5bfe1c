"""Plain-Python versions of the rules, used as independent checks."""

import math
import re

import pandas as pd

DECIMAL = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
WHOLE = re.compile(r"^[+-]?[0-9]+$")


def parse_decimal(s):
    if s is None:
        return None
    t = s.strip()
    return float(t) if DECIMAL.match(t) else None


def parse_whole(s):
    if s is None:
        return None
    t = s.strip()
    return int(t) if WHOLE.match(t) else None


def point(geo):
    if geo is None or geo.get("coordinates") is None or len(geo["coordinates"]) < 2:
        return None, None
    c = geo["coordinates"]
    return c[1], c[0]


def latest_records(records: pd.DataFrame, require_population=False) -> dict:
    """Per (stateabbr, placename): the record with the greatest record_seq, and its first seq."""
    out = {}
    for r in records.sort_values("record_seq").itertuples(index=False):
        if require_population and parse_whole(r.totalpopulation) is None:
            continue
        key = (r.stateabbr, r.placename)
        first = out[key]["first_seq"] if key in out else r.record_seq
        out[key] = {"rec": r, "first_seq": first}
    return out


def largest_places(records: pd.DataFrame, k=3) -> list:
    latest = latest_records(records, require_population=True)
    by_state = {}
    for (st, name), v in latest.items():
        lat, lon = point(v["rec"].geolocation)
        by_state.setdefault(st, []).append(
            (parse_whole(v["rec"].totalpopulation), lat, lon, v["first_seq"], name))

    def sort_key(t):
        pop, lat, lon, first, _ = t
        return (-pop, lat is None, -(lat or 0.0), lon is None, -(lon or 0.0), first)

    rows = []
    for st, places in by_state.items():
        for rank, (pop, lat, lon, _, name) in enumerate(sorted(places, key=sort_key)[:k], 1):
            rows.append((st, name, pop, lat, lon, rank))
    return sorted(rows, key=lambda r: (r[0], r[1]))


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
