import os
from collections import Counter

from terrasana import schemas
from terrasana.sources.snapshots import read_json_snapshot, split_json_snapshot


def test_missing_snapshot_reads_empty_with_schema(spark, out_dir):
    df = read_json_snapshot(spark, os.path.join(out_dir, "never-written"), schemas.ELEVATION_RESPONSES)
    assert df.count() == 0 and df.schema == schemas.ELEVATION_RESPONSES


def test_corrupt_lines_are_dropped(spark, out_dir):
    path = os.path.join(out_dir, "snap")
    os.makedirs(path)
    # Made-up snapshot lines: two good records, one cut off, one not JSON.
    with open(os.path.join(path, "part-0.json"), "w") as f:
        f.write('{"stateabbr": "AA", "placename": "X", "new_name": "X_AA"}\n')
        f.write('{"stateabbr": "BB", "placename": "Y", "new_name": null}\n')
        f.write('{"stateabbr": "CC", "placen\n')
        f.write("garbage\n")
    got = read_json_snapshot(spark, path, schemas.NAME_OVERRIDES).collect()
    assert sorted((r.stateabbr, r.placename, r.new_name) for r in got) == [
        ("AA", "X", "X_AA"), ("BB", "Y", None)]


def test_every_line_is_a_record_or_rejected(spark, out_dir):
    # Made-up lines: records with missing, further and null keys, then one kind of damage each.
    good = ['{"fetch_id": 1, "lat": 2.5}', ' {"fetch_id": 2, "other": [1]} ', '{"fetch_id": null}', "{}"]
    bad = {"": "empty", "  ": "empty", '{"fetch_id": 3': "not JSON", '{"fetch_id": 4} x': "not JSON", "[1]": "not an object", "7": "not an object",
           '{"fetch_id": "five"}': "wrong type", '{"lat": {"a": 1}}': "wrong type"}
    for name, lines in {"a": [*good, *bad], "b": [good[0], *list(bad)[:3]]}.items():
        with open(os.path.join(out_dir, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    records, rejected = split_json_snapshot(spark, out_dir, schemas.CLIMATE_NORMALS)
    assert records.schema == schemas.CLIMATE_NORMALS
    assert sorted(str((r.fetch_id, r.lat)) for r in records.collect()) == sorted(map(str, [(1, 2.5), (1, 2.5), (2, None), (None, None), (None, None)]))
    want = [("a", *b) for b in bad.items()] + [("b", line, bad[line]) for line in list(bad)[:3]]
    assert Counter((os.path.basename(r.file), r.line, r.reason) for r in rejected.collect()) == Counter(want)
