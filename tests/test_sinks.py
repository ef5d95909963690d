"""CSV and JSON sinks keep every value, NULLs and awkward text included."""

import gzip
import json
import os

from loomstat.sources import sinks
from loomstat.sources.schemas import TRACKS

AWKWARD = [
    ("t1", "plain", "Artist", 5, "Album", "album", "2001", 2001, 1),
    ("t2", "", "", None, None, "single", "2001-05", 2001, 2),
    ("t3", None, 'say "hi", twice', 0, "a,b;c", "album", None, None, 48),
    ("t4", "tab\there", "new\nline", 100, "  padded  ", "compilation", "1999-12-31", 1999, 3),
    ("t5", "Beyoncé ✨ \U0001F3B5", "Δημήτρης", 7, "日本語", "album", "20", None, 4294967295),
]


def test_csv_round_trip_is_exact(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, TRACKS)
    path = str(tmp_path / "tracks")
    sinks.write_csv(df, path)
    sinks.write_csv(df, path)  # overwrite, not append
    back = sinks.read_csv(spark, path, TRACKS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_json_records_keep_nulls(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, TRACKS)
    path = str(tmp_path / "json")
    sinks.write_json_records(df, path)
    lines = []
    for name in os.listdir(path):
        if name.endswith(".json"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                lines += [json.loads(x) for x in fh if x.strip()]
    assert len(lines) == len(AWKWARD)
    t3 = next(x for x in lines if x["track_id"] == "t3")
    assert "track_name" in t3 and t3["track_name"] is None
    assert sorted(tuple(r) for r in sinks.read_json_records(spark, path, TRACKS).collect()) == \
        sorted(tuple(r) for r in df.collect())


def test_compressed_json_records_are_small_and_whole(spark, tmp_path):
    df = spark.range(5000).selectExpr("cast(id AS string) AS track_id", "cast(NULL AS string) AS track_name").coalesce(1)
    for compressed in (False, True):
        sinks.write_json_records(df, str(tmp_path / str(compressed)), compressed=compressed)
    (plain,), (packed,) = (list((tmp_path / name).glob("part-*")) for name in ("False", "True"))
    assert packed.stat().st_size < plain.stat().st_size / 5
    assert gzip.decompress(packed.read_bytes()) == plain.read_bytes()
    assert sinks.read_json_records(spark, str(tmp_path / "True"), df.schema).exceptAll(df).isEmpty()
