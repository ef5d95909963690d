"""Column functions on small hand-made rows with known answers."""

import math

import pytest
from pyspark.sql import functions as F

from loomstat.functions import correlation_strength, name_hash, split_items, year_prefix
from loomstat.plans.music_sql import name_hash_sql
from oracle import duckdb_rows

HASH_CASES = [
    (None, 48), ("0", 48), ("", 0), ("Rock", 3506021), ("ROCK", 3506021), ("Pop", 111185),
    ("Hip hop", 921654328), ("United States", 2379621279), ("Beyoncé", 4082720923),
    ("\U0001F3B5", 127925), ("an", 3117), ("c0", 3117),
]


def test_name_hash_known_values(spark):
    df = spark.createDataFrame([(s,) for s, _ in HASH_CASES], "s string")
    got = [r[0] for r in df.select(name_hash("s")).collect()]
    assert got == [h for _, h in HASH_CASES]


def test_name_hash_matches_duckdb(tmp_path):
    values = ", ".join("(NULL)" if s is None else "('" + s.replace("'", "''") + "')" for s, _ in HASH_CASES)
    _, rows = duckdb_rows(f"SELECT {name_hash_sql('s')} FROM (VALUES {values}) t(s)", str(tmp_path))
    assert [r[0] for r in rows] == [h for _, h in HASH_CASES]


def test_name_hash_long_text_stays_32_bit(spark):
    text = "x" * 20000 + "é" * 100
    h = spark.createDataFrame([(text,)], "s string").select(name_hash("s")).first()[0]
    expect = 0
    for ch in text.lower():
        expect = (31 * expect + ord(ch)) % 2 ** 32
    assert h == expect


def test_year_prefix(spark):
    df = spark.createDataFrame([("2012",), ("2012-05",), ("2012-05-17",), ("201",), (None,), ("abcd-01",)], "d string")
    assert [r[0] for r in df.select(year_prefix("d")).collect()] == [2012, 2012, 2012, None, None, None]


def test_split_items_keeps_one_row_for_missing_list(spark):
    df = spark.createDataFrame([(1, "rock; pop"), (2, None)], "k int, s string")
    rows = df.select("k", F.explode_outer(split_items("s")).alias("v")).collect()
    assert sorted((r.k, r.v) for r in rows if r.v) == [(1, "pop"), (1, "rock")]
    assert [r.v for r in rows if r.k == 2] == [None]


@pytest.mark.parametrize("r,label", [
    (0.0, "very weak"), (0.159, "very weak"), (0.16, "weak"), (-0.29, "low"), (0.489, "low"),
    (0.49, "moderate"), (0.69, "strong"), (-0.8899, "strong"), (0.89, "very strong"), (1.0, "very strong"),
    (None, None),
])
def test_correlation_strength_cut_points(spark, r, label):
    df = spark.createDataFrame([(r,)], "r double")
    assert df.select(correlation_strength(F.col("r"))).first()[0] == label
