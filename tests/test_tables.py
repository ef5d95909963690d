"""Keyed snapshot tables: upsert, insert-or-ignore, constraint reports."""

from pyspark.sql import types as T

from loomstat.operators.tables import (
    TableSpec,
    TableStore,
    constraint_violations,
    insert_ignore,
    latest_per_key,
    upsert,
)
from loomstat.plans.music import ARTIST_GENRES, catalog_join, country_genre_counts

KV = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def test_upsert_last_batch_row_wins_and_absent_keys_stay(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b")], KV)
    batch = spark.createDataFrame([(2, "c", 1), (2, "d", 2), (3, "e", 3)], "k long, v string, seq int")
    latest = latest_per_key(batch, ["k"], ["seq"]).drop("seq")
    out = sorted(tuple(r) for r in upsert(stored, latest, ["k"]).collect())
    assert out == [(1, "a"), (2, "d"), (3, "e")]


def test_upsert_twice_changes_nothing(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b")], KV)
    batch = spark.createDataFrame([(2, "z"), (5, "y")], KV)
    once = upsert(stored, batch, ["k"])
    twice = upsert(once, batch, ["k"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_insert_ignore_appends_only_new_pairs(spark):
    schema = "a long, b long"
    stored = spark.createDataFrame([(1, 10), (2, 20)], schema)
    batch = spark.createDataFrame([(2, 20), (3, 30), (3, 30), (1, 11)], schema)
    out = insert_ignore(stored, batch, ["a", "b"])
    assert sorted(map(tuple, out.collect())) == [(1, 10), (1, 11), (2, 20), (3, 30)]
    again = insert_ignore(out, batch, ["a", "b"])
    assert again.count() == out.count()


def test_snapshots_keep_the_old_version_readable(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    spec = TableSpec("t", KV, key=["k"])
    store.create_if_absent(spec)
    assert store.read(spec).count() == 0
    store.write(spec, spark.createDataFrame([(1, "a")], KV))
    store.write(spec, spark.createDataFrame([(1, "a"), (2, "b")], KV))
    assert store.versions("t") == [0, 1, 2]
    assert store.read(spec).count() == 2
    assert store.read_before(spec, 2).count() == 1
    store.write_version(spec, spark.createDataFrame([(9, "x")], KV), 2)  # a retried write replaces itself
    assert [tuple(r) for r in store.read(spec).collect()] == [(9, "x")]


def test_constraint_violations_report(spark):
    parent = TableSpec("p", KV, key=["k"], lengths={"v": 3}, hashed_names=[("k", "v")])
    child = TableSpec("c", T.StructType([T.StructField("id", T.LongType()), T.StructField("k", T.LongType())]),
                      key=["id"], foreign_keys=[(["k"], "p", ["k"], True)])
    tables = {
        "p": spark.createDataFrame([(1, "abc"), (1, "ABC"), (2, None), (3, "long!")], KV),
        "c": spark.createDataFrame([(10, 1), (11, 7), (11, 3)], "id long, k long"),
    }
    names = {"p": spark.createDataFrame([(5, "an"), (5, "AN"), (6, "x"), (6, "y")], KV)}
    rows = {(r.table_name, r.rule, r.column_name): (r.violations, r.blocking)
            for r in constraint_violations(spark, tables, {"p": parent, "c": child}, name_sources=names).collect()}
    assert rows[("p", "primary_key", "k")] == (2, True)
    assert rows[("p", "not_null", "v")] == (1, True)
    assert rows[("p", "length", "v")] == (1, True)
    assert rows[("c", "primary_key", "id")] == (2, True)
    assert rows[("c", "foreign_key", "k")] == (1, True)
    assert rows[("p", "hash_collision", "k")] == (2, False)
    assert ("c", "not_null", "k") not in rows


def test_stored_pairs_grow_by_new_ones_alone(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "pairs"))
    pairs = spark.createDataFrame([(1, 2), (1, 3), (1, 2)], ARTIST_GENRES.schema)
    assert store.insert_new(ARTIST_GENRES, pairs).count() == 2
    files = set((tmp_path / "pairs").rglob("*.parquet"))
    more = pairs.unionByName(spark.createDataFrame([(4, 2)], ARTIST_GENRES.schema))
    assert sorted(map(tuple, store.insert_new(ARTIST_GENRES, more).collect())) == [(1, 2), (1, 3), (4, 2)]
    assert files <= set((tmp_path / "pairs").rglob("*.parquet"))
    assert store.insert_new(ARTIST_GENRES, more).count() == 3


def test_songs_are_counted_before_genres_and_countries_are_joined(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    tables = {
        "spotify_songs": table([("a", "x", 1), ("a", "x", 2), ("a", "y", 1), (None, "y", 1), (None, "y", 1), ("b", "z", 3), ("b", "z", None)],
                               "album_name string, track_name string, artist_id long"),
        "artists": table([(1, "N"), (2, "N"), (3, "M")], "artist_id long, artist_name string"),
        "artist_genres_mapping": table([(1, 1), (1, 2), (2, 2), (2, 9)], "artist_id long, genre_id long"),
        "genre_results": table([(1, "Rock"), (2, "Pop")], "genre_id long, fav_genre string"),
        "artist_country_mapping": table([(1, 1), (2, 1), (3, 2), (3, 1)], "artist_id long, country_id long"),
        "country": table([(1, "C"), (2, "D")], "country_id long, country string"),
    }
    want = catalog_join(tables).selectExpr("*", "struct(album_name, track_name, artist_name) AS song").groupBy("country", "fav_genre").agg(
        {"song": "collect_set", "artist_name": "collect_set"}).collect()
    got = {(r.country, r.fav_genre): (r.n_songs, r.n_artists) for r in country_genre_counts(tables).collect()}
    assert got == {(r[0], r[1]): (len(r["collect_set(song)"]), len(r["collect_set(artist_name)"])) for r in want}
    assert got["C", "Pop"] == (3, 1) and got[None, None] == (1, 0)
