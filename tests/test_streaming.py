"""Streaming loads: restart from the checkpoint, late and repeated pages, batch independence."""

from pyspark.sql import functions as F

from conftest import data_dir
from loomstat.operators.tables import TableStore
from loomstat.plans import music
from loomstat.sources import landed
from loomstat.streaming import loads
from oracle import _norm


def rows(df):
    return sorted(tuple(_norm(v, 9) for v in r) for r in df.collect())


def test_playlist_stream_resumes_and_ignores_late_pages(spark, tmp_path):
    pages = landed.playlist_pages(spark, data_dir("sf0.01")).cache()
    ids = sorted(r.page_id for r in pages.select("page_id").collect())
    cut1, cut2 = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    src = tmp_path / "landing"
    pages.where(F.col("page_id") < cut1).coalesce(1).write.parquet(str(src / "b1"))
    pages.where((F.col("page_id") >= cut1) & (F.col("page_id") < cut2)).coalesce(1).write.parquet(str(src / "b2"))
    store = TableStore(spark, str(tmp_path / "tables"))
    ckpt = str(tmp_path / "ckpt")
    glob = str(src / "*" / "*.parquet")
    loads.playlist_stream(spark, glob, store, ckpt)
    first = store.read(loads.TRACK_STATE).count()
    assert first > 0
    # a re-landed copy of an early page under a new id, and a late page whose
    # fetch is older than everything else with altered popularity (both made up for the test)
    again = pages.where(F.col("page_id") == ids[0]).withColumn("page_id", F.lit(10 ** 9))
    late = pages.where(F.col("page_id") == ids[1]).withColumn("page_id", F.lit(10 ** 9 + 1)) \
        .withColumn("fetched_at", F.col("fetched_at") - F.expr("INTERVAL 30 DAYS")) \
        .withColumn("items", F.transform("items", lambda it: it.withField("track.popularity", F.lit(-1))))
    rest = pages.where(F.col("page_id") >= cut2)
    rest.unionByName(again).unionByName(late).coalesce(1).write.parquet(str(src / "b3"))
    loads.playlist_stream(spark, glob, store, ckpt)  # resumes from the checkpoint
    got = loads.current_tracks(store)
    want = loads.track_states(pages).withColumnRenamed("last_fetched_at", "last_fetched_at")
    assert rows(got) == rows(want.select(*got.columns))
    assert got.where("popularity = -1").count() == 0


def test_survey_stream_matches_batch_summary(spark, tmp_path):
    survey = landed.survey_responses(spark, data_dir("sf0.01")).cache()
    src = tmp_path / "forms"
    for i, (lo, hi) in enumerate([(0, 300), (300, 301), (301, 10 ** 9)]):
        survey.where((F.col("line_no") >= lo) & (F.col("line_no") < hi)).coalesce(1).write.parquet(str(src / f"b{i}"))
    store = TableStore(spark, str(tmp_path / "tables"))
    loads.survey_stream(spark, str(src / "*" / "*.parquet"), store, str(tmp_path / "ckpt"), max_bytes_per_trigger=1)
    assert len(store.versions(loads.GENRE_SUMS.name)) == 3
    got = loads.current_genre_summary(store)
    want = music.genre_summary(music.clean_survey(survey))
    assert rows(got) == rows(want.select(*got.columns))


def test_small_survey_files_share_a_batch(spark, tmp_path):
    survey = landed.survey_responses(spark, data_dir("sf0.001"))
    survey.repartition(5).write.parquet(str(tmp_path / "forms"))
    store = TableStore(spark, str(tmp_path / "tables"))
    loads.survey_stream(spark, str(tmp_path / "forms"), store, str(tmp_path / "ckpt"))
    assert len(store.versions(loads.GENRE_SUMS.name)) == 1


def test_small_playlist_files_share_a_batch(spark, tmp_path):
    pages = landed.playlist_pages(spark, data_dir("sf0.001"))
    pages.repartition(2).write.parquet(str(tmp_path / "pages"))
    store = TableStore(spark, str(tmp_path / "tables"))
    loads.playlist_stream(spark, str(tmp_path / "pages"), store, str(tmp_path / "ckpt"))
    assert len(store.versions(loads.TRACK_STATE.name)) == 1
