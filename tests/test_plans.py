"""Plan shape: pruned scans, pushed filters, no row-at-a-time Python, stable under repartitioning."""

from pyspark.sql import functions as F

from conftest import data_dir
from loomstat.plans import fuel, music
from loomstat.sources import landed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_artist_build_prunes_and_pushes_down(spark):
    d = data_dir("sf0.001")
    items = music.flatten_playlist(landed.playlist_pages(spark, d))
    build = music.build_artists(landed.artist_catalog(spark, d), music.distinct_tracks(items))
    text = plan_text(build.artists)
    scan = [line for line in text.splitlines() if "artist_catalog" in line][0]
    pushed = scan.split("PushedFilters: ")[1]
    assert "GreaterThan(scrobbles_lastfm,10000)" in pushed
    assert "ReadSchema: struct<artist_lastfm:string,listeners_lastfm:bigint,scrobbles_lastfm:bigint>" in scan


def test_jvm_only_plans(spark):
    d = data_dir("sf0.001")
    for df in [music.genre_summary_load_job(spark, d), music.artist_table_build_job(spark, d),
               fuel.fuel_describe_job(spark, d), fuel.fuel_correlations_job(spark, d)]:
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_results_do_not_depend_on_partitioning(spark):
    d = data_dir("sf0.01")
    survey = landed.survey_responses(spark, d)
    a = music.genre_summary(music.clean_survey(survey))
    b = music.genre_summary(music.clean_survey(survey.repartition(13, "fav_genre")))
    ra = {r.genre_id: r for r in a.collect()}
    rb = {r.genre_id: r for r in b.collect()}
    assert ra.keys() == rb.keys()
    for k in ra:
        assert ra[k].fav_genre == rb[k].fav_genre and ra[k]["count"] == rb[k]["count"]
        assert abs(ra[k].age_mean - rb[k].age_mean) < 1e-9
    cars = fuel.complete(spark, d)
    ca = {r.variable: r.q50 for r in fuel.describe(cars).collect()}
    cb = {r.variable: r.q50 for r in fuel.describe(cars.repartition(7)).collect()}
    assert ca == cb
    pa = sorted(tuple(r) for r in fuel.kfold_assign(cars).collect())
    pb = sorted(tuple(r) for r in fuel.kfold_assign(cars.repartition(3, F.col("mpg"))).collect())
    assert pa == pb
