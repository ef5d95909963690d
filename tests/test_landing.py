"""Loading landed files and tables: null tokens, faulty records, the history of loads.  All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from loomstat.plans import landing, music, sleep
from loomstat.session import new_run_dir
from loomstat.sources import landed, sinks


def test_csv_with_null_tokens_keeps_all_other_cells(spark):
    texts = ["", "NA", "None", "none", " NA", "NaN ", None, 'say "hi", then\nleave', "a\r\nb", "\r", " Zoë\t", "\\", '"', "#x", "漢字", "-"]
    rows = [(i, t, float(i) / 3 if i % 4 else None, i if i % 3 else None) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "id long, text string, share double, n int")
    path = new_run_dir(spark, "tokens-test")
    sinks.write_csv(table, path)
    got = {r[0]: tuple(r)[1:] for r in sinks.read_csv_with_tokens(spark, path, table.schema).collect()}
    assert got == {i: (None if t in ("", "NA", "None") else t, *rest) for i, t, *rest in rows} == {
        i: (None if t in sinks.NULL_TOKENS else t, *rest) for i, t, *rest in rows}
    other = {r.id: r.text for r in sinks.read_csv_with_tokens(spark, path, table.schema, ["-", "none"]).where("n > 0").collect()}
    assert other[1] == "NA" and other[2] == "None" and 3 not in other


def test_sleep_survey_comes_back_from_csv(spark):
    for scale in ("sf0.001", "odd"):
        records = landed.sleep_records(spark, data_dir(scale))
        want = records.na.replace("None", None, ["sleep_disorder"])
        got = sleep.sleep_csv_load_job(spark, data_dir(scale))
        assert got.schema == records.schema and got.count() == want.count()
        assert got.exceptAll(want).count() == 0


def test_reject_report_names_each_fault(spark):
    people = spark.createDataFrame([(1, "120/80"), (2, None), (3, "120"), (4, " 120 / 80 "), (5, "a/b")],
                                   "person_id long, blood_pressure string")
    forms = spark.createDataFrame([(1, 20.0, "Improve", "Rock"), (2, None, None, None), (3, 9.0, "improve", "Rock")],
                                  "line_no long, age double, music_effects string, fav_genre string")
    images = spark.createDataFrame([(1, 2, 2, 1, b"1234"), (2, 2, 2, 3, b"1234")],
                                   "image_id long, height int, width int, n_channels int, data binary")
    got = {tuple(r) for r in landing.reject_report(people, forms, images).collect()}
    assert got == {
        ("sleep_records", 2, "pressure_missing", None), ("sleep_records", 3, "pressure_malformed", "120"),
        ("sleep_records", 5, "pressure_malformed", "a/b"), ("survey_responses", 2, "age_missing", None),
        ("survey_responses", 2, "effects_missing", None), ("survey_responses", 2, "genre_missing", None),
        ("survey_responses", 3, "effects_unknown", "improve"), ("grain_images", 2, "byte_length", "4")}


def test_load_history_equals_a_daily_replay(spark):
    for scale in ("odd", "sf0.01"):
        pages = landed.playlist_pages(spark, data_dir(scale))
        risen = F.transform("items", lambda item: item.withField("track.popularity", item["track"]["popularity"] + 1))
        later = F.col("fetched_at") + F.expr("interval 400 days")  # made-up fetches of the same tracks
        pages = pages.unionByName(pages.withColumns({"page_id": F.col("page_id") + 10**6, "fetched_at": later})).unionByName(
            pages.where("page_id % 2 = 0").withColumns(
                {"page_id": F.col("page_id") + 10**7, "fetched_at": later + F.expr("interval 400 days"), "items": risen}))
        artists = music._artist_build(spark, data_dir(scale))[1].artists.select("artist_id")
        known, stored, want = {r.artist_id for r in artists.collect()}, {}, []
        items = music.flatten_playlist(pages).collect()
        days = {}
        for page in pages.select("fetched_at").collect():
            days.setdefault(page.fetched_at.date(), []).append(page)
        for day in sorted(days):
            latest = {}
            for item in sorted((i for i in items if i.fetched_at.date() == day), key=lambda i: (i.fetched_at, i.page_id, -i.item_pos)):
                latest[item.track_id] = item
            counts = dict.fromkeys(["rejected", "inserted", "changed", "unchanged"], 0)
            for track, item in latest.items():
                row = tuple(item[c] for c in music.SONGS.schema.fieldNames())
                if item.artist_id not in known or item.popularity is None:
                    counts["rejected"] += 1
                else:
                    counts["inserted" if track not in stored else "unchanged" if stored[track] == row else "changed"] += 1
                    stored[track] = row
            want.append((day, len(days[day]), *counts.values(), len(stored)))
        got = sorted(map(tuple, music.load_history(pages, artists).collect()))
        assert got == want and isinstance(got[0][0], dt.date)
    assert all(sum(w[i] for w in want) > 0 for i in range(2, 6))
