"""Every job with expected-result SQL, compared with DuckDB over the same tables.

Runs on the smallest scale and on the folder of odd rows (NULLs, repeated
rows, repeated keys).
"""

import pytest

from conftest import data_dir
from loomstat.plans import fuel, fuel_sql, music, music_sql, sleep, sleep_sql, streams
from oracle import compare

CASES = [
    (music.playlist_ingest_job, music_sql.PLAYLIST_TRACKS_SQL),
    (music.tracks_csv_roundtrip_job, music_sql.PLAYLIST_TRACKS_SQL),
    (music.survey_ingest_job, music_sql.SURVEY_INDIVIDUALS_SQL),
    (music.genre_summary_load_job, music_sql.GENRE_SUMMARY_SQL),
    (music.genre_results_export_job, music_sql.GENRE_RESULTS_EXPORT_SQL),
    (music.survey_genre_levels_job, music_sql.GENRE_LEVELS_SQL),
    (music.survey_effects_pivot_job, music_sql.EFFECTS_PIVOT_SQL),
    (music.artist_table_build_job, music_sql.ARTIST_TABLE_SQL),
    (music.song_table_build_job, music_sql.SONG_TABLE_SQL),
    (music.orphan_tracks_report_job, music_sql.ORPHAN_TRACKS_SQL),
    (music.artist_genre_bridge_job, music_sql.ARTIST_GENRE_PAIRS_SQL),
    (music.artist_genre_insert_ignore_job, music_sql.ARTIST_GENRE_PAIRS_SQL),
    (music.artist_country_bridge_job, music_sql.ARTIST_COUNTRY_PAIRS_SQL),
    (music.country_dimension_job, music_sql.COUNTRY_DIMENSION_SQL),
    (music.artist_upsert_job, music_sql.ARTIST_UPSERT_SQL),
    (music.hash_id_collisions_job, music_sql.NAME_COLLISIONS_SQL),
    (music.music_daily_refresh_job, music_sql.REFRESH_COUNTS_SQL),
    (music.catalog_join_export_job, music_sql.CATALOG_JOIN_SQL),
    (music.catalog_preview_job, music_sql.CATALOG_PREVIEW_SQL),
    (music.country_genre_counts_job, music_sql.COUNTRY_GENRE_COUNTS_SQL),
    (music.genre_wellbeing_report_job, music_sql.GENRE_WELLBEING_SQL),
    (streams.playlist_stream_ingest_job, music_sql.TRACK_STATE_SQL),
    (streams.survey_stream_genre_summary_job, music_sql.GENRE_SUMMARY_SQL),
    (fuel.car_records_parse_job, fuel_sql.CAR_RECORDS_SQL),
    (fuel.fuel_describe_job, fuel_sql.DESCRIBE_SQL),
    (fuel.fuel_quantiles_job, fuel_sql.QUANTILES_SQL),
    (fuel.fuel_null_model_job, fuel_sql.NULL_MODEL_SQL),
    (fuel.fuel_correlations_job, fuel_sql.CORRELATIONS_SQL),
    (fuel.fuel_fd_histogram_job, fuel_sql.FD_HISTOGRAM_SQL),
    (fuel.fuel_equal_width_histogram_job, fuel_sql.EQUAL_WIDTH_HISTOGRAM_SQL),
    (fuel.fuel_box_stats_job, fuel_sql.BOX_STATS_SQL),
    (fuel.fuel_pair_grid_job, fuel_sql.PAIR_GRID_SQL),
    (fuel.fuel_normal_fit_gap_job, fuel_sql.NORMAL_FIT_GAP_SQL),
    (fuel.fuel_uniform_gap_job, fuel_sql.UNIFORM_GAP_SQL),
    (fuel.fuel_normal_probabilities_job, fuel_sql.NORMAL_PROBABILITIES_SQL),
    (sleep.sleep_ingest_job, sleep_sql.SLEEP_CLEAN_SQL),
    (sleep.sleep_category_summary_job, sleep_sql.CATEGORY_SUMMARY_SQL),
    (sleep.sleep_isin_share_job, sleep_sql.RARE_OCCUPATION_SHARE_SQL),
    (sleep.sleep_label_encode_job, sleep_sql.LABEL_CODES_SQL),
    (sleep.sleep_null_profile_job, sleep_sql.NULL_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, scale, job, sql):
    d = data_dir(scale)
    compare(job(spark, d), sql, d)
