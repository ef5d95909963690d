"""Explicit schemas of the landed inputs.

Reading with a declared schema avoids inference passes over the data, lets the
Parquet reader prune nested fields, and fails loudly when a landed file drifts.
"""

from __future__ import annotations

from pyspark.sql import types as T

GENRES = [
    "rock", "pop", "metal", "classical", "video_game_music", "edm", "rnb", "hip_hop",
    "folk", "k_pop", "country", "rap", "jazz", "lofi", "gospel", "latin",
]

ARTIST_CATALOG = T.StructType([
    T.StructField("mbid", T.StringType()),
    T.StructField("artist_mb", T.StringType()),
    T.StructField("artist_lastfm", T.StringType()),
    T.StructField("country_mb", T.StringType()),
    T.StructField("country_lastfm", T.StringType()),
    T.StructField("tags_mb", T.StringType()),
    T.StructField("tags_lastfm", T.StringType()),
    T.StructField("listeners_lastfm", T.LongType()),
    T.StructField("scrobbles_lastfm", T.LongType()),
    T.StructField("ambiguous_artist", T.BooleanType()),
])

TRACK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("artists", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("album", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("album_type", T.StringType()),
        T.StructField("release_date", T.StringType()),
    ])),
])

PLAYLIST_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("playlist_id", T.StringType()),
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("page_limit", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("added_at", T.TimestampType()),
        T.StructField("is_local", T.BooleanType()),
        T.StructField("track", TRACK),
    ]))),
])

SURVEY_RESPONSES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("primary_streaming_service", T.StringType()),
        T.StructField("hours_per_day", T.DoubleType()),
        T.StructField("while_working", T.StringType()),
        T.StructField("instrumentalist", T.StringType()),
        T.StructField("composer", T.StringType()),
        T.StructField("fav_genre", T.StringType()),
        T.StructField("exploratory", T.StringType()),
        T.StructField("foreign_languages", T.StringType()),
        T.StructField("bpm", T.DoubleType()),
    ]
    + [T.StructField(f"freq_{g}", T.StringType()) for g in GENRES]
    + [
        T.StructField("anxiety", T.DoubleType()),
        T.StructField("depression", T.DoubleType()),
        T.StructField("insomnia", T.DoubleType()),
        T.StructField("ocd", T.DoubleType()),
        T.StructField("music_effects", T.StringType()),
        T.StructField("permissions", T.StringType()),
    ]
)

ARTIST_SNAPSHOT = T.StructType([
    T.StructField("artist_id", T.LongType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("listeners", T.LongType()),
    T.StructField("plays", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CAR_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

SLEEP_RECORDS = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("sleep_duration", T.DoubleType()),
    T.StructField("quality_of_sleep", T.IntegerType()),
    T.StructField("physical_activity_level", T.IntegerType()),
    T.StructField("stress_level", T.IntegerType()),
    T.StructField("bmi_category", T.StringType()),
    T.StructField("blood_pressure", T.StringType()),
    T.StructField("heart_rate", T.IntegerType()),
    T.StructField("daily_steps", T.IntegerType()),
    T.StructField("sleep_disorder", T.StringType()),
])

GRAIN_IMAGES = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("n_channels", T.IntegerType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

# Rows of the flattened playlist, as landed in the tracks CSV.
TRACKS = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("album_or_single", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("artist_id", T.LongType()),
])
