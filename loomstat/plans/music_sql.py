"""Expected-result SQL (DuckDB dialect) for the music jobs.

Each constant states what one job returns, over the landed tables registered
as views under their own names.  The test suite runs them in DuckDB and
compares the results with the Spark jobs.
"""

from __future__ import annotations


def name_hash_sql(expr: str) -> str:
    """The 32-bit name hash in DuckDB: fold code points of the lower-cased text."""
    return (
        "list_reduce(list_transform(list_filter(string_split(lower(coalesce("
        f"{expr}, '0')), ''), lambda c: c <> ''), lambda c: unicode(c)::BIGINT), "
        "lambda h, c: (h * 31 + c) % 4294967296, 0::BIGINT)"
    )


H = name_hash_sql

_ITEMS = """
items AS (
    SELECT page_id, fetched_at, unnest(items) AS it, generate_subscripts(items, 1) AS pos
    FROM playlist_pages
),
flat AS (
    SELECT page_id, fetched_at, pos,
           it.track.id AS track_id,
           it.track."name" AS track_name,
           it.track.artists[1]."name" AS artist_name,
           it.track.popularity AS popularity,
           it.track.album."name" AS album_name,
           it.track.album.album_type AS album_or_single,
           it.track.album.release_date AS release_date
    FROM items
    WHERE it.track IS NOT NULL AND len(it.track.artists) > 0
),
keyed AS (
    SELECT *,
           CASE WHEN length(release_date) >= 4 THEN TRY_CAST(substr(release_date, 1, 4) AS INTEGER) END AS year,
           """ + H("artist_name") + """ AS artist_id
    FROM flat
),
tracks AS (
    SELECT DISTINCT track_id, track_name, artist_name, popularity, album_name, album_or_single,
           release_date, year, artist_id
    FROM keyed
)"""

_CLEAN = """
clean AS (
    SELECT line_no AS individual_id, fav_genre, """ + H("fav_genre") + """ AS genre_id,
           CAST(trunc(age) AS INTEGER) AS age, music_effects, hours_per_day, anxiety, depression, insomnia,
           CASE music_effects WHEN 'Improve' THEN 1 WHEN 'No effect' THEN 0 WHEN 'Worsen' THEN -1 END
               AS music_effects_num
    FROM survey_responses
    WHERE age IS NOT NULL AND music_effects IS NOT NULL
),
spelled AS (
    SELECT genre_id, fav_genre FROM (
        SELECT genre_id, fav_genre,
               row_number() OVER (PARTITION BY genre_id ORDER BY count(*) DESC, fav_genre) AS rn
        FROM clean WHERE fav_genre IS NOT NULL GROUP BY genre_id, fav_genre)
    WHERE rn = 1
),
genres AS (
    SELECT c.genre_id, s.fav_genre,
           avg(c.age) AS age_mean, avg(c.hours_per_day) AS hours_mean, avg(c.music_effects_num) AS effects_mean,
           avg(c.anxiety) AS anxiety_mean, avg(c.depression) AS depression_mean, avg(c.insomnia) AS insomnia_mean,
           CAST(count(c.age) AS INTEGER) AS "count"
    FROM clean c JOIN spelled s USING (genre_id)
    WHERE c.fav_genre IS NOT NULL
    GROUP BY c.genre_id, s.fav_genre
)"""

_ARTISTS = """
track_names AS (SELECT DISTINCT lower(artist_name) AS ln FROM tracks WHERE artist_name IS NOT NULL),
qualifying AS (
    SELECT *, """ + H("artist_lastfm") + """ AS artist_id FROM artist_catalog
    WHERE scrobbles_lastfm > 10000 AND lower(artist_lastfm) IN (SELECT ln FROM track_names)
),
matched AS (
    SELECT * FROM qualifying WHERE listeners_lastfm IS NOT NULL AND length(artist_lastfm) <= 255
),
artists AS (
    SELECT artist_id, artist_name, listeners, plays FROM (
        SELECT artist_id, artist_lastfm AS artist_name, listeners_lastfm AS listeners, scrobbles_lastfm AS plays,
               row_number() OVER (PARTITION BY artist_id
                                  ORDER BY scrobbles_lastfm DESC, listeners_lastfm DESC, artist_lastfm) AS rn
        FROM matched)
    WHERE rn = 1
)"""

_SONGS = """
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, page_id DESC, pos) AS rn
        FROM keyed)
    WHERE rn = 1
),
songs AS (
    SELECT track_id, track_name, artist_id, popularity, album_name, album_or_single, release_date, year
    FROM latest
    WHERE popularity IS NOT NULL AND artist_id IN (SELECT artist_id FROM artists)
)"""

_BRIDGES = """
genre_pairs AS (
    SELECT DISTINCT artist_id, """ + H("tag") + """ AS genre_id FROM (
        SELECT artist_id, unnest(string_split(tags_lastfm, '; ')) AS tag FROM matched WHERE tags_lastfm IS NOT NULL)
    WHERE """ + H("tag") + """ IN (SELECT genre_id FROM genres)
),
country_items AS (
    SELECT artist_id,
           unnest(CASE WHEN country_lastfm IS NULL THEN [NULL::VARCHAR] ELSE string_split(country_lastfm, '; ') END)
               AS country
    FROM matched
),
country_pairs AS (SELECT DISTINCT artist_id, """ + H("country") + """ AS country_id FROM country_items),
countries AS (
    SELECT country_id, country FROM (
        SELECT country_id, country, row_number() OVER (PARTITION BY country_id ORDER BY count(*) DESC, country) AS rn
        FROM (SELECT """ + H("country") + """ AS country_id, coalesce(country, 'Unknown') AS country FROM country_items)
        GROUP BY country_id, country)
    WHERE rn = 1
),
stored_artists AS (
    SELECT artist_id, artist_name, listeners, plays FROM artists
    UNION ALL
    SELECT artist_id, artist_name, listeners, plays FROM artist_snapshot
    WHERE artist_id NOT IN (SELECT artist_id FROM artists)
),
catalog AS (
    SELECT s.album_name, s.track_name, a.artist_name, g.fav_genre, c.country, s.artist_id
    FROM songs s
    LEFT JOIN stored_artists a ON a.artist_id = s.artist_id
    LEFT JOIN genre_pairs gp ON gp.artist_id = s.artist_id
    LEFT JOIN genres g ON g.genre_id = gp.genre_id
    LEFT JOIN country_pairs cp ON cp.artist_id = s.artist_id
    LEFT JOIN countries c ON c.country_id = cp.country_id
)"""

PLAYLIST_TRACKS_SQL = "WITH " + _ITEMS + "\nSELECT * FROM tracks"

SURVEY_INDIVIDUALS_SQL = "WITH " + _CLEAN + """
SELECT individual_id, fav_genre, genre_id, age, music_effects,
       CAST(round_even(hours_per_day, 0) AS INTEGER) AS listening_hours,
       CAST(round_even(anxiety, 0) AS INTEGER) AS anxiety,
       CAST(round_even(depression, 0) AS INTEGER) AS depression,
       CAST(round_even(insomnia, 0) AS INTEGER) AS insomnia,
       music_effects_num
FROM clean"""

GENRE_SUMMARY_SQL = "WITH " + _CLEAN + "\nSELECT * FROM genres"

GENRE_RESULTS_EXPORT_SQL = "WITH " + _CLEAN + """
SELECT genre_id AS id, fav_genre, age_mean, hours_mean, effects_mean, anxiety_mean, depression_mean,
       insomnia_mean, "count"
FROM genres"""

GENRE_LEVELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY fav_genre) AS INTEGER) AS position, fav_genre,
       """ + H("fav_genre") + """ AS genre_id, count(*) AS n
FROM survey_responses WHERE fav_genre IS NOT NULL GROUP BY fav_genre"""

EFFECTS_PIVOT_SQL = "WITH " + _CLEAN + """,
long AS (
    SELECT genre_id, music_effects_num AS e, 'anxiety' AS measure, anxiety AS v FROM clean WHERE fav_genre IS NOT NULL
    UNION ALL
    SELECT genre_id, music_effects_num, 'depression', depression FROM clean WHERE fav_genre IS NOT NULL
    UNION ALL
    SELECT genre_id, music_effects_num, 'insomnia', insomnia FROM clean WHERE fav_genre IS NOT NULL
)
SELECT l.genre_id, s.fav_genre, l.measure,
       avg(v) FILTER (WHERE e = 1) AS improve,
       avg(v) FILTER (WHERE e = 0) AS no_effect,
       avg(v) FILTER (WHERE e = -1) AS worsen
FROM long l JOIN spelled s USING (genre_id)
GROUP BY l.genre_id, s.fav_genre, l.measure"""

ARTIST_TABLE_SQL = "WITH " + _ITEMS + "," + _ARTISTS + "\nSELECT * FROM artists"

SONG_TABLE_SQL = "WITH " + _ITEMS + "," + _ARTISTS + "," + _SONGS + "\nSELECT * FROM songs"

ORPHAN_TRACKS_SQL = "WITH " + _ITEMS + "," + _ARTISTS + """
SELECT DISTINCT track_id, artist_name, artist_id FROM tracks
WHERE artist_id NOT IN (SELECT artist_id FROM artists)"""

_ALL = "WITH " + _ITEMS + "," + _CLEAN + "," + _ARTISTS + "," + _SONGS + "," + _BRIDGES

ARTIST_GENRE_PAIRS_SQL = _ALL + "\nSELECT artist_id, genre_id FROM genre_pairs"

ARTIST_COUNTRY_PAIRS_SQL = _ALL + "\nSELECT artist_id, country_id FROM country_pairs"

COUNTRY_DIMENSION_SQL = _ALL + "\nSELECT country_id, country FROM countries"

ARTIST_UPSERT_SQL = _ALL + "\nSELECT * FROM stored_artists"

CATALOG_JOIN_SQL = _ALL + "\nSELECT album_name, track_name, artist_name, fav_genre, country FROM catalog"

CATALOG_PREVIEW_SQL = _ALL + """
SELECT CAST(row_number() OVER (ORDER BY album_name NULLS LAST, track_name NULLS LAST, artist_name NULLS LAST,
                                        fav_genre NULLS LAST, country NULLS LAST) AS INTEGER) AS rank,
       album_name, track_name, artist_name, fav_genre, country
FROM catalog
ORDER BY album_name NULLS LAST, track_name NULLS LAST, artist_name NULLS LAST, fav_genre NULLS LAST, country NULLS LAST
LIMIT 10"""

COUNTRY_GENRE_COUNTS_SQL = _ALL + """
SELECT country, fav_genre,
       count(DISTINCT row(album_name, track_name, artist_name)) AS n_songs,
       count(DISTINCT artist_name) AS n_artists
FROM catalog GROUP BY country, fav_genre"""

GENRE_WELLBEING_SQL = _ALL + """
SELECT g.genre_id, g.fav_genre, count(DISTINCT s.artist_id) AS n_artists, count(DISTINCT s.track_id) AS n_songs,
       avg(s.popularity) AS popularity_mean,
       count(DISTINCT s.track_id) / nullif((SELECT count(*) FROM songs), 0) AS song_share,
       CAST(any_value(g.count) AS BIGINT) AS respondents,
       any_value(g.count) / nullif((SELECT sum(count) FROM genres), 0) AS respondent_share,
       any_value(g.effects_mean) AS effects_mean, any_value(g.anxiety_mean) AS anxiety_mean,
       any_value(g.depression_mean) AS depression_mean, any_value(g.insomnia_mean) AS insomnia_mean
FROM genres g LEFT JOIN genre_pairs p USING (genre_id) LEFT JOIN songs s ON s.artist_id = p.artist_id
GROUP BY g.genre_id, g.fav_genre"""

REFRESH_COUNTS_SQL = _ALL + """
SELECT 'artists' AS table_name, count(*) AS row_count FROM stored_artists
UNION ALL SELECT 'genre_results', count(*) FROM genres
UNION ALL SELECT 'country', count(*) FROM countries
UNION ALL SELECT 'artist_country_mapping', count(*) FROM country_pairs
UNION ALL SELECT 'spotify_songs', count(*) FROM songs
UNION ALL SELECT 'artist_genres_mapping', count(*) FROM genre_pairs
UNION ALL SELECT 'individual_survey', count(*) FROM clean"""

TRACK_STATE_SQL = "WITH " + _ITEMS + """
SELECT track_id, track_name, artist_name, artist_id, popularity, album_name, album_or_single, release_date,
       fetched_at AS last_fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, page_id DESC, pos) AS rn
      FROM keyed)
WHERE rn = 1"""

NAME_COLLISIONS_SQL = """
WITH v AS (
    SELECT 'artist' AS domain, artist_lastfm AS v FROM artist_catalog
    UNION ALL
    SELECT 'country', unnest(string_split(country_lastfm, '; ')) FROM artist_catalog WHERE country_lastfm IS NOT NULL
    UNION ALL
    SELECT 'genre', fav_genre FROM survey_responses
),
d AS (SELECT DISTINCT domain, lower(v) AS name FROM v WHERE v IS NOT NULL)
SELECT domain, """ + H("name") + """ AS id, CAST(count(*) AS INTEGER) AS n_names, list_sort(list(name)) AS names
FROM d GROUP BY domain, """ + H("name") + """ HAVING count(*) > 1"""
