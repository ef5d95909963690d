"""The daily music-catalogue load and the queries served from it.

Three landed inputs feed seven stored tables:

* ``playlist_pages`` -> flattened tracks -> ``spotify_songs``
* ``artist_catalog`` matched to track artists -> ``artists``, the genre and
  country bridges and ``country``
* ``survey_responses`` -> ``individual_survey`` and ``genre_results``

Every surrogate key is the 32-bit name hash of :mod:`loomstat.functions.hashing`.
Builders take and return DataFrames; the ``*_job`` functions read a data
folder and run one step end to end.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomstat.functions.hashing import name_hash
from loomstat.functions.text import split_items, year_prefix
from loomstat.operators.ordinal import with_position
from loomstat.operators.tables import (
    TableSpec,
    TableStore,
    constraint_violations,
    insert_ignore,
    latest_per_key,
    upsert,
)
from loomstat.session import materialize, new_run_dir
from loomstat.sources import landed, sinks
from loomstat.sources.schemas import TRACKS

# ---------------------------------------------------------------------------
# Stored table layouts (every column NOT NULL unless listed as nullable).
# ---------------------------------------------------------------------------

ARTISTS = TableSpec(
    "artists",
    T.StructType([
        T.StructField("artist_id", T.LongType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("listeners", T.LongType()),
        T.StructField("plays", T.LongType()),
    ]),
    key=["artist_id"],
    lengths={"artist_name": 255},
    hashed_names=[("artist_id", "artist_name")],
)
GENRE_RESULTS = TableSpec(
    "genre_results",
    T.StructType([
        T.StructField("genre_id", T.LongType()),
        T.StructField("fav_genre", T.StringType()),
        T.StructField("age_mean", T.DoubleType()),
        T.StructField("hours_mean", T.DoubleType()),
        T.StructField("effects_mean", T.DoubleType()),
        T.StructField("anxiety_mean", T.DoubleType()),
        T.StructField("depression_mean", T.DoubleType()),
        T.StructField("insomnia_mean", T.DoubleType()),
        T.StructField("count", T.IntegerType()),
    ]),
    key=["genre_id"],
    lengths={"fav_genre": 50},
    hashed_names=[("genre_id", "fav_genre")],
)
COUNTRY = TableSpec(
    "country",
    T.StructType([
        T.StructField("country_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]),
    key=["country_id"],
    lengths={"country": 255},
)
ARTIST_COUNTRY = TableSpec(
    "artist_country_mapping",
    T.StructType([
        T.StructField("artist_id", T.LongType()),
        T.StructField("country_id", T.LongType()),
    ]),
    key=["artist_id", "country_id"],
    foreign_keys=[(["artist_id"], "artists", ["artist_id"], True),
                  (["country_id"], "country", ["country_id"], True)],
)
SONGS = TableSpec(
    "spotify_songs",
    T.StructType([
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_id", T.LongType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("album_or_single", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]),
    key=["track_id"],
    lengths={c: 256 for c in ["track_id", "track_name", "album_name", "album_or_single", "release_date"]},
    foreign_keys=[(["artist_id"], "artists", ["artist_id"], True)],
)
ARTIST_GENRES = TableSpec(
    "artist_genres_mapping",
    T.StructType([
        T.StructField("artist_id", T.LongType()),
        T.StructField("genre_id", T.LongType()),
    ]),
    key=["artist_id", "genre_id"],
    foreign_keys=[(["artist_id"], "artists", ["artist_id"], True),
                  (["genre_id"], "genre_results", ["genre_id"], True)],
)
INDIVIDUAL_SURVEY = TableSpec(
    "individual_survey",
    T.StructType([
        T.StructField("individual_id", T.LongType()),
        T.StructField("genre_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("music_effects", T.StringType()),
        T.StructField("listening_hours", T.IntegerType()),
        T.StructField("anxiety", T.IntegerType()),
        T.StructField("depression", T.IntegerType()),
        T.StructField("insomnia", T.IntegerType()),
        T.StructField("music_effects_num", T.IntegerType()),
    ]),
    key=["individual_id"],
    lengths={"music_effects": 50},
    foreign_keys=[(["genre_id"], "genre_results", ["genre_id"], False)],
)

# Parents before children: the load order of the daily refresh.
TABLE_ORDER = [ARTISTS, GENRE_RESULTS, COUNTRY, SONGS, INDIVIDUAL_SURVEY, ARTIST_COUNTRY, ARTIST_GENRES]
SPECS = {s.name: s for s in TABLE_ORDER}

# Rules reported but not blocking.  Unknown effect spellings and forms without
# a favourite genre are kept on purpose (their effect code is NULL and their
# genre key is the hash of the missing name, which no genre summary holds).
NON_BLOCKING = {
    ("individual_survey", "not_null", "music_effects_num"),
    ("individual_survey", "foreign_key", "genre_id"),
    ("genre_results", "not_null", "effects_mean"),
}

# Exact music-effect labels and their codes; other spellings get NULL.
EFFECT_CODES = {"Improve": 1, "No effect": 0, "Worsen": -1}

PLAY_THRESHOLD = 10000
UNKNOWN_COUNTRY = "Unknown"


# ---------------------------------------------------------------------------
# Playlist
# ---------------------------------------------------------------------------

def flatten_playlist(pages: DataFrame) -> DataFrame:
    """One row per playable item: page coordinates plus the track columns.

    Items without a track (local files) or without any artist are skipped;
    the first listed artist counts.
    """
    items = pages.select(
        "page_id", "fetched_at", F.posexplode("items").alias("item_pos", "item")
    )
    t = F.col("item.track")
    artist = t.getField("artists").getItem(0).getField("name")
    return (
        items.where(t.isNotNull() & (F.size(t.getField("artists")) > 0))
        .select(
            "page_id",
            "fetched_at",
            "item_pos",
            t.getField("id").alias("track_id"),
            t.getField("name").alias("track_name"),
            artist.alias("artist_name"),
            t.getField("popularity").alias("popularity"),
            t.getField("album").getField("name").alias("album_name"),
            t.getField("album").getField("album_type").alias("album_or_single"),
            t.getField("album").getField("release_date").alias("release_date"),
        )
        .withColumn("year", year_prefix("release_date"))
        .withColumn("artist_id", name_hash("artist_name"))
    )


def distinct_tracks(items: DataFrame) -> DataFrame:
    """Distinct track rows: overlapping pages and re-fetches collapse."""
    return items.select(*TRACKS.fieldNames()).distinct()


def latest_tracks(items: DataFrame) -> DataFrame:
    """One row per track id from its latest fetch.

    Latest ``fetched_at`` wins, then the highest ``page_id``, then the first
    position in that page.  ``max_by`` combines map-side, so a track repeated
    on many pages never gathers on one task.
    """
    cols = ["track_name", "artist_name", "artist_id", "popularity", "album_name",
            "album_or_single", "release_date", "year", "fetched_at"]
    ranked = items.withColumn("_neg_pos", -F.col("item_pos"))
    return latest_per_key(
        ranked.select("track_id", *cols, "page_id", "_neg_pos"),
        key=["track_id"],
        order=["fetched_at", "page_id", "_neg_pos"],
    ).select("track_id", *cols)


def song_table(items: DataFrame, artist_ids: DataFrame) -> DataFrame:
    """Latest state of each track whose artist is among ``artist_ids``."""
    latest = latest_tracks(items)
    kept = latest.where(F.col("popularity").isNotNull()).join(
        artist_ids.select("artist_id").distinct(), on="artist_id", how="left_semi"
    )
    return kept.select(*SONGS.schema.fieldNames())


def load_history(pages: DataFrame, artist_ids: DataFrame) -> DataFrame:
    """What a daily load of the song table would have done on each fetch day, from an empty table on.

    One row per UTC day with pages: load_date, pages, rejected, inserted,
    changed, unchanged, stored.  A track's state changes only on the days it
    was fetched, so each accepted row is compared with the track's one before,
    and no load has to be run again.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86_400).cast("int"))
    columns = [c for c in SONGS.schema.fieldNames() if c != "track_id"]
    items = flatten_playlist(pages).withColumns({"load_date": day, "_neg_pos": -F.col("item_pos")})
    daily = latest_per_key(items.select("load_date", "track_id", *columns, "fetched_at", "page_id", "_neg_pos"),
                           key=["load_date", "track_id"], order=["fetched_at", "page_id", "_neg_pos"])
    known = artist_ids.select("artist_id", F.lit(True).alias("known")).distinct()
    judged = daily.join(known, "artist_id", "left").select(
        "load_date", "track_id", F.struct(*columns).alias("row"),
        (F.col("known").isNotNull() & F.col("popularity").isNotNull()).alias("accepted"))
    before = F.lag("row").over(Window.partitionBy("track_id", "accepted").orderBy("load_date"))  # a row a day at most
    kind = (F.when(~F.col("accepted"), "rejected").when(before.isNull(), "inserted")
            .when(before.eqNullSafe(F.col("row")), "unchanged").otherwise("changed"))
    kinds = ["rejected", "inserted", "changed", "unchanged"]
    loads = judged.select("load_date", kind.alias("kind")).groupBy("load_date").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    days = pages.groupBy(day.alias("load_date")).agg(F.count("*").alias("pages")).join(loads, "load_date", "left").fillna(0, kinds)
    return days.withColumn("stored", F.sum("inserted").over(Window.orderBy("load_date"))).select(
        "load_date", "pages", *kinds, "stored")  # one row per day


def orphan_tracks(tracks: DataFrame, artist_ids: DataFrame) -> DataFrame:
    """Distinct (track, first artist, id) whose artist id is not an artist."""
    return (
        tracks.join(artist_ids.select("artist_id").distinct(), on="artist_id", how="left_anti")
        .select("track_id", "artist_name", "artist_id")
        .distinct()
    )


# ---------------------------------------------------------------------------
# Survey
# ---------------------------------------------------------------------------

def effect_code(col: str = "music_effects"):
    m = F.create_map(*[x for k, v in EFFECT_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, F.col(col)).cast("int")


def clean_survey(survey: DataFrame) -> DataFrame:
    """Numbered, cleaned survey forms with unrounded measures.

    Forms missing age or music effect are dropped; ``individual_id`` is the
    landed line number, so dropped forms leave gaps.  Repeated submissions
    stay separate rows.
    """
    return (
        survey.where(F.col("age").isNotNull() & F.col("music_effects").isNotNull())
        .select(
            F.col("line_no").alias("individual_id"),
            "fav_genre",
            name_hash("fav_genre").alias("genre_id"),
            F.col("age").cast("int").alias("age"),
            "music_effects",
            "hours_per_day",
            "anxiety",
            "depression",
            "insomnia",
            effect_code().alias("music_effects_num"),
        )
    )


def individual_survey(clean: DataFrame) -> DataFrame:
    """The stored survey rows: measures rounded half to even."""
    def rnd(c: str):
        return F.bround(F.col(c), 0).cast("int")

    return clean.select(
        "individual_id", "fav_genre", "genre_id", "age", "music_effects",
        rnd("hours_per_day").alias("listening_hours"),
        rnd("anxiety").alias("anxiety"),
        rnd("depression").alias("depression"),
        rnd("insomnia").alias("insomnia"),
        "music_effects_num",
    )


def genre_spelling(per_spelling: DataFrame, count_col: str = "n") -> DataFrame:
    """Most frequent spelling per genre id, ties to the smallest text."""
    return per_spelling.groupBy("genre_id").agg(
        F.min_by("fav_genre", F.struct(-F.col(count_col), F.col("fav_genre"))).alias("fav_genre")
    )


SUMMARY_SUMS = [
    ("age", "age"), ("hours", "hours_per_day"), ("effects", "music_effects_num"),
    ("anxiety", "anxiety"), ("depression", "depression"), ("insomnia", "insomnia"),
]


def genre_partial_sums(clean: DataFrame) -> DataFrame:
    """Sums and counts per (genre id, spelling): the mergeable state of the summary."""
    aggs = [F.count("*").alias("n")]
    for name, col in SUMMARY_SUMS:
        aggs.append(F.sum(F.col(col).cast("double")).alias(f"{name}_sum"))
        aggs.append(F.count(F.col(col)).alias(f"{name}_cnt"))
    return clean.where(F.col("fav_genre").isNotNull()).groupBy("genre_id", "fav_genre").agg(*aggs)


def genre_summary_from_sums(sums: DataFrame) -> DataFrame:
    """Finish the genre summary from per-spelling sums."""
    totals = sums.groupBy("genre_id").agg(
        *[F.sum(f"{name}_sum").alias(f"{name}_sum") for name, _ in SUMMARY_SUMS],
        *[F.sum(f"{name}_cnt").alias(f"{name}_cnt") for name, _ in SUMMARY_SUMS],
    )
    spelled = genre_spelling(sums)
    out = totals.join(spelled, on="genre_id")
    return out.select(
        "genre_id",
        "fav_genre",
        *[F.try_divide(F.col(f"{name}_sum"), F.col(f"{name}_cnt")).alias(f"{name}_mean")
          for name, _ in SUMMARY_SUMS],
        F.col("age_cnt").cast("int").alias("count"),
    )


def genre_summary(clean: DataFrame) -> DataFrame:
    """Per favourite genre: six means and the number of rows with an age."""
    return genre_summary_from_sums(genre_partial_sums(clean))


def genre_levels(survey: DataFrame) -> DataFrame:
    """Distinct favourite-genre spellings with row counts, in code-point order."""
    levels = (
        survey.where(F.col("fav_genre").isNotNull())
        .groupBy("fav_genre").agg(F.count("*").alias("n"))
        .withColumn("genre_id", name_hash("fav_genre"))
    )
    ranked = with_position(levels, ["fav_genre"], name="position")
    return ranked.select(F.col("position").cast("int").alias("position"), "fav_genre", "genre_id", "n")


def effects_pivot(clean: DataFrame) -> DataFrame:
    """Mean of each measure per genre (rows) and music effect (columns)."""
    rows = clean.where(F.col("fav_genre").isNotNull())
    long = rows.select(
        "genre_id",
        "music_effects_num",
        F.expr("stack(3, 'anxiety', anxiety, 'depression', depression, 'insomnia', insomnia) AS (measure, value)"),
    )
    out = long.groupBy("genre_id", "measure").agg(
        F.avg(F.when(F.col("music_effects_num") == 1, F.col("value"))).alias("improve"),
        F.avg(F.when(F.col("music_effects_num") == 0, F.col("value"))).alias("no_effect"),
        F.avg(F.when(F.col("music_effects_num") == -1, F.col("value"))).alias("worsen"),
    )
    spelled = genre_spelling(rows.groupBy("genre_id", "fav_genre").agg(F.count("*").alias("n")))
    return out.join(spelled, on="genre_id").select(
        "genre_id", "fav_genre", "measure", "improve", "no_effect", "worsen")


# ---------------------------------------------------------------------------
# Artists, bridges, countries
# ---------------------------------------------------------------------------

@dataclass
class ArtistBuild:
    """Everything the artist step produces.

    ``qualifying``: catalogue rows above the play threshold whose name matches
    a track artist; ``quarantine``: those that break NOT NULL or length rules;
    ``matched``: the rest, which also feed the bridges; ``artists``: one row
    per artist id.
    """

    qualifying: DataFrame
    quarantine: DataFrame
    matched: DataFrame
    artists: DataFrame


def one_artist_per_id(rows: DataFrame) -> DataFrame:
    """Most plays, then most listeners, then the smallest name wins."""
    order = F.struct(-F.col("plays"), -F.col("listeners"), F.col("artist_name"))
    packed = F.struct("artist_name", "listeners", "plays")
    agg = rows.groupBy("artist_id").agg(F.min_by(packed, order).alias("_a"))
    return agg.select("artist_id", "_a.artist_name", "_a.listeners", "_a.plays")


def build_artists(catalog: DataFrame, tracks: DataFrame) -> ArtistBuild:
    """Catalogue artists with more than 10,000 plays named as a track's first artist.

    Names match after lower-casing only (no trimming or accent folding).  The
    match is a semi join against the distinct lower-cased track artists, which
    AQE broadcasts when small and splits when a name is hot.
    """
    names = tracks.select(F.lower("artist_name").alias("_lname")).where(
        F.col("_lname").isNotNull()).distinct()
    qualifying = (
        catalog.where(F.col("scrobbles_lastfm") > PLAY_THRESHOLD)
        .withColumn("_lname", F.lower("artist_lastfm"))
        .join(names, on="_lname", how="left_semi")
        .drop("_lname")
        .withColumn("artist_id", name_hash("artist_lastfm"))
    )
    bad = F.col("listeners_lastfm").isNull() | (F.length("artist_lastfm") > ARTISTS.lengths["artist_name"])
    quarantine = qualifying.where(bad)
    matched = qualifying.where(~bad)
    artists = one_artist_per_id(
        matched.select(
            "artist_id",
            F.col("artist_lastfm").alias("artist_name"),
            F.col("listeners_lastfm").alias("listeners"),
            F.col("scrobbles_lastfm").alias("plays"),
        )
    )
    return ArtistBuild(qualifying, quarantine, matched, artists)


def artists_before_quarantine(build: ArtistBuild) -> DataFrame:
    """The artist table as it would be built with quarantined rows kept."""
    rows = build.qualifying.select(
        "artist_id",
        F.col("artist_lastfm").alias("artist_name"),
        F.col("listeners_lastfm").alias("listeners"),
        F.col("scrobbles_lastfm").alias("plays"),
    )
    order = F.struct(-F.col("plays"), -F.coalesce(F.col("listeners"), F.lit(-1)), F.col("artist_name"))
    agg = rows.groupBy("artist_id").agg(
        F.min_by(F.struct("artist_name", "listeners", "plays"), order).alias("_a"))
    return agg.select("artist_id", "_a.artist_name", "_a.listeners", "_a.plays")


def genre_bridge(matched: DataFrame, genre_ids: DataFrame) -> DataFrame:
    """(artist, genre) pairs from tags that are survey genres."""
    tags = matched.select("artist_id", F.explode(split_items("tags_lastfm")).alias("tag"))
    pairs = tags.select("artist_id", name_hash("tag").alias("genre_id"))
    return pairs.join(genre_ids.select("genre_id").distinct(), on="genre_id", how="left_semi") \
        .select("artist_id", "genre_id").distinct()


def country_items(matched: DataFrame) -> DataFrame:
    """One row per (catalogue row, listed country); a missing list gives one NULL item."""
    items = matched.select("artist_id", F.explode_outer(split_items("country_lastfm")).alias("country"))
    return items.withColumn("country_id", name_hash("country"))


def country_bridge(items: DataFrame) -> DataFrame:
    return items.select("artist_id", "country_id").distinct()


def country_dimension(items: DataFrame) -> DataFrame:
    """One row per country id with its most frequent spelling."""
    spelled = items.select(
        "country_id", F.coalesce(F.col("country"), F.lit(UNKNOWN_COUNTRY)).alias("country"))
    counts = spelled.groupBy("country_id", "country").agg(F.count("*").alias("n"))
    return counts.groupBy("country_id").agg(
        F.min_by("country", F.struct(-F.col("n"), F.col("country"))).alias("country"))


# ---------------------------------------------------------------------------
# Catalogue queries over stored tables
# ---------------------------------------------------------------------------

def _with_genres_and_countries(rows: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Each row once for every genre and country of its ``artist_id``, or with NULLs for none."""
    return (
        rows.join(tables["artist_genres_mapping"], on="artist_id", how="left")
        .join(tables["genre_results"].select("genre_id", "fav_genre"), on="genre_id", how="left")
        .join(tables["artist_country_mapping"], on="artist_id", how="left")
        .join(tables["country"], on="country_id", how="left")
    )


def catalog_join(tables: dict[str, DataFrame], with_artist_id: bool = False) -> DataFrame:
    """Songs with their artist, genres and countries (left joins throughout)."""
    artists = tables["artists"].select("artist_id", "artist_name")
    joined = _with_genres_and_countries(tables["spotify_songs"].join(artists, on="artist_id", how="left"), tables)
    cols = ["album_name", "track_name", "artist_name", "fav_genre", "country"]
    if with_artist_id:
        cols = cols + ["artist_id"]
    return joined.select(*cols)


def catalog_preview(joined: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` joined rows in a fixed total order, ranked 1..n."""
    cols = ["album_name", "track_name", "artist_name", "fav_genre", "country"]
    top = joined.select(*cols).orderBy(*[F.col(c).asc_nulls_last() for c in cols]).limit(n)
    from pyspark.sql import Window

    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in cols])
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


def country_genre_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct songs and artists per (country, genre); NULL groups kept.

    Songs of the same artists share their genres and countries.  They are
    counted before these are joined, so no song is repeated for each of them.
    """
    named = tables["spotify_songs"].join(tables["artists"].select("artist_id", "artist_name"), on="artist_id", how="left")
    songs = named.groupBy("album_name", "track_name", "artist_name").agg(
        F.array_sort(F.collect_set(F.struct("artist_id"))).alias("of"))  # several where artists share a name
    counted = songs.groupBy("of", "artist_name").agg(F.count("*").alias("songs"))
    placed = _with_genres_and_countries(counted.withColumn("artist_id", F.explode("of.artist_id")), tables)
    return placed.select("country", "fav_genre", "of", "artist_name", "songs").distinct().groupBy("country", "fav_genre").agg(
        F.sum("songs").alias("n_songs"), F.count_distinct("artist_name").alias("n_artists"))


def genre_wellbeing(tables: dict[str, DataFrame]) -> DataFrame:
    """Songs, artists and popularity of each stored genre beside its listeners' wellbeing.

    A song belongs to all genres of its artist and counts once in each.  Songs
    are summed up per artist before genres are joined, so a song isn't repeated
    for each of them.  Genres without songs are kept.
    """
    per_artist = tables["spotify_songs"].groupBy("artist_id").agg(
        F.count("*").alias("songs"), F.sum("popularity").alias("popularity"), F.count("popularity").alias("rated"))
    per_genre = tables["artist_genres_mapping"].join(per_artist, "artist_id").groupBy("genre_id").agg(
        F.count("*").alias("artists"), F.sum("songs").alias("songs"),
        (F.sum("popularity") / F.nullif(F.sum("rated"), F.lit(0))).alias("popularity_mean"))
    genres = tables["genre_results"]
    all_songs = tables["spotify_songs"].agg(F.nullif(F.count("*"), F.lit(0))).scalar()
    all_respondents = genres.agg(F.nullif(F.sum("count"), F.lit(0))).scalar()
    n_songs = F.coalesce("songs", F.lit(0))
    return genres.join(per_genre, "genre_id", "left").select(
        "genre_id", "fav_genre", F.coalesce("artists", F.lit(0)).alias("n_artists"), n_songs.alias("n_songs"),
        "popularity_mean", (n_songs / all_songs).alias("song_share"),
        F.col("count").cast("long").alias("respondents"), (F.col("count") / all_respondents).alias("respondent_share"),
        "effects_mean", "anxiety_mean", "depression_mean", "insomnia_mean")


def plays_quantiles(catalog: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate play-count quantiles per first listed country, exact n."""
    rows = catalog.where(F.col("scrobbles_lastfm").isNotNull()).select(
        split_items("country_lastfm").getItem(0).alias("country"), "scrobbles_lastfm")
    agg = rows.groupBy("country").agg(
        F.count("*").alias("n"),
        F.percentile_approx("scrobbles_lastfm", list(probs), accuracy).alias("_q"),
    )
    return agg.select(
        "country",
        F.posexplode("_q").alias("_i", "value"), "n",
    ).select(
        "country",
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"),
        "n",
        F.col("value").cast("long").alias("value"),
    )


def country_artist_counts(catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximately distinct artist names per listed country."""
    items = catalog.select(
        F.explode(split_items("country_lastfm")).alias("country"),
        F.lower("artist_lastfm").alias("_name"),
    )
    return items.groupBy("country").agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("_name", rsd).alias("approx_artists"),
    )


def hash_collisions(catalog: DataFrame, survey: DataFrame) -> DataFrame:
    """Name-hash ids shared by different lower-cased names, per domain."""
    values = (
        catalog.select(F.lit("artist").alias("domain"), F.col("artist_lastfm").alias("v"))
        .unionByName(catalog.select(
            F.lit("country").alias("domain"), F.explode(split_items("country_lastfm")).alias("v")))
        .unionByName(survey.select(F.lit("genre").alias("domain"), F.col("fav_genre").alias("v")))
        .where(F.col("v").isNotNull())
        .select("domain", F.lower("v").alias("name"))
        .distinct()
        .withColumn("id", name_hash("name"))
    )
    return (
        values.groupBy("domain", "id")
        .agg(F.count("*").alias("n"), F.collect_list("name").alias("_names"))
        .where(F.col("n") > 1)
        .select("domain", "id", F.col("n").cast("int").alias("n_names"),
                F.array_sort("_names").alias("names"))
    )


# ---------------------------------------------------------------------------
# The whole load
# ---------------------------------------------------------------------------

@dataclass
class MusicBuild:
    tracks: DataFrame
    items: DataFrame
    clean_survey: DataFrame
    individuals: DataFrame
    genres: DataFrame
    artist_build: ArtistBuild
    songs: DataFrame
    genre_pairs: DataFrame
    country_items: DataFrame
    country_pairs: DataFrame
    countries: DataFrame


def build_music(spark: SparkSession, data_dir: str) -> MusicBuild:
    """Lazy plans of every table of the daily load."""
    pages = landed.playlist_pages(spark, data_dir)
    items = flatten_playlist(pages)
    tracks = distinct_tracks(items)
    survey = landed.survey_responses(spark, data_dir)
    clean = clean_survey(survey)
    genres = genre_summary(clean)
    ab = build_artists(landed.artist_catalog(spark, data_dir), tracks)
    songs = song_table(items, ab.artists)
    gp = genre_bridge(ab.matched, genres)
    ci = country_items(ab.matched)
    return MusicBuild(
        tracks=tracks, items=items, clean_survey=clean, individuals=individual_survey(clean),
        genres=genres, artist_build=ab, songs=songs, genre_pairs=gp, country_items=ci,
        country_pairs=country_bridge(ci), countries=country_dimension(ci),
    )


class MusicLoadError(RuntimeError):
    """Raised when a blocking constraint is violated; nothing was committed."""


def built_tables(b: MusicBuild, artists: DataFrame) -> dict[str, DataFrame]:
    return {
        "artists": artists,
        "genre_results": b.genres,
        "country": b.countries,
        "artist_country_mapping": b.country_pairs,
        "spotify_songs": b.songs,
        "artist_genres_mapping": b.genre_pairs,
        "individual_survey": b.individuals.drop("fav_genre"),
    }


def constraint_report(spark: SparkSession, b: MusicBuild) -> DataFrame:
    """Violations in the tables as built, before quarantine."""
    tables = built_tables(b, artists_before_quarantine(b.artist_build))
    names = {
        "artists": b.artist_build.qualifying.select(
            "artist_id", F.col("artist_lastfm").alias("artist_name")),
        "genre_results": b.clean_survey.where(F.col("fav_genre").isNotNull()).select(
            "genre_id", "fav_genre"),
    }
    return constraint_violations(spark, tables, SPECS, NON_BLOCKING, names)


def refresh(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Build, validate and merge all seven tables, parents first.

    The matched catalogue rows feed five tables, so they are written once to
    the store (cutting their lineage) instead of being recomputed per table.
    """
    def create(spec: TableSpec) -> None:
        if spec is ARTISTS and not store.exists("artists"):
            store.write(ARTISTS, landed.artist_snapshot(spark, data_dir).select(
                *ARTISTS.schema.fieldNames()))
        else:
            store.create_if_absent(spec)

    with ThreadPoolExecutor(max_workers=len(TABLE_ORDER)) as pool:
        list(pool.map(create, TABLE_ORDER))

    b = build_music(spark, data_dir)
    matched_path = f"{store.root}/_work/matched_artists"
    b.artist_build.matched.write.mode("overwrite").parquet(matched_path)
    matched = spark.read.parquet(matched_path)
    b.artist_build.matched = matched
    b.artist_build.artists = one_artist_per_id(matched.select(
        "artist_id", F.col("artist_lastfm").alias("artist_name"),
        F.col("listeners_lastfm").alias("listeners"), F.col("scrobbles_lastfm").alias("plays")))
    b.songs = song_table(b.items, b.artist_build.artists)
    b.genre_pairs = genre_bridge(matched, b.genres)
    b.country_items = country_items(matched)
    b.country_pairs = country_bridge(b.country_items)
    b.countries = country_dimension(b.country_items)

    batch = built_tables(b, b.artist_build.artists)
    stored = {s.name: store.read(s) for s in TABLE_ORDER}
    merged = {
        "artists": upsert(stored["artists"], batch["artists"], ARTISTS.key),
        "genre_results": upsert(stored["genre_results"], batch["genre_results"], GENRE_RESULTS.key),
        "country": upsert(stored["country"], batch["country"], COUNTRY.key),
        "spotify_songs": upsert(stored["spotify_songs"], batch["spotify_songs"], SONGS.key),
        "individual_survey": upsert(
            stored["individual_survey"], batch["individual_survey"], INDIVIDUAL_SURVEY.key),
        "artist_country_mapping": insert_ignore(
            stored["artist_country_mapping"], batch["artist_country_mapping"], ARTIST_COUNTRY.key),
        "artist_genres_mapping": insert_ignore(
            stored["artist_genres_mapping"], batch["artist_genres_mapping"], ARTIST_GENRES.key),
    }
    # each merged table is computed once, into a snapshot readers do not see
    # yet; the seven writes are independent jobs, submitted side by side
    with ThreadPoolExecutor(max_workers=len(TABLE_ORDER)) as pool:
        paths = pool.map(lambda spec: store.stage(spec, merged[spec.name]), TABLE_ORDER)
        staged = {spec.name: path for spec, path in zip(TABLE_ORDER, paths)}
    written = {spec.name: store.read_staged(spec, staged[spec.name]) for spec in TABLE_ORDER}
    # kept with the tables, as the violations that don't block the load are to be looked at later
    report = materialize(constraint_violations(spark, written, SPECS, NON_BLOCKING), "music-violations")
    blocking = report.where("blocking").collect()
    if blocking:
        raise MusicLoadError(
            "load aborted, blocking constraint violations: "
            + "; ".join(f"{r.table_name}.{r.column_name} {r.rule} x{r.violations}" for r in blocking)
        )
    for spec in TABLE_ORDER:  # parents first
        store.commit(staged[spec.name])
    counts = [(spec.name, written[spec.name].count()) for spec in TABLE_ORDER]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def stored_tables(store: TableStore) -> dict[str, DataFrame]:
    return {s.name: store.read(s) for s in TABLE_ORDER}


# ---------------------------------------------------------------------------
# Jobs: (spark, data folder) -> DataFrame
# ---------------------------------------------------------------------------

def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, name))


def playlist_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed pages and land the distinct tracks as a headed CSV."""
    tracks = distinct_tracks(flatten_playlist(landed.playlist_pages(spark, data_dir)))
    path = new_run_dir(spark, "tracks-csv")
    sinks.write_csv(tracks, path)
    return sinks.read_csv(spark, path, TRACKS)


def tracks_csv_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct tracks as CSV, overwrite once more, and read them back."""
    tracks = distinct_tracks(flatten_playlist(landed.playlist_pages(spark, data_dir)))
    path = new_run_dir(spark, "tracks-roundtrip")
    sinks.write_csv(tracks, path)
    sinks.write_csv(tracks, path)  # overwriting leaves one copy
    return sinks.read_csv(spark, path, TRACKS)


def survey_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, "survey")
    store.create_if_absent(INDIVIDUAL_SURVEY)
    rows = individual_survey(clean_survey(landed.survey_responses(spark, data_dir)))
    stored = store.read(INDIVIDUAL_SURVEY)
    store.write(INDIVIDUAL_SURVEY, upsert(stored, rows.drop("fav_genre"), INDIVIDUAL_SURVEY.key))
    return rows


def genre_summary_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, "genres")
    store.create_if_absent(GENRE_RESULTS)
    genres = genre_summary(clean_survey(landed.survey_responses(spark, data_dir)))
    store.write(GENRE_RESULTS, upsert(store.read(GENRE_RESULTS), genres, GENRE_RESULTS.key))
    return store.read(GENRE_RESULTS)


def survey_genre_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_levels(landed.survey_responses(spark, data_dir))


def survey_effects_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return effects_pivot(clean_survey(landed.survey_responses(spark, data_dir)))


def _artist_build(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ArtistBuild]:
    items = flatten_playlist(landed.playlist_pages(spark, data_dir))
    tracks = distinct_tracks(items)
    return items, build_artists(landed.artist_catalog(spark, data_dir), tracks)


def artist_table_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _artist_build(spark, data_dir)[1].artists


def music_quarantine_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the catalogue rows that the artist build sets aside, with the reason."""
    aside = _artist_build(spark, data_dir)[1].quarantine
    long_name = F.length("artist_lastfm") > ARTISTS.lengths["artist_name"]
    reason = F.concat_ws(",", F.when(F.col("listeners_lastfm").isNull(), "listeners_missing"),
                         F.when(long_name, "name_too_long"))
    return materialize(aside.select("mbid", "artist_lastfm", "country_lastfm", "tags_lastfm", "listeners_lastfm",
                                    "scrobbles_lastfm", reason.alias("reason")), "music-quarantine")


def song_table_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    items, ab = _artist_build(spark, data_dir)
    store = _store(spark, "songs")
    store.create_if_absent(SONGS)
    store.write(SONGS, upsert(store.read(SONGS), song_table(items, ab.artists), SONGS.key))
    return store.read(SONGS)


def song_load_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song table's loads of all fetch days, judged by today's artists."""
    _, build = _artist_build(spark, data_dir)
    return load_history(landed.playlist_pages(spark, data_dir), build.artists)


def orphan_tracks_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    items, ab = _artist_build(spark, data_dir)
    return orphan_tracks(distinct_tracks(items), ab.artists)


def _genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    _, ab = _artist_build(spark, data_dir)
    return genre_bridge(ab.matched, genre_summary(clean_survey(landed.survey_responses(spark, data_dir))))


def artist_genre_bridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the pairs of artist and genre, and return the stored table."""
    return _store(spark, "genre-bridge").insert_new(ARTIST_GENRES, _genre_pairs(spark, data_dir))


def artist_genre_insert_ignore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the bridge pairs into a stored bridge (empty at first), then again."""
    store = _store(spark, "genre-bridge")
    pairs = materialize(_genre_pairs(spark, data_dir), "genre-pairs")
    store.insert_new(ARTIST_GENRES, pairs)
    return store.insert_new(ARTIST_GENRES, pairs)  # adds nothing


def artist_country_bridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the pairs of artist and country, and return the stored table."""
    _, ab = _artist_build(spark, data_dir)
    return _store(spark, "country-bridge").insert_new(ARTIST_COUNTRY, country_bridge(country_items(ab.matched)))


def country_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, ab = _artist_build(spark, data_dir)
    store = _store(spark, "country")
    store.create_if_absent(COUNTRY)
    countries = country_dimension(country_items(ab.matched))
    store.write(COUNTRY, upsert(store.read(COUNTRY), countries, COUNTRY.key))
    return store.read(COUNTRY)


def artist_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge today's artists into the stored snapshot; a rerun changes nothing."""
    _, ab = _artist_build(spark, data_dir)
    store = _store(spark, "artists")
    store.write(ARTISTS, landed.artist_snapshot(spark, data_dir).select(*ARTISTS.schema.fieldNames()))
    for _ in range(2):
        store.write(ARTISTS, upsert(store.read(ARTISTS), ab.artists, ARTISTS.key))
    return store.read(ARTISTS)


def music_daily_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh(spark, data_dir, _store(spark, "music"))


def music_constraint_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    report = constraint_report(spark, build_music(spark, data_dir))
    return report.drop("blocking")


def _refreshed(spark: SparkSession, data_dir: str) -> TableStore:
    store = _store(spark, "music")
    refresh(spark, data_dir, store)
    return store


def catalog_join_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _refreshed(spark, data_dir)
    joined = catalog_join(stored_tables(store))
    path = f"{store.root}/_export/catalog_json"
    sinks.write_json_records(joined, path, compressed=True)
    return sinks.read_json_records(spark, path, joined.schema)


def catalog_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_preview(catalog_join(stored_tables(_refreshed(spark, data_dir))))


def country_genre_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_genre_counts(stored_tables(_refreshed(spark, data_dir)))


def genre_wellbeing_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_wellbeing(stored_tables(_refreshed(spark, data_dir)))


def genre_results_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, "genres")
    store.create_if_absent(GENRE_RESULTS)
    genres = genre_summary(clean_survey(landed.survey_responses(spark, data_dir)))
    store.write(GENRE_RESULTS, upsert(store.read(GENRE_RESULTS), genres, GENRE_RESULTS.key))
    out = store.read(GENRE_RESULTS).withColumnRenamed("genre_id", "id")
    path = f"{store.root}/_export/genre_json"
    sinks.write_json_records(out, path)
    return sinks.read_json_records(spark, path, out.schema)


def catalog_plays_approx_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_quantiles(landed.artist_catalog(spark, data_dir))


def country_artist_approx_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_artist_counts(landed.artist_catalog(spark, data_dir))


def hash_id_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hash_collisions(landed.artist_catalog(spark, data_dir), landed.survey_responses(spark, data_dir))
