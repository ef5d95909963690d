"""Incremental loads with Structured Streaming.

Both jobs run a stateful streaming aggregation (the state store keeps one
entry per key and is checkpointed with the query's progress) in ``update``
mode.  Each micro-batch's changed keys are merged by ``foreachBatch`` into a
keyed snapshot table numbered by the batch id: the snapshot of batch ``e`` is
built from the newest snapshot below ``e``, so a batch replayed after a
restart rewrites the same snapshot instead of applying twice.

* :func:`playlist_stream` keeps the current state of every track: the item of
  the page with the latest fetch time, then the highest page id, then the
  first position.  The ordering key is part of the aggregate, so a late page
  never overwrites a newer fetch and a page landed twice changes nothing.
* :func:`survey_stream` keeps per-(genre, spelling) sums and counts; the
  genre summary is finished from them on read, so the result does not depend
  on how lines are grouped into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomstat.operators.tables import TableSpec, TableStore
from loomstat.plans.music import (
    SUMMARY_SUMS,
    clean_survey,
    flatten_playlist,
    genre_summary_from_sums,
)
from loomstat.sources.schemas import PLAYLIST_PAGES, SURVEY_RESPONSES

TRACK_STATE = TableSpec(
    "track_state",
    T.StructType([
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("artist_id", T.LongType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("album_or_single", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("last_fetched_at", T.TimestampType()),
    ]),
    key=["track_id"],
)

#: Bytes of landed files that a micro-batch reads, at most (a larger file is read whole).
BATCH_BYTES = 2 ** 30

GENRE_SUMS = TableSpec(
    "genre_sums",
    T.StructType(
        [T.StructField("genre_id", T.LongType()), T.StructField("fav_genre", T.StringType()),
         T.StructField("n", T.LongType())]
        + [f for name, _ in SUMMARY_SUMS for f in (
            T.StructField(f"{name}_sum", T.DoubleType()), T.StructField(f"{name}_cnt", T.LongType()))]
    ),
    key=["genre_id", "fav_genre"],
)


def _merge_into(store: TableStore, spec: TableSpec):
    def merge(batch: DataFrame, epoch_id: int) -> None:
        prev = store.read_before(spec, epoch_id)
        kept = prev.join(batch.select(*spec.key), on=spec.key, how="left_anti")
        store.write_version(spec, kept.unionByName(batch.select(*spec.schema.fieldNames())), epoch_id)
    return merge


def _arriving(spark: SparkSession, schema: T.StructType, source: str, max_bytes: int) -> DataFrame:
    """Files that land in ``source``, as many at a time as ``max_bytes`` allow.

    Each micro-batch has a fixed cost and writes a snapshot, so many small files share one.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes).parquet(source)


def _run(stream: DataFrame, merge, checkpoint: str, available_now: bool = True, timeout: float | None = None):
    writer = stream.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    q = writer.start()
    if available_now:
        q.awaitTermination(timeout)
    return q


def track_states(pages: DataFrame) -> DataFrame:
    """Latest state per track as a (streaming or batch) aggregate."""
    items = flatten_playlist(pages)
    rank = F.struct(F.col("fetched_at").alias("f"), F.col("page_id").alias("p"), (-F.col("item_pos")).alias("q"))
    packed = F.struct("track_name", "artist_name", "artist_id", "popularity", "album_name",
                      "album_or_single", "release_date", F.col("fetched_at").alias("last_fetched_at"))
    agg = items.groupBy("track_id").agg(F.max(F.struct(rank.alias("k"), packed.alias("v"))).alias("s"))
    return agg.select("track_id", "s.v.*")


def playlist_stream(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                    max_bytes_per_trigger: int = BATCH_BYTES, available_now: bool = True):
    """Start (or resume) the playlist stream over Parquet pages landing in ``source``."""
    pages = _arriving(spark, PLAYLIST_PAGES, source, max_bytes_per_trigger)
    return _run(track_states(pages), _merge_into(store, TRACK_STATE), checkpoint, available_now)


def genre_sums(survey: DataFrame) -> DataFrame:
    clean = clean_survey(survey).where(F.col("fav_genre").isNotNull())
    aggs = [F.count("*").alias("n")]
    for name, col in SUMMARY_SUMS:
        aggs.append(F.sum(F.col(col).cast("double")).alias(f"{name}_sum"))
        aggs.append(F.count(F.col(col)).alias(f"{name}_cnt"))
    return clean.groupBy("genre_id", "fav_genre").agg(*aggs)


def survey_stream(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                  max_bytes_per_trigger: int = BATCH_BYTES, available_now: bool = True):
    """Start (or resume) the survey stream over Parquet forms landing in ``source``."""
    forms = _arriving(spark, SURVEY_RESPONSES, source, max_bytes_per_trigger)
    return _run(genre_sums(forms), _merge_into(store, GENRE_SUMS), checkpoint, available_now)


def current_tracks(store: TableStore) -> DataFrame:
    return store.read(TRACK_STATE)


def current_genre_summary(store: TableStore) -> DataFrame:
    return genre_summary_from_sums(store.read(GENRE_SUMS))
