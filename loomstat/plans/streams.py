"""Jobs that run the streaming loads over a landed data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomstat.operators.tables import TableStore
from loomstat.session import new_run_dir, table_path
from loomstat.streaming import loads


def _landed_glob(data_dir: str, name: str) -> str:
    # the landed table is one Parquet file; a glob lets the file source watch it
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def playlist_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "playlist-stream")
    store = TableStore(spark, f"{root}/tables")
    loads.playlist_stream(spark, _landed_glob(data_dir, "playlist_pages"), store, f"{root}/checkpoint")
    return loads.current_tracks(store)


def survey_stream_genre_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "survey-stream")
    store = TableStore(spark, f"{root}/tables")
    loads.survey_stream(spark, _landed_glob(data_dir, "survey_responses"), store, f"{root}/checkpoint")
    return loads.current_genre_summary(store)
