"""Readers of the landed tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomstat.session import table_path
from loomstat.sources import schemas


def _read(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def artist_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "artist_catalog", schemas.ARTIST_CATALOG)


def playlist_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "playlist_pages", schemas.PLAYLIST_PAGES)


def survey_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "survey_responses", schemas.SURVEY_RESPONSES)


def artist_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "artist_snapshot", schemas.ARTIST_SNAPSHOT)


def car_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "car_lines", schemas.CAR_LINES)


def sleep_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "sleep_records", schemas.SLEEP_RECORDS)


def grain_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "grain_images", schemas.GRAIN_IMAGES)
