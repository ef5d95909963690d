"""From raw documents to training pieces: drop toxic texts and near duplicates, mix the sources, encode.

Each stage takes the documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomstat.llm.mixing import mixed_documents
from loomstat.llm.near_duplicates import drop_near_duplicates
from loomstat.llm.pieces import encode_pieces
from loomstat.llm.toxicity import toxicity
from loomstat.session import new_run_dir, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that aren't toxic."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return toxicity(docs, labels).where("not toxic").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, which share four fifths of their shingles."""
    return drop_near_duplicates(docs, least_percent=80)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of each document: doc_id, pieces."""
    return encode_pieces(docs).select("doc_id", "pieces")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("source mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the documents of ``data_dir``; each one's result is written and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
