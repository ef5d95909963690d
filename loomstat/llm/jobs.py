"""The jobs of this subpackage over the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm import (bpe, collocations, embedding_duplicates, fingerprints, mixing, near_duplicates, pieces, sharding,
                          token_counts, token_files, toxicity, url_filter, whitening)
from loomstat.session import new_run_dir, table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of each document, and whether it is toxic: doc_id, severity, toxic."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.toxicity(docs, _table(spark, data_dir, "labels")).select("doc_id", "severity", "toxic")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, and its likeness to those of an edited copy and of the next document."""
    return fingerprints.edit_resistance(_table(spark, data_dir, "documents"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of each document: doc_id, n_shingles, component_id, kept."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document: doc_id, n_bytes, n_tokens, over_limit."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each document: doc_id, size, source_size, target, taken."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    size = mixing.word_count(F.col("text"))
    return mixed.select("doc_id", size.alias("size"), "mix.source_size", "mix.target",
                        (size * F.col("mix.copies")).alias("taken"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as packed files and index them: doc_id, start, n_tokens, ids_crc32."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path)
    return token_files.token_file_index(spark, path)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on each page's address: page_id, host, path, rule, verdict."""
    return url_filter.filter_urls(_table(spark, data_dir, "pages"))


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of each embedding: vec_id, n_links, component_id, kept."""
    return embedding_duplicates.embedding_duplicates(_table(spark, data_dir, "embeddings"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of each document, decoded again: doc_id, n_pieces, pieces, restored (the text came back whole)."""
    coded = pieces.decode_pieces(pieces.encode_pieces(_table(spark, data_dir, "documents")))
    return coded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces",
                        (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("restored"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents in shards and read back which holds which: doc_id, shard."""
    path = new_run_dir(spark, "shards")
    docs = _table(spark, data_dir, "documents")
    sharding.write_shards(docs, path)
    written = docs.select("doc_id").schema.add("shard", "integer")
    return spark.read.schema(written).parquet(path)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding on the eight directions of greatest spread: vec_id, component, whitened and how good the fit is."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def document_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document and their text again, as digests: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    coded = bpe.decode_bpe(bpe.encode_bpe(_table(spark, data_dir, "documents")))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 closest collocations of each language: lang, rank, phrase, a, l, r, n, score."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
