"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last seven bytes ends a chunk wherever it meets the
block size; each chunk adds one character to the signature.  An edit changes
only the characters of the chunks it touches, so likeness is read off the edit
distance of two signatures made with the same block size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.llm.ordering import range_buckets
from loomstat.llm.text_arrays import mix, span_hashes

LEAST_BLOCK = 3
LENGTH = 64
WINDOW = 7
#: Signatures without so many characters in common in a row are unrelated.
COMMON_RUN = 4
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_LETTERS = np.frombuffer(ALPHABET.encode(), np.uint8)
_EDITS = ("id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")
_CODES = np.full(256, 64, dtype=np.uint8)
_CODES[_LETTERS] = np.arange(64)


def _signature(data: np.ndarray, rolling: np.ndarray, block: int) -> str:
    ends = np.flatnonzero(rolling % np.uint64(block) == block - 1) + 1
    ends = ends[:LENGTH - 1]
    if not len(ends) or ends[-1] < len(data):
        ends = np.append(ends, len(data))
    chunks = span_hashes(data, np.concatenate([[0], ends[:-1]]), ends)
    return _LETTERS[chunks >> np.uint64(58)].tobytes().decode()


def fingerprint(text: str | None) -> str:
    """``block:signature:signature at twice the block``, equal for equal texts; null counts as empty."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    if not len(data):
        return f"{LEAST_BLOCK}::"
    rolling = np.zeros(len(data), dtype=np.uint64)
    for back in range(min(WINDOW, len(data))):
        rolling[back:] += (data[:len(data) - back].astype(np.uint64) + np.uint64(1)) << np.uint64(8 * back)
    rolling = mix(rolling) >> np.uint64(16)
    block = LEAST_BLOCK
    while block * LENGTH < len(data):
        block *= 2
    first = _signature(data, rolling, block)
    while block > LEAST_BLOCK and len(first) < LENGTH // 2:
        block //= 2
        first = _signature(data, rolling, block)
    return f"{block}:{first}:{_signature(data, rolling, 2 * block)}"


def _common_lengths(pairs: Sequence[tuple[str, str]]) -> np.ndarray:
    """Length of the longest common subsequence of each pair of signatures, a bit for each character."""
    codes = np.full((2, LENGTH, len(pairs)), 64, dtype=np.uint8)
    for i, pair in enumerate(pairs):
        for side, signature in enumerate(pair):
            codes[side, :len(signature), i] = _CODES[np.frombuffer(signature.encode(), np.uint8)]
    row = np.arange(len(pairs))
    places = np.zeros((len(pairs), 65), dtype=np.uint64)
    for i in range(LENGTH):
        places[row, codes[0, i]] |= np.uint64(1 << i)
    places[:, 64] = 0
    open_bits = np.full(len(pairs), 2**64 - 1, dtype=np.uint64)
    for i in range(LENGTH):
        hit = open_bits & places[row, codes[1, i]]
        open_bits = (open_bits + hit) | (open_bits - hit)
    return np.bitwise_count(~open_bits).astype(np.int64)


def likeness(left: Sequence[str], right: Sequence[str]) -> np.ndarray:
    """1 less the edit distance (insertions and deletions) relative to both lengths, for pairs of fingerprints.

    Signatures of equal block size are compared; the best counts.  Block sizes
    more than a factor of two apart, or no common run, give 0; equal
    fingerprints give 1.
    """
    out = np.zeros(len(left))
    owners, pairs = [], []
    for i, (a, b) in enumerate(zip(left, right)):
        if a == b:
            out[i] = 1
            continue
        (block_a, *sigs_a), (block_b, *sigs_b) = a.split(":"), b.split(":")
        by_block = {int(block_b) * (1 + k): s for k, s in enumerate(sigs_b)}
        for k, x in enumerate(sigs_a):
            y = by_block.get(int(block_a) * (1 + k), "")
            run = min(COMMON_RUN, len(x), len(y))
            if run and any(x[j:j + run] in y for j in range(len(x) - run + 1)):
                owners.append(i)
                pairs.append((x, y))
    if pairs:
        sizes = np.array([len(x) + len(y) for x, y in pairs])
        np.maximum.at(out, owners, 2 * _common_lengths(pairs) / sizes)
    return out


def _with_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the row after it in its bucket; one row is held back between batches."""
    held: list[tuple] = []
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            rows = held + [(*row, text or "", fingerprint(text)) for *row, text in zip(
                *(part.column(c).to_pylist() for c in ("bucket", "borrowed", "id", "text")))]
            held = rows[-1:]
            done = [(x, y) for x, y in zip(rows, rows[1:]) if x[0] == y[0] and not x[1]]
            out: dict[str, list] = {k: [] for k in ("id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint")}
            for (_, _, key, text, own), (_, _, _, following, _) in done:
                moved = len(text) // 3
                edited = text[:len(text) - moved] + following[:moved]
                for name, value in zip(out, (key, len(text), hashlib.sha256(edited.encode()).hexdigest(), own,
                                             fingerprint(edited))):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["id"], pa.int64()), pa.array(out["n_chars"], pa.int64()),
                 *(pa.array(out[k], pa.string()) for k in list(out)[2:]),
                 pa.array(likeness(out["fingerprint"], out["edited_fingerprint"])),
                 pa.array(likeness(out["fingerprint"], [y[4] for _, y in done]))],
                names=[*out, "near_edited", "near_next"])


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          out_col: str = "fingerprint") -> DataFrame:
    """One row per document: id and fingerprint.  Null texts count as empty; repeated rows stay."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.string())], names=["id", "print"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(id_col, text_col).mapInArrow(marked, f"id {kind}, print string")
            .select(F.col("id").alias(id_col), F.col("print").alias(out_col)))


def edit_resistance(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints survive edits: each document against an edited copy and against the next one.

    Documents stand in falling order of id, the first after the last.  The
    edited copy has the last third of the characters (rounded down) replaced
    by as many from the start of the next document, or all it has.  Returns id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next.  Null texts count as empty; rows that repeat an id follow in
    order of text, and rows without an id come last.
    """
    spark = docs.sparkSession
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = range_buckets(slim, "id", "bucket", 4 * parts).withColumn(
        "bucket", F.when(F.col("id").isNull(), -1).otherwise(F.col("bucket")))
    # a bucket's last row is followed by the first of the next bucket: one borrowed row for each bucket
    tops = cut.groupBy("bucket").agg(F.max("id").alias("id")).orderBy(F.desc("bucket")).collect()
    turned = [(top.id, before.bucket) for top, before in zip(tops, tops[-1:] + tops[:-1])]
    heads = spark.createDataFrame(turned, "top long, to int")
    lent = cut.join(F.broadcast(heads), F.col("id").eqNullSafe(F.col("top"))).select(
        F.col("to").alias("bucket"), "id", "text", F.lit(True).alias("borrowed"))
    lined_up = cut.withColumn("borrowed", F.lit(False)).unionByName(lent)
    return (lined_up.select("bucket", "borrowed", "id", "text").repartition(parts, "bucket")
            .sortWithinPartitions("bucket", "borrowed", F.desc_nulls_last("id"), "text")
            .mapInArrow(_with_edits, _EDITS).withColumnRenamed("id", id_col))
