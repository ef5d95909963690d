"""Token ids in files of Simple-8b words, and back.

A 64-bit word holds a 4-bit selector and 60 bits of ids; the selector says how
many ids share them, from 60 ids of one bit to one of 60.  An id that needs
more bits follows its escape selector in a word of its own.  Ids are packed in
blocks, and each document keeps where its blocks begin, so that any block can
be decoded alone and all words of a selector are decoded at once.  Documents
are rows of Parquet files, whose numbers rise with the document id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.bpe import FragmentEncoder, read_tokenizer
from loomstat.llm.ordering import running_total
from loomstat.llm.text_arrays import flat_bytes, slices
from loomstat.llm.worker_cache import kept

#: Ids in a word, by selector; the width of each is 60 bits shared out.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 15
BLOCK = 512
_FILE = "doc_id long, n_tokens long, words binary, block_starts array<int>, part int"


def pack(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of all blocks in turn, and the number of words of each; ``ends`` are the blocks' ends in ``ids``."""
    ids = ids.astype(np.uint64)
    if not len(ids):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    place = np.arange(len(ids))
    room = np.repeat(ends, ends - starts) - place
    selectors = np.where(ids >> np.uint64(60), ESCAPE, 0)
    for selector, count in enumerate(COUNTS[1:], 1):
        wide = np.where(ids >> np.uint64(60 // count), place, len(ids))
        free = np.minimum.accumulate(wide[::-1])[::-1] - place  # ids from here on that are narrow enough
        fits = (free >= count) & (room >= count)
        if not fits.any():
            break
        selectors[fits] = selector
    steps = np.append(COUNTS, [1, 1])[selectors]
    at, block = starts[ends > starts], np.flatnonzero(ends > starts)
    chosen, owners = [], []
    while len(at):  # all blocks take their next word together
        chosen.append(at)
        owners.append(block)
        at = at + steps[at]
        going = at < ends[block]
        at, block = at[going], block[going]
    firsts, owners = np.concatenate(chosen), np.concatenate(owners)
    order = np.argsort(firsts, kind="stable")
    firsts, owners = firsts[order], owners[order]
    kind = selectors[firsts]
    words = kind.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(kind[kind != ESCAPE]):
        count, rows = int(COUNTS[selector]), np.flatnonzero(kind == selector)
        for k in range(count):
            words[rows] |= ids[firsts[rows] + k] << np.uint64(k * (60 // count))
    escaped = np.flatnonzero(kind == ESCAPE)
    sizes = np.bincount(owners, minlength=len(ends)) + np.bincount(owners[escaped], minlength=len(ends))
    return np.insert(words, escaped + 1, ids[firsts[escaped]]), sizes


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids of packed words, as 64-bit numbers."""
    kind = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), dtype=bool)
    for at in np.flatnonzero(kind == ESCAPE):  # the word after an escape is no selector word
        if not raw[at]:
            raw[at + 1] = True
    counts = np.append(COUNTS, [0, 0])[kind]
    counts[raw] = 1
    starts = np.cumsum(counts) - counts
    out = np.empty(int(counts.sum()), dtype=np.uint64)
    out[starts[raw]] = words[raw]
    kind[raw] = ESCAPE
    for selector in np.unique(kind[kind != ESCAPE]):
        count, rows = int(COUNTS[selector]), np.flatnonzero(kind == selector)
        width = 60 // count
        for k in range(count):
            out[starts[rows] + k] = (words[rows] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    return out


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every text, each followed by ``end_id``, below ``path`` in rising order of document id.

    The tokenizer must be a plain byte-level one; the file defaults to
    ``$TOKENIZER_DIR/byte_bpe_50k.json``.  Null and empty texts have the end id
    alone.  Rows without an id come first, rows that repeat an id in order of
    their text.  ``path`` must not exist yet.
    """
    source, content = read_tokenizer(tokenizer_file)
    definition = docs.sparkSession.sparkContext.broadcast(content)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(f"fragments-{source}", lambda: FragmentEncoder(definition.value))
        for batch in batches:
            offsets = flat_bytes(batch.column(1))[1]
            for a, b in slices(offsets, 1 << 21):
                part = batch.slice(a, b - a)
                ids, ends = encoder.encode(part.column(1))
                ids, sizes = np.insert(ids, ends[1:], end_id), np.diff(ends) + 1
                blocks = -(-sizes // BLOCK)
                first_block = np.cumsum(blocks) - blocks
                lengths = np.full(blocks.sum(), BLOCK)
                lengths[first_block + blocks - 1] = sizes - (blocks - 1) * BLOCK
                words, in_block = pack(ids, np.cumsum(lengths))
                edges = np.concatenate([[0], np.cumsum(in_block)])
                own = edges[first_block]
                blob = words.astype("<u8").tobytes()
                cuts = np.append(own, len(words)) * 8
                begins = (edges[:-1] - np.repeat(own, blocks)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()),
                     pa.array([blob[x:y] for x, y in zip(cuts[:-1].tolist(), cuts[1:].tolist())], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.append(first_block, len(begins)).astype(np.int32)), pa.array(begins)),
                     part.column(2)], names=["doc_id", "n_tokens", "words", "block_starts", "part"])

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .withColumn("part", F.spark_partition_id()).mapInArrow(packed, _FILE).write.parquet(path))


def decode_block(words: bytes, block_starts: Sequence[int], block: int) -> np.ndarray:
    """The ids of one block of a document, without reading the others."""
    ends = [*block_starts[1:], len(words) // 8]
    return unpack(np.frombuffer(words, "<u8")[block_starts[block]:ends[block]])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids and ``part``, the number of its file."""
    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = unpack(np.frombuffer(b"".join(part.column(2).to_pylist()), "<u8")).astype(np.int64)
                ends = np.concatenate([[0], np.cumsum(part.column(1).to_numpy())]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)),
                     part.column(3)], names=["doc_id", "n_tokens", "ids", "part"])

    return (spark.read.schema(_FILE).parquet(path).select("doc_id", "n_tokens", "words", "part")
            .mapInArrow(unpacked, "doc_id long, n_tokens long, ids array<long>, part int"))


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document stands in the files: doc_id, start, n_tokens, and ids_crc32 of its ids as read back.

    ``start`` counts the ids of all documents before it; the checksum is that
    of the ids as little-endian unsigned 32-bit numbers.
    """
    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = unpack(np.frombuffer(b"".join(part.column(2).to_pylist()), "<u8")).astype("<u4").tobytes()
                ends = 4 * np.cumsum(part.column(1).to_numpy())
                sums += [zlib.crc32(ids[a:b]) for a, b in zip([0, *ends.tolist()], ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3), pa.array(sums, pa.int64())],
                names=["doc_id", "n_tokens", "part", "ids_crc32"])

    read = (spark.read.schema(_FILE).parquet(path).select("doc_id", "n_tokens", "words", "part")
            .mapInArrow(checked, "doc_id long, n_tokens long, part int, ids_crc32 long"))
    placed = running_total(read, "n_tokens", "end", "part", ["doc_id", "ids_crc32"])
    return placed.select("doc_id", (F.col("end") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")
