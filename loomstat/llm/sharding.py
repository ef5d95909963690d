"""Place documents in shards through a lookup table that the shards fill in turns.

Each shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns claiming their next free slot until the table is full,
so all hold the same number of slots, and adding or removing a shard moves few
documents.  The table has a fixed size and is broadcast: a key's shard is one
lookup.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def fill_table(shards: int, slots: int = SLOTS) -> list[int]:
    """The shard of each slot; ``slots`` must be prime and exceed the number of shards."""
    if not 0 < shards < slots or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the table needs a prime number of slots, more than there are shards")
    table = [-1] * slots
    position = [zlib.crc32(b"offset %d" % s) % slots for s in range(shards)]
    skip = [zlib.crc32(b"skip %d" % s) % (slots - 1) + 1 for s in range(shards)]
    for turn in range(slots):
        shard = turn % shards
        slot = position[shard]
        while table[slot] >= 0:
            slot = (slot + skip[shard]) % slots
        table[slot] = shard
        position[shard] = (slot + skip[shard]) % slots
    return table


def slot_table(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """The filled table as rows of slot and shard."""
    filled = F.from_json(F.lit(json.dumps(fill_table(shards, slots))), "array<int>")
    return spark.range(1).select(F.posexplode(filled).alias("slot", "shard"))


def place_in_shards(docs: DataFrame, shards: int = 64, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``slot`` and ``shard``, which replace columns of the same names.

    Rows with equal ids meet in one shard, which makes a key's place easy to
    find; rows without an id are placed by their text.
    """
    key = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(F.lit(1), id_col))
    keyed = docs.drop("slot", "shard").withColumn("slot", F.pmod(key, F.lit(SLOTS)).cast("int"))
    return keyed.join(F.broadcast(slot_table(docs.sparkSession, shards)), "slot").select(
        *[F.col(f"`{c}`") for c in keyed.columns], "shard")


def write_shards(docs: DataFrame, path: str, shards: int = 64, files_per_shard: int = 4, **columns) -> None:
    """Write ``docs`` below ``path``, a folder ``shard=N`` for each shard.

    A shard is written by ``files_per_shard`` tasks, each with slots of its
    own; raise it with the input, so that a file stays of a handy size.
    ``path`` must not exist yet.
    """
    placed = place_in_shards(docs, shards, **columns)
    (placed.repartition(shards * files_per_shard, "shard", F.col("slot") % files_per_shard)
     .drop("slot").write.partitionBy("shard").parquet(path))
