"""Near-duplicate documents by min-max hashing of word shingles.

Each of the hash functions gives two signature values, the least and the
greatest hash of a document's shingles, so half as many hashes are evaluated
for a signature of the same length.  A few values form a band, the fewer the
less alike documents may be; those that agree on a band are neighbours in it,
and likely pairs are confirmed on their full shingle sets.  Of a crowded band,
only the nearest rows are paired at first; what they leave unjoined is then
compared whole, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstat.llm.graph import connected_components
from loomstat.llm.text_arrays import flat_bytes, mix, shingle_sets, slices
from loomstat.llm.worker_cache import release_memory
from loomstat.operators.ordinal import with_position
from loomstat.session import materialize

WIDTH = 5
HASHES = 90
#: Rows of a band that follow a row in sorted order and are compared with it.
NEIGHBOURS = 12
#: The same for a band with more rows than that, most of which are often copies of one text.
CROWDED_NEIGHBOURS = 2
#: Rows, and shingles in all their sets, of an average block of a crowded band.
BLOCK_ROWS = 1_000
BLOCK_SHINGLES = 2_000_000
#: Shared shingles of each 100 in either of two linked documents, at least.
LEAST_PERCENT = 85
#: Size of the bit table that keeps most texts without a likely partner out of a shuffle.
FILTER_BITS = 1 << 27
_MULTIPLIERS = np.random.default_rng(17).integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)

_SKETCH = "id long, n_shingles long, digest_a long, digest_b long, bands array<long>, orders array<long>, bits array<long>"


def band_values(least_percent: int) -> int:
    """Signature values of a band: the most with which under one in a million pairs at the threshold shares no band."""
    alike, values = least_percent / 100, 2 * HASHES
    return max(n for n in range(1, 9) if values % n == 0 and (n == 1 or (1 - alike ** n) ** (values // n) < 1e-6))


def most_unlike_bits(least_percent: int) -> int:
    """Unlike bits, of one kept of each signature value, that a likely pair may have: 4.4 deviations over the mean."""
    unlike = (1 - least_percent / 100) / 2
    return round(2 * HASHES * unlike + 4.4 * sqrt(2 * HASHES * unlike * (1 - unlike)))


def min_max_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of least and greatest hashes, in turn, for each non-empty set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    shingles = np.concatenate(sets)
    out = np.empty((len(sets), 2 * HASHES), dtype=np.uint64)
    for k, multiplier in enumerate(_MULTIPLIERS):
        hashed = shingles * multiplier
        out[:, 2 * k] = np.minimum.reduceat(hashed, starts)
        out[:, 2 * k + 1] = np.maximum.reduceat(hashed, starts)
    return out


def _band_columns(signatures: np.ndarray, width: int) -> dict[str, np.ndarray]:
    mixed = mix(signatures)
    bands = 2 * HASHES // width
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(mixed), bands)).copy()
    for k in range(width):
        keys = mix(keys * np.uint64(31) + mixed[:, k::width])
    orders = np.zeros_like(keys)
    for k in range(8):  # a byte of each of the values after the band: like documents sort side by side
        following = np.roll(mixed, -width - k, axis=1)[:, ::width]
        orders = (orders << np.uint64(8)) | (following >> np.uint64(56))
    single = np.zeros((len(mixed), 192), dtype=np.uint8)
    single[:, :2 * HASHES] = mixed & np.uint64(1)
    bits = np.packbits(single, axis=1).view(np.uint64)
    return {"bands": keys, "orders": orders, "bits": bits}


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flat_bytes(batch.column(1))
        for a, b in slices(offsets):
            sets = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], WIDTH)
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            full = np.flatnonzero(sizes)
            lists = {name: [None] * len(sets) for name in ("bands", "orders", "bits")}
            digests = np.zeros((2, len(sets)), np.int64)
            if len(full):
                kept = [sets[i] for i in full]
                found = _band_columns(min_max_signatures(kept), width)
                for name in lists:
                    for i, row in zip(full.tolist(), found[name].view(np.int64)):
                        lists[name][i] = row
                starts = np.cumsum([0, *map(len, kept[:-1])])
                once = mix(np.concatenate(kept) + np.uint64(7))
                digests[0, full] = np.add.reduceat(once, starts).view(np.int64)
                digests[1, full] = np.add.reduceat(mix(once + np.uint64(11)), starts).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a).cast(pa.int64()), pa.array(sizes), *map(pa.array, digests),
                 *(pa.array(column, pa.list_(pa.int64())) for column in lists.values())],
                names=["id", "n_shingles", "digest_a", "digest_b", *lists])
    release_memory()


def _neighbour_pairs(batches: Iterator[pa.RecordBatch], least_percent: int) -> Iterator[pa.RecordBatch]:
    """Likely pairs among rows sorted by band and order; only the last few rows are carried over.

    The first and the last band, which may go on in another task, follow with no partner.
    """
    tail, most_unlike, edges = None, most_unlike_bits(least_percent), []
    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        fresh = 0 if tail is None else tail.shape[1]
        rows = rows if tail is None else np.concatenate([tail, rows], axis=1)
        band, ids, sizes, *bits = rows
        edges = [*edges[:1], *band[[0, -1]].tolist()] if len(band) else edges
        ends = np.append(np.flatnonzero(band[1:] != band[:-1]) + 1, len(band))
        crowded = np.repeat(np.diff(ends, prepend=0) > NEIGHBOURS + 1, np.diff(ends, prepend=0))
        found = []
        for step in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
            x = np.arange(max(0, fresh - step), len(ids) - step)
            x = x[(band[x] == band[x + step]) & ((step <= CROWDED_NEIGHBOURS) | ~crowded[x])]
            y = x + step
            small, large = np.minimum(sizes[x], sizes[y]), np.maximum(sizes[x], sizes[y])
            unlike = sum(np.bitwise_count((part[x] ^ part[y]).view(np.uint64)) for part in bits)
            near = (100 * small >= least_percent * large) & (unlike <= most_unlike)
            found.append(np.stack([ids[x[near]], ids[y[near]]]))
        tail = rows[:, -NEIGHBOURS:]
        if found:
            pairs = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs.min(axis=0)), pa.array(pairs.max(axis=0))], names=["a", "b"])
    yield pa.RecordBatch.from_arrays([pa.array(edges, pa.int64()), pa.nulls(len(edges), pa.int64())], names=["a", "b"])
    release_memory()


def _likely_members(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id may be in ``members``, by a bit table of fixed size that every task reads."""
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    words = members.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    table[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    shared = texts.sparkSession.sparkContext.broadcast(table.tobytes())

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(shared.value, dtype=np.uint64)
        for batch in batches:
            slots = batch.column(2).to_numpy()
            hit = (bits[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1)
            yield batch.filter(pa.array(hit.astype(bool))).select([0, 1])

    return texts.withColumn("slot", slot).mapInArrow(passing, "id long, text string")


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flat_bytes(batch.column(1))
        for a, b in slices(offsets):
            sets = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], WIDTH)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a).cast(pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["id", "shingles"])
    release_memory()


def _sets_of(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The full shingle set of each id in ``members``."""
    return materialize(
        _likely_members(texts, members).join(members, "id", "left_semi").mapInArrow(_full_sets, "id long, shingles array<long>")
        .dropDuplicates(["id"]), "shingle-sets")


def _joining_links(rows: pd.DataFrame, least_percent: int) -> pd.DataFrame:
    """Links that join components among the rows of two blocks (or of one); a pair of components needs one link."""
    ids, sizes, block = (rows[c].to_numpy() for c in ("id", "n_shingles", "block"))
    component = rows["component"].to_numpy().copy()
    bits, sets = np.stack(rows["bits"].to_numpy()).view(np.uint64), rows["shingles"].to_numpy()
    one_block, most_unlike = (block == block[0]).all(), most_unlike_bits(least_percent)
    links = []
    for x in range(len(ids) - 1):
        rest = slice(x + 1, None)
        unlike = np.bitwise_count(bits[rest] ^ bits[x]).sum(1)
        near = ((component[rest] != component[x]) & (one_block | (block[rest] != block[x]))
                & (100 * np.minimum(sizes[rest], sizes[x]) >= least_percent * np.maximum(sizes[rest], sizes[x]))
                & (unlike <= most_unlike))
        for y in np.flatnonzero(near) + x + 1:
            if component[y] != component[x]:
                shared = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * shared >= least_percent * (sizes[x] + sizes[y] - shared):
                    links.append((ids[x], ids[y]))
                    component[component == component[y]] = component[x]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _crowded_links(texts: DataFrame, classes: DataFrame, components: DataFrame, cut: DataFrame,
                   least_percent: int) -> DataFrame | None:
    """Links between ``components`` in bands with more rows than are paired as neighbours; None without such bands.

    All rows of such a band are compared, block by block, so no link is lost
    however many documents share a band.  So are those of the bands in ``cut``,
    which may have been spread over two tasks.
    """
    placed = classes.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "n_shingles", "bits", F.coalesce("component", "id").alias("component"), F.explode("bands").alias("band"))
    least = F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)
    crowded = materialize(
        placed.groupBy("band").agg(F.count("*").alias("rows"), F.min("component").alias("low"),
                                   F.max("component").alias("high"), F.ceil(least).cast("int").alias("blocks"))
        .where("low != high").join(cut, "band", "left")
        .where((F.col("rows") > NEIGHBOURS + 1) | F.col("edge")).select("band", "blocks"), "crowded-bands")
    if crowded.isEmpty():
        return None
    rows = materialize(placed.join(crowded, "band"), "crowded-rows")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (rows.join(_sets_of(texts, rows.select("id").distinct()), "id").withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}))
    return materialize(dealt.groupBy("band", "first", "second").applyInPandas(
        lambda rows: _joining_links(rows, least_percent), "a long, b long"), "crowded-links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    least_percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per document: id, n_shingles, component_id, kept.

    Documents are linked when 100 * shared shingles >= ``least_percent`` *
    shingles of either.
    ``component_id`` is the least id reachable by links, ``kept`` marks the
    document that bears it.  Documents with equal shingle sets are handled as
    one, so copies never form pairs.  A document without words (null or empty
    text) is linked with nothing and kept.  Rows that repeat an id keep one row
    each; a null id gives a null component and is kept.  Other columns of
    ``docs`` play no part.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    width = band_values(least_percent)
    sketches = materialize(texts.mapInArrow(lambda batches: _sketches(batches, width), _SKETCH), "sketches")
    digest = ["n_shingles", "digest_a", "digest_b"]
    classes = materialize(
        sketches.where("n_shingles > 0 and id is not null").groupBy(*digest).agg(
            F.min("id").alias("id"),
            *[F.first(c).alias(c) for c in ("bands", "orders", "bits")]), "classes")
    banded = classes.select(
        "id", "n_shingles", *[F.col("bits")[k].alias(f"bits_{k}") for k in range(3)], F.inline(F.arrays_zip("bands", "orders")))
    # ranges of (band, order) also split a band that very many documents share
    pairs = (banded.repartitionByRange("bands", "orders").sortWithinPartitions("bands", "orders", "id")
             .select("bands", "id", "n_shingles", "bits_0", "bits_1", "bits_2")
             .mapInArrow(lambda batches: _neighbour_pairs(batches, least_percent), "a long, b long").distinct())
    found = materialize(pairs, "pairs")
    pairs, cut = found.where("b is not null"), found.where("b is null").select(F.col("a").alias("band"), F.lit(True).alias("edge"))
    members = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = _sets_of(texts, members)
    shared = F.size(F.array_intersect("x", "y"))
    links = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
             .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
             .where(100 * shared >= least_percent * (F.size("x") + F.size("y") - shared)).select("a", "b"))
    components = connected_components(links)
    more = _crowded_links(texts, classes, components, cut, least_percent)
    if more is not None:
        components = connected_components(components.toDF("a", "b").unionByName(more))
    named = (classes.select(*digest, "id").join(components.withColumnRenamed("node", "id"), "id", "left")
             .select(*digest, F.coalesce("component", "id").alias("component")))
    return (sketches.select("id", *digest).join(named, digest, "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, columns unchanged.

    Different texts under one id count as different documents, equal ones as
    copies.  Rows without an id stay.
    """
    text_hash = F.xxhash64(text_col)
    shared_ids = docs.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.min(text_hash).alias("low"), F.max(text_hash).alias("high")).where("low != high")
    if not shared_ids.isEmpty():  # number the rows in order of their ids, and judge them by these numbers
        number = "__number_in_order_of_ids"
        numbered = with_position(docs.where(F.col(id_col).isNotNull()), [id_col, text_col], name=number)
        return (drop_near_duplicates(numbered, number, text_col, least_percent).select(docs.columns)
                .unionByName(docs.where(F.col(id_col).isNull())))
    rest = near_duplicates(docs, id_col, text_col, least_percent).where("not kept").select(id_col).distinct()
    kept = docs.join(rest, id_col, "left_anti")
    turn = "__turn_among_equal_ids"
    without_id = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    first = Window.partitionBy(id_col, without_id).orderBy(text_col)
    return kept.withColumn(turn, F.row_number().over(first)).where(F.col(turn) == 1).drop(turn)
