"""Near-duplicate embeddings by an inverted multi-index.

The two halves of a vector have a codebook each; a pair of centroids, one from
either, is a cell of the product grid.  Every vector is filed in its nearest
cell.  As a query it visits cells in order of distance until they hold a true
neighbour with the target probability, and is compared exactly with what it
finds there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstat.llm.graph import connected_components
from loomstat.session import materialize

LEAST_COSINE = 0.98
#: Share of the pairs at the least cosine whose cell a query must reach.
TARGET_RECALL = 0.9999
#: Vectors the codebooks are fitted on.
SAMPLE = 10_000
#: Vectors of one label in an average cell, and at most in a block that one task compares.
CELL_ROWS = 250
BLOCK_ROWS = 1_000
MOST_CENTROIDS = 256


def _codebook(half: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    centroids = half[rng.choice(len(half), size, replace=False)]
    for _ in range(12):
        nearest = np.argmin((centroids**2).sum(1) - 2 * half @ centroids.T, axis=1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.stack([np.bincount(nearest, column, size) for column in half.T], axis=1)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


class MultiIndex:
    """Codebooks of both halves, and how far a query must look."""

    def __init__(self, sample: np.ndarray, size: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.cut = sample.shape[1] // 2
        size = max(1, min(size, len(sample)))
        self.books = [_codebook(h, size, rng) for h in (sample[:, :self.cut], sample[:, self.cut:])]
        self.size = size
        # vectors at exactly the least cosine from those of the sample show how far away their cells can be
        noise = rng.normal(size=sample.shape)
        noise -= (noise * sample).sum(1, keepdims=True) * sample
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        moved = LEAST_COSINE * sample + np.sqrt(1 - LEAST_COSINE**2) * noise
        own, rows = self.cells(moved), np.arange(len(sample))
        excess = sum(d[rows, part] - d.min(1) for d, part in zip(self._distances(sample), (own // self.size, own % self.size)))
        self.reach = float(np.quantile(excess, TARGET_RECALL)) * 1.05 + 1e-9

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        halves = vectors[:, :self.cut], vectors[:, self.cut:]
        return [(b**2).sum(1) - 2 * h @ b.T for h, b in zip(halves, self.books)]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (d.argmin(1) for d in self._distances(vectors))
        return first * self.size + second

    def visited(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The cells each query visits, nearest first: the sorted halves are combined up to the reach."""
        out = []
        for first, second in zip(*(d - d.min(1, keepdims=True) for d in self._distances(vectors))):
            rows, columns = np.argsort(first), np.argsort(second)
            rows = rows[first[rows] <= self.reach]
            ends = np.searchsorted(second[columns], self.reach - first[rows], side="right")
            cells = np.concatenate([r * self.size + columns[:n] for r, n in zip(rows, ends)])
            out.append(cells[np.argsort(first[cells // self.size] + second[cells % self.size], kind="stable")])
        return out


    def asks(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Whether each vector, as a query, visits each of ``cells``."""
        first, second = (d - d.min(1, keepdims=True) for d in self._distances(vectors))
        return second[:, cells % self.size] <= self.reach - first[:, cells // self.size]


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The third column's vectors at length 1; null if they are zero or hold a null or non-finite number."""
    for batch in batches:
        lists, n = batch.column(2), len(batch)
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        values = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
        owner = np.repeat(np.arange(n), lengths)
        peak = np.zeros(n)
        np.maximum.at(peak, owner, np.abs(values))
        usable = np.isfinite(peak) & (peak > 0)
        # dividing by a power of two is exact and keeps the squares of very large and small numbers in range
        power = np.ldexp(1.0, np.frexp(np.where(usable, peak, 1.0))[1] - 1)
        scaled = np.where(usable[owner], values / power[owner], 1.0)
        norm = np.sqrt(np.bincount(owner, scaled**2, minlength=n))
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        unit = pa.ListArray.from_arrays(pa.array(offsets), pa.array(scaled / norm[owner]), mask=pa.array(~usable))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), unit], names=["id", "label", "vector"])


def _compare(queries: pd.DataFrame, filed: pd.DataFrame, index: MultiIndex | None) -> pd.DataFrame:
    """Links of the queries with the vectors of one block: how many each has, and a member of its group.

    A filed vector counts a link itself only if it doesn't find the query when it asks.
    """
    if not len(queries) or not len(filed):
        return pd.DataFrame({"id": [], "links": [], "other": []})
    left, right = np.stack(queries["vector"].to_numpy()), np.stack(filed["vector"].to_numpy())
    ids, others = queries["id"].to_numpy(), filed["id"].to_numpy()
    near = (left @ right.T >= LEAST_COSINE) & (ids[:, None] != others[None, :])
    links = (near * filed["copies"].to_numpy()).sum(1)
    asks, finds = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    near = near[np.ix_(asks, finds)]
    missed = near & ~index.asks(right[finds], index.cells(left[asks])).T if index and near.size else near & False
    returned = (missed * queries["copies"].to_numpy()[asks, None]).sum(0)
    group, found = ids[asks], others[finds]
    while len(asks):  # both sides take the least id of their links until none changes
        low = np.minimum(group, np.where(near, found, np.iinfo(np.int64).max).min(1))
        reached = np.minimum(found, np.where(near, low[:, None], np.iinfo(np.int64).max).min(0))
        if (low == group).all() and (reached == found).all():
            break
        group, found = low, reached
    return pd.DataFrame({"id": np.concatenate([ids[asks], others[finds]]),
                         "links": np.concatenate([links[asks], returned]),
                         "other": np.concatenate([group, found])})


def embedding_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                         label_col: str = "label") -> DataFrame:
    """One row per vector: id, n_links, component_id, kept.

    Vectors of one label and length are linked at a cosine of ``LEAST_COSINE``
    or more, in double precision.  Vectors that are null or zero, hold a null or
    non-finite number or have no label are linked with nothing.  Equal vectors
    are compared once and counted as often as they occur.
    ``component_id`` is the least id reachable by links; ``kept`` marks it.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    kind = rows.schema["label"].dataType.simpleString()
    rows = rows.mapInArrow(_unit_vectors, f"id long, label {kind}, vector array<double>")
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    classes = materialize(rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                          .withColumn("width", F.size("vector")), "vectors")
    indexes = {}  # by length; where few vectors have a length, one cell holds them all
    for width, labels, total in classes.groupBy("width").agg(F.count_distinct("label"), F.count("*")).collect():
        size = int(np.clip(round((total / labels / CELL_ROWS) ** 0.5), 1, MOST_CENTROIDS))
        if size > 1:
            drawn = classes.where(F.col("width") == width).orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").collect()
            indexes[width] = MultiIndex(np.array([r["vector"] for r in drawn]), size)

    def filed_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby("width"):
                index = indexes.get(width)
                yield part.assign(cell=index.cells(np.stack(part["vector"].to_numpy())) if index else 0)

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rest in batch.groupby("width"):
                index = indexes.get(width)
                for at in range(0, len(rest), 1_000):
                    part = rest.iloc[at:at + 1_000]
                    yield part.assign(cell=index.visited(np.stack(part["vector"].to_numpy()))).explode("cell") if index \
                        else part.assign(cell=0)

    def compared(key: tuple, queries: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
        return _compare(queries, filed, indexes.get(key[1]))

    row = f"id long, label {kind}, width int, vector array<double>, copies long"
    order = ["id", "label", "width", "vector", "copies"]
    place = ["label", "width", "cell"]
    filed = materialize(classes.select(order).mapInPandas(filed_in, f"{row}, cell int"), "cells")
    # a crowded cell is cut into blocks; each query meets each of them once
    blocks = filed.groupBy(place).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = materialize(blocks, "cell-blocks")
    turn = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other_block")
    filed = filed.join(blocks, place).withColumn("block", turn).select("*", every)
    asked = (classes.select(order).mapInPandas(visits, f"{row}, cell int").join(blocks, place)
             .withColumn("other_block", turn).select("*", every.alias("block")))
    key = [*place, "block", "other_block"]
    pair = [*key, "id", "vector", "copies"]
    found = materialize(asked.select(pair).groupBy(*key).cogroup(filed.select(pair).groupBy(*key)).applyInPandas(
        compared, "id long, links long, other long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    named = (classes.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    linked = rows.where(usable).join(named, ["label", "vector"]).select("id", "links", "component")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))
