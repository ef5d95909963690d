"""Collocations: phrases whose words keep company more often than apart.

Every word of the corpus points to the phrase that begins there.  Tasks sum up
equal pointers of their texts and send them on by their leading words, so that
one task sees all phrases of a range.  There a multikey three-way quicksort
splits the pointers: each partition takes a pivot for its current word; those
equal to it go on to the next word, and their number is the count of the phrase
so far.  Partitions too small to hold a frequent phrase are abandoned.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstat.llm.text_arrays import flat_bytes, slices
from loomstat.session import materialize

#: Words of the longest phrases; three numbers of 21 bits make up a pointer's key.
LONGEST = 3
CHUNK_WORDS = 1 << 20
SLICE = 1 << 22
#: Pointers that one task sorts, and documents and pointers of each that show where to cut the ranges.
TASK_POINTERS = 1_000_000
SAMPLED_DOCUMENTS = 2_000
SAMPLED_POINTERS = 50
#: What a byte is: part of a word, space between words, or the end of a piece that no phrase crosses.
_WORD, _SPACE, _END = 0, 1, 2
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = _SPACE
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _END
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in turn, lower-cased, and the number of the piece that each stands in."""
    data, offsets = flat_bytes(texts)
    kind = _KIND[data]
    inside = kind == _WORD
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    piece = np.cumsum(kind == _END, dtype=np.int32)[starts] + np.searchsorted(offsets, starts, side="right")
    letters = _LOWER[data[inside]]
    edges = np.append(np.cumsum(inside, dtype=np.int32)[starts].astype(np.int64) - 1, len(letters))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(letters)])
    return words, piece


def _pointers(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Distinct pointers of the texts in rising order, chunk by chunk.

    Each chunk gives its sorted vocabulary, the words of each pointer as places
    in it from 1 on (0: the piece has ended), and how often the pointer occurs.
    """
    words, piece = _words(texts)
    for at in range(0, len(words), CHUNK_WORDS):
        size = min(CHUNK_WORDS, len(words) - at)
        numbered = words.slice(at, size + LONGEST - 1).dictionary_encode()
        order = pc.sort_indices(numbered.dictionary)
        place = np.empty(len(order), np.int64)
        place[order.to_numpy()] = np.arange(1, len(order) + 1)
        ids = np.append(place[numbered.indices.to_numpy()], np.zeros(LONGEST, np.int64))
        own = np.append(piece[at:at + size + LONGEST - 1], np.full(LONGEST, -1))
        key = np.zeros(size, np.int64)
        for k in range(LONGEST):
            key = (key << 21) | np.where(own[k:k + size] == own[:size], ids[k:k + size], 0)
        key, counts = np.unique(key, return_counts=True)
        columns = [(key >> (21 * k)) & ((1 << 21) - 1) for k in reversed(range(LONGEST))]
        yield numbered.dictionary.take(order), np.stack(columns, axis=1), counts


def frequent_phrases(pointers: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Phrases that at least ``least`` pointers begin with: a pointer to each, its number of words, and its count.

    A multikey three-way quicksort over all partitions at once.  Partitions are
    numbers that the pointers carry, so nothing is moved.
    """
    at = np.random.default_rng(len(pointers)).permutation(len(pointers))  # any member makes a fair pivot
    part, depth = np.zeros(len(at), np.int64), np.zeros(1, np.int64)
    while len(at):
        value = pointers[at, depth[part]]
        pivot = np.zeros(len(depth), pointers.dtype)
        pivot[part] = value
        side = 3 * part + 1 + np.sign(value - pivot[part])
        sizes = np.bincount(side, weights[at], 3 * len(depth)).astype(np.int64)
        member = np.zeros(len(sizes), np.int64)
        member[side] = at
        goes_on = sizes >= least
        equal = np.arange(1, len(sizes), 3)
        found = equal[goes_on[equal] & (pivot > 0)]
        yield from zip(member[found].tolist(), (depth[found // 3] + 1).tolist(), sizes[found].tolist())
        goes_on[equal] &= (pivot > 0) & (depth + 1 < pointers.shape[1])
        depth = (np.repeat(depth, 3) + np.tile([0, 1, 0], len(depth)))[goes_on]
        part = np.where(goes_on, np.cumsum(goes_on) - 1, -1)[side]
        at, part = at[part >= 0], part[part >= 0]


def _sampled_borders(docs: DataFrame, least_parts: int) -> list[tuple]:
    """Pointers, as (lang, words...), that cut all of them into ranges of about the same size."""
    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                for vocabulary, pointers, _ in _pointers(batch.column(1).slice(row, 1)):
                    some = np.random.default_rng(len(pointers)).integers(0, len(pointers), SAMPLED_POINTERS)
                    tuples = [[vocabulary[int(w) - 1].as_py() if w else b"" for w in p] for p in pointers[some]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch.column(0)[row].as_py()] * len(some)), pa.array(tuples, pa.list_(pa.binary())),
                         pa.array([len(pointers)] * len(some), pa.int64())], names=["lang", "words", "size"])

    total = docs.count()
    rows = (docs.sample(min(1.0, SAMPLED_DOCUMENTS / max(total, 1)), seed=7).repartition(8)
            .mapInArrow(sampled, "lang string, words array<binary>, size long").collect())
    # a long text has many pointers but gives as few as a short one: each stands for its share
    every = sorted((r["lang"], *map(bytes, r["words"]), r["size"]) for r in rows)
    weight = np.cumsum([e[-1] for e in every]) if every else np.zeros(1)
    pointers = weight[-1] / SAMPLED_POINTERS * max(1.0, total / SAMPLED_DOCUMENTS)
    parts = max(least_parts, int(pointers // TASK_POINTERS) + 1)
    at = np.searchsorted(weight, weight[-1] * np.arange(1, parts) / parts)
    return sorted({every[i][:-1] for i in at.tolist()}) if every else []


def phrase_counts(docs: DataFrame, least: int = 10, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's phrases of up to ``LONGEST`` words that occur at least ``least`` times: lang, phrase, words, n.

    A row with an empty phrase and 0 words holds the language's number of words.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.col(text_col).cast("string").alias("text")).where("length(text) > 0")
    borders = _sampled_borders(docs, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shared = docs.sparkSession.sparkContext.broadcast(borders)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique():
                texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
                for a, b in slices(flat_bytes(texts)[1], SLICE):
                    for chunk in _pointers(texts.slice(a, b - a)):
                        yield _ranges(lang.as_py(), shared.value, *chunk)

    def sorted_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received, part = defaultdict(list), 0
        for batch in batches:
            for lang, part, *row in zip(*(c.to_pylist() for c in batch.columns)):
                received[lang].append(row)
        for lang in list(received):
            yield _counted(lang, shared.value[max(part - 1, 0):part + 1], received.pop(lang), least)

    parts = (docs.mapInArrow(routed, "lang string, part int, vocabulary binary, pointers binary, counts binary")
             .repartitionById(len(borders) + 1, "part"))
    return (parts.mapInArrow(sorted_out, "lang string, phrase string, words int, n long")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0)))


def _ranges(lang: str, borders: Sequence[tuple], vocabulary: pa.Array, pointers: np.ndarray,
            counts: np.ndarray) -> pa.RecordBatch:
    """One row for each range that the pointers fall into, with a vocabulary of its own."""
    def words_at(i: int) -> tuple:
        return tuple(vocabulary[int(w) - 1].as_py() if w else b"" for w in pointers[i])

    first = bisect_left(borders, lang, key=lambda b: b[0])
    own = borders[first:bisect_right(borders, lang, key=lambda b: b[0])]
    cuts = [0, *(bisect_left(range(len(pointers)), border[1:], key=words_at) for border in own), len(pointers)]
    rows = []
    for part, (a, b) in enumerate(zip(cuts, cuts[1:]), first):
        if a < b:
            used, ids = np.unique(pointers[a:b], return_inverse=True)
            words = vocabulary.take(pa.array(used[used > 0] - 1)).to_pylist()
            ids = ids.reshape(-1) + (used[0] > 0)
            rows.append((part, b"\n".join(words), ids.astype("<i4").tobytes(), counts[a:b].astype("<i4").tobytes()))
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(rows)), pa.array(columns[0], pa.int32()),
                                       *(pa.array(c, pa.binary()) for c in columns[1:])],
                                      names=["lang", "part", "vocabulary", "pointers", "counts"])


def _counted(lang: str, borders: Sequence[tuple], rows: list, least: int) -> pa.RecordBatch:
    """Frequent phrases of one range.  Those that a border cuts are counted at any size, as other ranges add to them."""
    vocabularies = [row[0].split(b"\n") for row in rows]
    numbered = pa.array([w for v in vocabularies for w in v], pa.large_binary()).dictionary_encode()
    place = numbered.indices.to_numpy().astype(np.int32) + 1
    starts = np.cumsum([0, *map(len, vocabularies)])
    pointers = np.concatenate([np.append(np.int32(0), place[a:b])[np.frombuffer(row[1], "<i4")]
                               for row, a, b in zip(rows, starts, starts[1:])]).reshape(-1, LONGEST)
    weights = np.frombuffer(b"".join(row[2] for row in rows), "<i4").astype(np.int64)
    words = [None, *numbered.dictionary.to_pylist()]
    found = {(): int(weights.sum())}
    for _, *border in (b for b in borders if b[0] == lang):
        for size in range(1, LONGEST):
            cut = [numbered.dictionary.index(pa.scalar(w, pa.large_binary())).as_py() + 1 for w in border[:size]]
            if all(cut) and all(border[:size]):
                found[tuple(cut)] = int(weights[(pointers[:, :size] == cut).all(axis=1)].sum())
    for member, size, count in frequent_phrases(pointers, weights, least):
        found[tuple(pointers[member, :size].tolist())] = count
    phrases = [b" ".join(words[w] for w in phrase).decode() for phrase in found]
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(found)), pa.array(phrases), pa.array([*map(len, found)], pa.int32()),
         pa.array([*found.values()], pa.int64())], names=["lang", "phrase", "words", "n"])


def collocations(docs: DataFrame, least: int = 10, most: int = 2_000, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``most`` closest collocations of each language: lang, rank, phrase, a, l, r, n, score.

    A candidate is a phrase of two or more words that occurs ``a`` >= ``least``
    times.  Cut in two, its parts occur ``l`` and ``r`` times; the score is
    floor(1000000 a a / (l r)) at the cut where that is lowest, ties at the
    first one.  A candidate is left out if a longer one around it occurs at
    least half as often.  ``n`` is the language's number of words.

    Phrases don't cross ``.,;:!?`` or line ends.  A null language counts as
    ``und``; null and empty texts add nothing; repeated rows count each time.
    """
    counted = materialize(phrase_counts(docs, least, text_col, lang_col), "phrases")
    known = counted.where("words > 0").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    candidates = known.where(F.size("w") > 1)

    def part(name: str, begin: F.Column, length: F.Column) -> F.Column:
        return F.array_join(F.slice("w", begin, length), " ").alias(name)

    cuts = candidates.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part("left", F.lit(1), F.col("k")), part("right", F.col("k") + 1, F.size("w") - F.col("k")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    a, l, r = (F.col(x).cast("decimal(16,0)") for x in "alr")
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r")).alias("best"))
    spans = F.expr("flatten(transform(sequence(2, size(w) - 1), m -> transform(sequence(1, size(w) - m + 1), "
                   "i -> array_join(slice(w, i, m), ' '))))")
    around = candidates.where(F.size("w") > 2).select("lang", "a", F.explode(spans).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("a").alias("longer"))
    left = scored.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 2 < F.col("best.a"), F.lit(True))).select("lang", "phrase", "best.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = counted.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
