"""Severity of toxic language by cumulative-link ordinal regression.

Documents are graded clean, mild or severe.  One weight vector over sparse text
features serves all grades; ordered thresholds separate them:
P(grade > k) = logistic(weights . features - threshold k).
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loomstat.llm.space_units import unit_values
from loomstat.llm.text_arrays import flat_bytes, slices
from loomstat.llm.worker_cache import kept
from loomstat.session import materialize

#: Labelled documents of either kind that the model is fitted on.
SAMPLE = 10_000
FEATURES = 4_096
#: Deviations from 0 that the log odds ratio of a feature between toxic and clean documents must have.
LEAST_SIGNAL = 3.5
#: Different texts that must have a feature, whatever their share, so that the words of rare languages count too.
LEAST_TEXTS = 20
#: Log odds ratio that a feature must have; weaker ones follow a document's length or topic.
LEAST_RATIO = 2.0
#: Expected severity from which a document is toxic.
TOXIC_FROM = 0.5
_WORD = re.compile(r"\w+")


def word_features(text: str) -> list[str]:
    """A text's words, lower-cased, and the stems of long ones, which tell compounds of one stem."""
    words = _WORD.findall(text.lower())
    return words + [w[:n] + "*" for w in words for n in (4, 5) if len(w) > n]


class SeverityModel:
    """Weights shared by all grades, and a rising threshold for each step to a higher one."""

    def __init__(self, features: dict[str, int], weights: np.ndarray, thresholds: np.ndarray):
        self.features, self.weights, self.thresholds = features, weights, thresholds
        self.name = uuid.uuid4().hex

    def severity(self, scores: np.ndarray) -> np.ndarray:
        """Expected grade: the chances of being above each threshold, added up."""
        return (1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))).sum(1)

    def scores(self, texts: list[str]) -> np.ndarray:
        units = kept("severity-units", dict, self.name)
        known = self.features

        def found(parts: list[str]) -> list[tuple[int, ...]]:
            return [tuple(known[f] for f in word_features(part) if f in known) for part in parts]

        return np.array([sum(self.weights[f] * (1 + log(n)) for f, n in Counter(chain.from_iterable(values)).items())
                         for values in unit_values(units, texts, found)], dtype=float)


def fit_cumulative_link(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray,
                        n_features: int, penalty: float = 1e-5, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the likelihood of ``grades``; features come as sparse triples."""
    n, last = len(grades), int(grades.max())
    lower, upper = grades - 1, grades
    params = np.concatenate([np.zeros(n_features), [0.0], np.zeros(last - 1)])  # weights, first threshold, log gaps
    moment, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, gaps = params[:n_features], np.exp(params[n_features + 1:])
        thresholds = params[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(rows, weights[columns] * values, minlength=n)
        above = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -30, 30)))
        above = np.concatenate([np.ones((n, 1)), above, np.zeros((n, 1))], axis=1)  # P(grade > -1), ..., P(grade > last)
        at = np.arange(n)
        p_low, p_high = above[at, lower + 1], above[at, upper + 1]
        chance = np.maximum(p_low - p_high, 1e-12)
        d_low, d_high = p_low * (1 - p_low) / chance / n, p_high * (1 - p_high) / chance / n
        gradient = np.zeros_like(params)
        gradient[:n_features] = penalty * weights - np.bincount(columns, (d_low - d_high)[rows] * values, minlength=n_features)
        by_threshold = np.zeros(last)
        np.add.at(by_threshold, lower[lower >= 0], d_low[lower >= 0])
        np.add.at(by_threshold, upper[upper < last], -d_high[upper < last])
        gradient[n_features] = by_threshold.sum()
        gradient[n_features + 1:] = gaps * np.cumsum(by_threshold[::-1])[::-1][1:]
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        params -= 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-10)
    gaps = np.exp(params[n_features + 1:])
    return params[:n_features], params[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])


def fit_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> SeverityModel | None:
    """Fit on up to ``SAMPLE`` toxic and as many clean labelled documents.

    ``labels`` holds an id and ``toxic`` (0 or 1).  Features are the words and
    stems that differ most between the two; a toxic document is severe if it has
    more words of toxic ones than the median, else mild.  None if
    either kind is missing or nothing tells them apart.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col("toxic").isNotNull()).groupBy(
        F.col(id_col).alias("id")).agg(F.max("toxic").alias("toxic"))
    drawn = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("id"), "id").limit(SAMPLE) for kind in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = materialize(
        texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), "id").where("text is not null").dropDuplicates(["text"]),
        "toxicity-sample")
    sizes = dict(tuple(r) for r in sample.groupBy("toxic").count().collect())
    if not sizes.get(0) or not sizes.get(1):
        return None

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean, toxic = Counter(), Counter()
        for batch in batches:
            for text, kind in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                (toxic if kind else clean).update(set(word_features(text)))
        names = list(clean | toxic)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([clean[f] for f in names], pa.int64()),
             pa.array([toxic[f] for f in names], pa.int64())], names=["feature", "clean", "toxic"])

    counts = (sample.select("text", "toxic").mapInArrow(document_counts, "feature string, clean long, toxic long")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    odds = [(F.col(kind) + 0.5) / (n - F.col(kind) + 0.5) for kind, n in (("toxic", sizes[1]), ("clean", sizes[0]))]
    ratio = F.log(odds[0] / odds[1])
    signal = ratio / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    common = F.greatest("toxic", "clean") >= LEAST_TEXTS
    best = counts.where(common & (F.abs(ratio) >= LEAST_RATIO)).withColumn("signal", signal).where(F.abs("signal") >= LEAST_SIGNAL).orderBy(
        F.desc(F.abs("signal")), "feature").limit(FEATURES).collect()
    features = {row["feature"]: i for i, row in enumerate(best)}
    if not features:
        return None
    rising = np.array([row["signal"] > 0 for row in best])

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter(features[f] for f in word_features(text) if f in features)
                     for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([list(c) for c in found], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in found], pa.list_(pa.int32()))], names=["toxic", "columns", "counts"])

    kind = sample.schema["toxic"].dataType.simpleString()
    rows = sample.select("text", "toxic").mapInArrow(sparse, f"toxic {kind}, columns array<int>, counts array<int>").toPandas()
    owner = np.repeat(np.arange(len(rows)), rows["columns"].map(len))
    columns = np.concatenate([*rows["columns"], []]).astype(int)
    counted = np.concatenate([*rows["counts"], []])
    marked = np.bincount(owner, counted * rising[columns], minlength=len(rows))
    toxic = rows["toxic"].to_numpy() > 0
    grades = toxic + (toxic & (marked > np.median(marked[toxic]))).astype(int)
    weights, thresholds = fit_cumulative_link(owner, columns, 1 + np.log(counted), grades, len(features))
    return SeverityModel(features, weights, thresholds)


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``severity``, the expected grade from 0 (clean) to 2 (severe), and ``toxic``.

    Columns of the same names are replaced.  Null and empty texts have
    severity 0, and so has every text if the labels cannot tell toxic from
    clean.  Repeated rows and null ids keep their rows.
    """
    model = fit_severity(docs, labels, id_col, text_col)
    rest = docs.drop("severity", "toxic")
    if model is None:
        return rest.withColumns({"severity": F.lit(0.0), "toxic": F.lit(False)})
    at = rest.columns.index(text_col)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = flat_bytes(batch.column(at))[1]
            for a, b in slices(offsets, 1 << 22):
                part = batch.slice(a, b - a)
                texts = [t or "" for t in part.column(at).to_pylist()]
                severity = np.where([bool(t) for t in texts], model.severity(model.scores(texts)), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(severity), pa.array(severity >= TOXIC_FROM)],
                    names=[*part.schema.names, "severity", "toxic"])

    return rest.mapInArrow(scored, StructType([*rest.schema.fields]).add("severity", "double").add("toxic", "boolean"))
