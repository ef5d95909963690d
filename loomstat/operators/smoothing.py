"""LOWESS: locally weighted linear smoothing with robustness passes.

For a smoothing fraction f, the fit at anchor a uses the nearest ceil(f n)
rows by |x - a| (ties at the boundary all included), tricube weights on
distance / boundary distance, and then ``iterations`` reweighting passes that
multiply the weights by bisquare(residual / (6 * median |residual|)).

A local line needs five weighted sums.  Every task adds them up for all anchors
over its own rows, so only anchors x sums cross the network, whatever the number
of rows or distinct x.  Between anchors the curve is interpolated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Quantiles that describe how x is spread; they give the anchors and how far each must reach.
GRID = 8_192
ANCHORS = 500


class _Curve:
    """The smooth of one group: anchors, the distance each reaches, and the latest fit."""

    def __init__(self, n: int, low: float, high: float, grid: list[float], frac: float):
        values = np.array(grid)
        levels = np.unique(np.concatenate([values, [low, high]]))
        picked = np.linspace(0, len(levels) - 1, min(ANCHORS, len(levels))).round().astype(int)
        self.anchors = levels[picked]
        nearest = max(1, int(np.ceil(frac * n)) * GRID // n - 2)  # rounding must not reach the row after
        self.reach = np.array([np.partition(np.abs(values - a), nearest - 1)[nearest - 1] for a in self.anchors])
        self.fitted: np.ndarray | None = None
        self.spread = 0.0

    def at(self, x: np.ndarray) -> np.ndarray:
        return np.interp(x, self.anchors, self.fitted)

    def trust(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Robustness weight of each row under the latest fit."""
        if self.fitted is None:
            return np.ones(len(x))
        residual = y - self.at(x)
        if self.spread <= 0:
            return (residual == 0).astype(float)
        u = residual / (6 * self.spread)
        return np.where(np.abs(u) < 1, (1 - u * u) ** 2, 0.0)

    def sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Weighted sums of 1, dx, dx^2, y and dx*y at each anchor."""
        offset = x[:, None] - self.anchors
        u = np.abs(offset) / np.where(self.reach > 0, self.reach, 1)
        weight = np.where(self.reach > 0, np.where(u < 1, (1 - u**3) ** 3, 0.0), u == 0) * self.trust(x, y)[:, None]
        moved = weight * offset
        return np.stack([weight.sum(0), moved.sum(0), (moved * offset).sum(0), y @ weight, y @ moved])

    def fit(self, sums: np.ndarray) -> None:
        total = np.where(sums[0] > 0, sums[0], np.nan)
        mean_x, mean_y = sums[1] / total, sums[3] / total
        spread = sums[2] / total - mean_x**2
        flat = spread <= 1e-12 * np.maximum(1.0, sums[2] / total)
        slope = np.where(flat, 0.0, (sums[4] / total - mean_x * mean_y) / np.where(flat, 1.0, spread))
        self.fitted = mean_y - slope * mean_x


def lowess(long: DataFrame, by: str = "predictor", frac: float = 2.0 / 3.0, iterations: int = 3) -> DataFrame:
    """Smoothed y at each distinct x per group.

    ``long`` has columns ``by``, ``x``, ``y`` (NULL rows are dropped); it is read
    twice for every pass.  Output: ``by``, ``x``, ``fitted``.
    """
    rows = long.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(by, "x", "y")
    steps = [(i + 0.5) / GRID for i in range(GRID)]
    described = rows.groupBy(by).agg(
        F.count("*"), F.min("x"), F.max("x"), F.percentile_approx("x", steps, 100_000)).collect()
    curves = {key: _Curve(n, low, high, grid, frac) for key, n, low, high, grid in described}
    counts = {row[0]: row[1] for row in described}
    key_field = T.StructField(by, long.schema[by].dataType)

    def added_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict = {}
        for batch in batches:
            for key, part in batch.groupby(by):
                x, y = part["x"].to_numpy(float), part["y"].to_numpy(float)
                for i in range(0, len(x), 2_000):
                    totals[key] = totals.get(key, 0) + curves[key].sums(x[i:i + 2_000], y[i:i + 2_000])
        for key, sums in totals.items():
            yield pd.DataFrame({by: key, "anchor": np.arange(sums.shape[1]), **{f"s{k}": s for k, s in enumerate(sums)}})

    def residuals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, part in batch.groupby(by):
                yield pd.DataFrame({by: key, "e": np.abs(part["y"].to_numpy(float) - curves[key].at(part["x"].to_numpy(float)))})

    def smoothed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, part in batch.groupby(by):
                yield pd.DataFrame({by: key, "x": part["x"], "fitted": curves[key].at(part["x"].to_numpy(float))})

    sum_schema = T.StructType([key_field, T.StructField("anchor", T.IntegerType()),
                               *[T.StructField(f"s{k}", T.DoubleType()) for k in range(5)]])
    for turn in range(iterations + 1):
        sums = (rows.mapInPandas(added_up, sum_schema).groupBy(by, "anchor")
                .agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(5)]).toPandas())
        for key, part in sums.groupby(by):
            curves[key].fit(part.sort_values("anchor")[[f"s{k}" for k in range(5)]].to_numpy().T)
        if turn < iterations:
            distances = rows.mapInPandas(residuals, T.StructType([key_field, T.StructField("e", T.DoubleType())]))
            middle = distances.groupBy(by).agg(F.percentile_approx("e", [0.5 - 1e-9, 0.5 + 1e-9], 1_000_000).alias("m"))
            for key, pair in middle.collect():
                curves[key].spread = sum(pair) / 2 if counts[key] % 2 == 0 else pair[0]
    return rows.select(by, "x").distinct().mapInPandas(smoothed, T.StructType([
        key_field, T.StructField("x", T.DoubleType()), T.StructField("fitted", T.DoubleType())]))
