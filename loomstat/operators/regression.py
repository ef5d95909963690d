"""Least squares from moment aggregates.

A linear model needs only the cross-products of its design columns: with
``v = [1, z_1 .. z_p, y]`` the matrix ``M = sum(w * v v')`` holds X'X, X'y,
y'y and n.  One Spark aggregate (partial sums per task, one small shuffle)
computes M for any number of groups at once -- folds, bootstrap replicates,
learning-curve steps -- and each group's small k x k system is solved in an
Arrow batch with NumPy.  No Spark job runs per fit.

Columns are centred and scaled by their full-data mean and deviation before
the products are formed (products of weight and horsepower reach 10^6), and
results are mapped back to raw units.  Systems with fewer rows than
coefficients get the minimum-norm solution (pseudo-inverse).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def term_column(term: str) -> Column:
    """Column of a formula term: a column name or an ``a:b`` product."""
    parts = term.split(":")
    col = F.col(parts[0]).cast("double")
    for p in parts[1:]:
        col = col * F.col(p).cast("double")
    return col


@dataclass
class Design:
    """Response and named design columns (the intercept is implicit)."""

    response: str
    terms: list[str]
    columns: dict[str, Column]

    @classmethod
    def of(cls, response: str, terms: Sequence[str], extra: dict[str, Column] | None = None):
        extra = extra or {}
        cols = {t: extra[t] if t in extra else term_column(t) for t in terms}
        return cls(response, list(terms), cols)

    @property
    def k(self) -> int:
        return len(self.terms) + 1

    def frame(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Project ``df`` to keep-columns, design columns ``x0..`` and ``y``."""
        return df.select(
            *keep,
            *[c.alias(f"x{i}") for i, c in enumerate(self.columns.values())],
            F.col(self.response).cast("double").alias("y"),
        )


@dataclass
class Scaler:
    """Full-data means and deviations of the design columns and response."""

    mean: np.ndarray   # length p + 1, response last
    scale: np.ndarray

    @classmethod
    def fit(cls, framed: DataFrame, p: int) -> "Scaler":
        names = [f"x{i}" for i in range(p)] + ["y"]
        row = framed.agg(
            *[F.avg(c).alias(f"m_{c}") for c in names],
            *[F.stddev_pop(c).alias(f"s_{c}") for c in names],
        ).first()
        mean = np.array([row[f"m_{c}"] or 0.0 for c in names], dtype=float)
        scale = np.array([row[f"s_{c}"] or 0.0 for c in names], dtype=float)
        scale[~(scale > 0)] = 1.0
        return cls(mean, scale)

    def standardized(self, p: int) -> list[Column]:
        names = [f"x{i}" for i in range(p)] + ["y"]
        return [
            (F.col(c) - F.lit(float(self.mean[i]))) / F.lit(float(self.scale[i]))
            for i, c in enumerate(names)
        ]


def _pairs(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i, size)]


def moment_names(p: int) -> list[str]:
    return [f"m{i}_{j}" for i, j in _pairs(p + 2)]


def moments(
    framed: DataFrame,
    scaler: Scaler,
    p: int,
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Sum of ``w v v'`` (upper triangle) per group, as columns ``m{i}_{j}``."""
    v = [F.lit(1.0)] + scaler.standardized(p)
    w = weight if weight is not None else F.lit(1.0)
    aggs = [F.sum(w * v[i] * v[j]).alias(f"m{i}_{j}") for i, j in _pairs(p + 2)]
    return framed.groupBy(*by).agg(*aggs).where("m0_0 is not null")  # without rows there are no sums


def _matrix(values: np.ndarray, p: int) -> np.ndarray:
    """Rows of upper-triangle moments -> stacked symmetric matrices."""
    size = p + 2
    out = np.zeros((values.shape[0], size, size))
    for t, (i, j) in enumerate(_pairs(size)):
        out[:, i, j] = values[:, t]
        out[:, j, i] = values[:, t]
    return out


def solve_stacked(mats: np.ndarray, index: Sequence[int]):
    """Least squares on stacked moment matrices, using design columns ``index``.

    ``index`` counts 0 as the intercept and 1..p as the design columns.
    Returns standardized coefficients (over ``index``), n, SSE and SST.
    """
    size = mats.shape[1]
    yi = size - 1
    idx = np.asarray(index)
    xtx = mats[:, idx[:, None], idx[None, :]]
    xty = mats[:, idx, yi]
    yty = mats[:, yi, yi]
    n = mats[:, 0, 0]
    beta = np.einsum("rij,rj->ri", np.linalg.pinv(xtx, hermitian=True), xty)
    sse = yty - 2 * np.einsum("ri,ri->r", beta, xty) + np.einsum("ri,rij,rj->r", beta, xtx, beta)
    sse = np.maximum(sse, 0.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        sst = yty - np.where(n > 0, mats[:, 0, yi] ** 2 / n, 0.0)
    return beta, n, sse, np.maximum(sst, 0.0)


def sse_of(mats: np.ndarray, beta: np.ndarray, index: Sequence[int]):
    """SSE, SST and n of given standardized coefficients on other moments."""
    size = mats.shape[1]
    yi = size - 1
    idx = np.asarray(index)
    xtx = mats[:, idx[:, None], idx[None, :]]
    xty = mats[:, idx, yi]
    yty = mats[:, yi, yi]
    n = mats[:, 0, 0]
    sse = yty - 2 * np.einsum("ri,ri->r", beta, xty) + np.einsum("ri,rij,rj->r", beta, xtx, beta)
    with np.errstate(divide="ignore", invalid="ignore"):
        sst = yty - np.where(n > 0, mats[:, 0, yi] ** 2 / n, 0.0)
    return np.maximum(sse, 0.0), np.maximum(sst, 0.0), n


def to_raw(beta: np.ndarray, scaler: Scaler, index: Sequence[int]) -> np.ndarray:
    """Map standardized coefficients over ``index`` back to raw units.

    Returns full-length raw coefficient rows (intercept first); design
    columns outside ``index`` get 0.
    """
    p = len(scaler.mean) - 1
    my, sy = scaler.mean[-1], scaler.scale[-1]
    raw = np.zeros((beta.shape[0], p + 1))
    b0 = np.zeros(beta.shape[0])
    for pos, j in enumerate(index):
        if j == 0:
            b0 = beta[:, pos]
        else:
            raw[:, j] = sy * beta[:, pos] / scaler.scale[j - 1]
    raw[:, 0] = my + sy * b0 - (raw[:, 1:] * scaler.mean[:-1]).sum(axis=1)
    return raw


FIT_FIELDS = [
    T.StructField("coef", T.ArrayType(T.DoubleType())),
    T.StructField("beta_std", T.ArrayType(T.DoubleType())),
    T.StructField("n", T.DoubleType()),
    T.StructField("sse", T.DoubleType()),
    T.StructField("sst", T.DoubleType()),
]
TEST_FIELDS = [
    T.StructField("test_n", T.DoubleType()),
    T.StructField("test_sse", T.DoubleType()),
    T.StructField("test_sst", T.DoubleType()),
]


def solve(
    moment_df: DataFrame,
    scaler: Scaler,
    p: int,
    by: Sequence[str] = (),
    index: Sequence[int] | None = None,
    test_prefix: str | None = None,
) -> DataFrame:
    """Fit each group's moments; optionally score other moments (``test_prefix``).

    Output: group columns, ``coef`` (raw, intercept first, length p + 1),
    ``beta_std``, ``n``, ``sse``, ``sst`` in raw units, and ``test_*`` when
    test moments are present.  Runs in Arrow batches on the executors.
    """
    names = moment_names(p)
    idx = list(index) if index is not None else list(range(p + 1))
    by = list(by)
    in_schema = moment_df.schema
    fields = [in_schema[c] for c in by] + FIT_FIELDS + (TEST_FIELDS if test_prefix else [])
    out_schema = T.StructType(fields)
    sy2 = float(scaler.scale[-1] ** 2)
    test_names = [f"{test_prefix}{c}" for c in names] if test_prefix else []

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            mats = _matrix(pdf[names].to_numpy(dtype=float), p)
            beta, n, sse, sst = solve_stacked(mats, idx)
            raw = to_raw(beta, scaler, idx)
            out = pdf[by].copy() if by else pd.DataFrame(index=pdf.index)
            out["coef"] = list(raw)
            out["beta_std"] = list(beta)
            out["n"] = n
            out["sse"] = sse * sy2
            out["sst"] = sst * sy2
            if test_prefix:
                tm = _matrix(pdf[test_names].to_numpy(dtype=float), p)
                tsse, tsst, tn = sse_of(tm, beta, idx)
                out["test_n"] = tn
                out["test_sse"] = tsse * sy2
                out["test_sst"] = tsst * sy2
            yield out

    return moment_df.mapInPandas(fit, out_schema)


def fit_metrics(n: Column, k: int | Column, sse: Column, sst: Column) -> dict[str, Column]:
    """sigma, R squared, adjusted R squared and RMSE; NULL when n <= k."""
    kk = F.lit(k) if isinstance(k, int) else k
    return {
        "sigma": F.when(n > kk, F.sqrt(sse / (n - kk))),
        "r_squared": F.when(sst > 0, F.lit(1.0) - sse / sst),
        "adj_r_squared": F.when(
            (n > kk) & (sst > 0), F.lit(1.0) - (sse / sst) * (n - 1) / (n - kk)),
        "rmse": F.when(n > 0, F.sqrt(sse / n)),
    }


def predict_expr(design: Design, coef: Sequence[float]) -> Column:
    """The fitted formula as a column expression (coefficients as literals)."""
    expr = F.lit(float(coef[0]))
    for c, b in zip(design.columns.values(), coef[1:]):
        expr = expr + c * F.lit(float(b))
    return expr


# ---------------------------------------------------------------------------
# Bootstrap moments computed inside tasks
# ---------------------------------------------------------------------------

_MASK = np.uint64(0xFFFFFFFFFFFFFFFF)


def _splitmix(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        z = x + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def hashed_uniforms(seed: int, replicates: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Uniforms in [0, 1) for every (replicate, key): a B x R matrix.

    A pure function of (seed, replicate, key), so partitioning and retries
    never change the draws.
    """
    with np.errstate(over="ignore"):
        s = _splitmix(np.uint64(seed & 0xFFFFFFFFFFFFFFFF) + keys.astype(np.uint64))
        h = _splitmix(s[None, :] ^ _splitmix(replicates.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))[:, None])
    return (h >> np.uint64(11)).astype(np.float64) * (1.0 / 9007199254740992.0)


#: Rows whose draws are made together, and rows that one task resamples.
_CHUNK_ROWS = 2048
_BLOCK_ROWS = 50_000


def block_draws(sizes: np.ndarray, block: int, replicates: int, seed: int) -> np.ndarray:
    """How many of its n draws each replicate takes from one of several blocks of rows, n in all.

    The draws are halved over ranges of blocks by binomials that depend on the
    seed and the range alone, so tasks agree without sharing their counts.
    """
    ends = np.append(0, np.cumsum(sizes))
    low, high, draws = 0, len(sizes), np.full(replicates, ends[-1])
    while high - low > 1:
        middle = (low + high) // 2
        share = (ends[middle] - ends[low]) / max(ends[high] - ends[low], 1)
        left = np.random.default_rng([seed, low, high]).binomial(draws, share)
        low, high, draws = (low, middle, left) if block < middle else (middle, high, draws - left)
    return draws


def chunk_draws(rows: int, draws: np.ndarray, rng: np.random.Generator) -> Iterator[tuple[int, np.ndarray]]:
    """Chunks of a block's rows: where each begins, and how often every replicate draws each of its rows."""
    for start in range(0, rows, _CHUNK_ROWS):
        size = min(_CHUNK_ROWS, rows - start)
        here = rng.binomial(draws, size / (rows - start))
        draws = draws - here
        drawn = np.repeat(np.arange(len(here)), here) * size + rng.integers(0, size, here.sum())
        yield start, np.bincount(drawn, minlength=len(here) * size).reshape(len(here), size).astype(float)


def bootstrap_moments(
    framed: DataFrame,
    scaler: Scaler,
    p: int,
    replicates: int,
    seed: int,
    key: str = "key",
) -> DataFrame:
    """Moments of every bootstrap replicate, plus one drawn row each.

    A replicate draws as many rows as there are, with replacement.  Rows are
    dealt to blocks by their unique ``key``; a task multiplies the counts of
    its block's rows by their moment products with BLAS and emits one partial
    row per replicate, which Spark sums.  Each replicate also draws one of its
    resampled rows with probability proportional to its count (keyed reservoir
    sampling), used for a random residual.  Partitioning and retries change no draw.
    """
    size = p + 2
    pairs = _pairs(size)
    names = moment_names(p)
    mean, scale = scaler.mean, scaler.scale
    out_schema = T.StructType(
        [T.StructField("replicate", T.IntegerType())]
        + [T.StructField(n, T.DoubleType()) for n in names]
        + [T.StructField("pick_key", T.DoubleType()),
           T.StructField("pick_v", T.ArrayType(T.DoubleType()))]
    )
    xcols = [f"x{i}" for i in range(p)] + ["y"]
    reps = np.arange(replicates, dtype=np.int64)
    blocks = framed.count() // _BLOCK_ROWS + 1
    dealt = framed.select(key, *xcols, F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block"))
    sizes = np.zeros(blocks, dtype=np.int64)
    for row in dealt.groupBy("block").count().collect():
        sizes[row["block"]] = row["count"]

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        block, rows = int(rows["block"].iloc[0]), rows.sort_values(key)
        z = (rows[xcols].to_numpy(dtype=float) - mean) / scale
        v = np.hstack([np.ones((len(rows), 1)), z])
        keys = rows[key].to_numpy().astype(np.int64)
        acc = np.zeros((replicates, len(pairs)))
        best_key, best_v = np.full(replicates, -np.inf), np.zeros((replicates, size))
        draws = block_draws(sizes, block, replicates, seed)
        for start, w in chunk_draws(len(rows), draws, np.random.default_rng([seed, block, blocks, 1])):
            part = v[start:start + w.shape[1]]
            acc += w @ np.stack([part[:, i] * part[:, j] for i, j in pairs], axis=1)
            chance = hashed_uniforms(seed + 7919, reps, keys[start:start + w.shape[1]])
            with np.errstate(divide="ignore"):
                order = np.where(w > 0, np.log(np.maximum(chance, 1e-300)) / np.maximum(w, 1e-300), -np.inf)
            at = order.argmax(axis=1)
            top = order[reps, at]
            better = top > best_key
            best_key = np.where(better, top, best_key)
            best_v[better] = part[at[better]]
        out = pd.DataFrame(acc, columns=names)
        out.insert(0, "replicate", reps.astype(np.int32))
        return out.assign(pick_key=best_key, pick_v=list(best_v))

    return dealt.groupBy("block").applyInPandas(run, out_schema).groupBy("replicate").agg(
        *[F.sum(n).alias(n) for n in names],
        F.max_by("pick_v", "pick_key").alias("pick_v"),
    )
