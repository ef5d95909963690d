"""Whitening of embeddings, from the singular values of their centred rows.

Tasks reduce their rows to triangular factors by QR, block after block; the
factors of all tasks are stacked and reduced in the same way, so the products
of columns, which would lose half of the digits, are never formed.  The last
factor is brought to two diagonals by Householder reflections.  The
differential qd algorithm with shifts (dqds) finds its singular values to full
relative accuracy, and a twisted factorisation at each gives the direction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 1024, 100_000
#: Entries from here on have no exact place among the whole numbers that are summed.
MOST_ENTRY = float(1 << 31)
#: Tasks that stack the factors of all others, before one stacks theirs.
STACKS = 32
_EPS = np.finfo(float).eps


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and the orthogonal V, in r = U B V'."""
    b, width = r.astype(float).copy(), r.shape[1]
    v = np.eye(width)

    def reflector(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(u)
        return u / length if length > 0 else u

    for k in range(width):
        u = reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(u, u @ b[k:, k:])
        if k < width - 2:
            u = reflector(b[k, k + 1:])
            b[k:, k + 1:] -= 2 * np.outer(b[k:, k + 1:] @ u, u)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ u, u)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def _dqds_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One transform with a shift; nothing if the shift exceeds the least value."""
    new_q, new_e, d = [], [], q[0] - shift
    for k, off in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + off)
        ratio = q[k + 1] / new_q[k]
        new_e.append(off * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling, by dqds."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    if scale == 0:
        return np.zeros(len(diagonal))
    found = []
    parts = [(((diagonal / scale)**2).tolist(), ((upper / scale)**2).tolist(), 0.0)]
    while parts:
        q, e, shifted = parts.pop()
        while len(q) > 1:
            small = next((k for k in reversed(range(len(e))) if e[k] <= _EPS**2 * (shifted + min(q[k], q[k + 1]))
                          or e[k] < 1e-290), None)
            if small is not None:
                parts.append((q[:small + 1], e[:small], shifted))
                q, e = q[small + 1:], e[small + 1:]
                continue
            # the lesser eigenvalue of the last two rows is close to the least of all, but may lie above it
            a, c = q[-2] + e[-1], q[-1]
            guess = 2 * q[-2] * c / (a + c + np.hypot(a - c, 2 * np.sqrt(c * e[-1])))
            for shift in (guess * (1 - 4 * _EPS), guess * 0.9, guess * 0.5, 0.0):
                step = _dqds_step(q, e, shift)
                if step:  # without a shift it always is
                    (q, e), shifted = step, shifted + shift
                    break
        found += [shifted + x for x in q]
    return np.sort(np.array(found))[::-1] * scale**2


def _twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """Right singular vector at a squared singular value: factors from both ends meet where the residual is least."""
    tiny = _EPS**2 * (diagonal**2).max() + 1e-300
    a = np.where(diagonal**2 > tiny, diagonal, np.sqrt(tiny))
    d, low = a**2, upper / a[:-1]
    n = len(d)
    down, up, gain_down, gain_up = np.empty(n), np.empty(n), np.empty(n - 1), np.empty(n - 1)

    def pivot(x: float) -> float:
        return x if abs(x) > tiny else tiny

    down[0] = -value
    for i in range(n - 1):
        gain_down[i] = d[i] * low[i] / pivot(down[i] + d[i])
        down[i + 1] = gain_down[i] * low[i] * down[i] - value
    up[-1] = d[-1] - value
    for i in reversed(range(n - 1)):
        share = d[i] / pivot(d[i] * low[i]**2 + up[i + 1])
        gain_up[i] = low[i] * share
        up[i] = up[i + 1] * share - value
    k = int(np.argmin(np.abs(down + up + value)))
    z = np.zeros(n)
    z[k] = 1.0
    for i in reversed(range(k)):
        z[i] = -gain_down[i] * z[i + 1]
    for i in range(k, n - 1):
        z[i + 1] = -gain_up[i] * z[i]
    return z / np.linalg.norm(z)


def singular_directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of ``r``, falling, and the right singular vectors of the first ``most`` as rows.

    Directions whose values are close, where a twisted factorisation alone may
    give the same one twice, are made orthogonal by inverse iteration.
    """
    diagonal, upper, v = bidiagonal(r)
    values = squared_singular_values(diagonal, upper)
    product = np.diag(diagonal**2 + np.append(0.0, upper**2)) + np.diag(diagonal[:-1] * upper, 1) + np.diag(
        diagonal[:-1] * upper, -1)
    rng, found = np.random.default_rng(1), np.zeros((0, len(diagonal)))
    for k in range(min(most, len(values))):
        if values[k] <= _EPS * len(values) * values[0]:
            break  # no spread is left
        z = _twisted_vector(diagonal, upper, values[k])
        close = found[np.abs(values[:k] - values[k]) <= 1e-3 * values[k]]
        if len(close):
            off = values[k] + 4 * _EPS * values[0]
            for step in range(4):
                z = z - close.T @ (close @ z)
                if np.linalg.norm(z) < 0.1 and step == 0:
                    z = rng.normal(size=len(z))
                    z -= close.T @ (close @ z)
                z /= np.linalg.norm(z)
                if step < 3:
                    z = np.linalg.solve(product - off * np.eye(len(z)), z)
        found = np.vstack([found, z])
    return values, found @ v.T


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector along the directions of greatest spread, scaled to unit variance.

    One row per vector and component: id, component (from 1), n (vectors),
    deviation, whitened, explained (the component's share of all variance) and
    identity_error, the largest entry of the whitened covariance less the
    identity.  An entry c counts as the whole number floor(1024 c) + 100000;
    ``deviation`` is the sum of squares of n times an entry less its column's
    sum, exact, or null beyond 64 bits.

    Vectors that are null or empty, hold a null, non-finite or huge entry (2^31
    or more) or have another length than most are left out.  Repeated rows and
    null ids keep their rows.  Components without any variance are left out,
    so equal vectors, or a single one, give no rows.
    """
    fits = F.forall("v", lambda x: F.coalesce(F.abs(x) < MOST_ENTRY, F.lit(False)))
    usable = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
              .where((F.size("v") > 0) & fits))
    common = usable.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    kind = usable.schema["id"].dataType.simpleString()
    schema = (f"id {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    width, n = common
    rows = usable.where(F.size("v") == width).select(
        "id", F.transform("v", lambda x: F.floor(x * SCALE) + OFFSET).alias("x"))
    sums = np.array([r[1] for r in rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()])

    def table(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)

    def centred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moved = (table(batch.column(0)) * n - sums) / n
            yield pa.RecordBatch.from_arrays([_lists(moved)], names=["row"])

    def triangle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, width))
        for batch in batches:
            factor = np.linalg.qr(np.vstack([factor, table(batch.column(0))]), mode="r")
        yield pa.RecordBatch.from_arrays([_lists(factor)], names=["row"])

    factors = rows.select("x").mapInArrow(centred, "row array<double>").mapInArrow(triangle, "row array<double>")
    for tasks in (STACKS, 1):
        factors = factors.repartition(tasks).mapInArrow(triangle, "row array<double>")
    last = np.array([r[0] for r in factors.collect()])
    squares, directions = singular_directions(np.vstack([last, np.zeros((width - len(last), width))]), components)
    k = len(directions)
    if not k:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    to_white = directions.T / np.sqrt(squares[:k] / n)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moved = table(batch.column(1)) * n - sums
            exact = (moved.astype(float)**2).sum(1) < 9.2e18
            squared = (np.where(exact[:, None], moved, 0)**2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(squared, pa.int64(), mask=~exact), _lists(moved / n @ to_white)],
                names=["id", "deviation", "white"])

    white = rows.mapInArrow(projected, f"id {kind}, deviation long, white array<double>")
    spread = white.agg(*[F.covar_pop(F.col("white")[i], F.col("white")[j]) for i in range(k) for j in range(k)]).first()
    error = float(np.abs(np.reshape(spread, (k, k)) - np.eye(k)).max())
    shares = F.array(*[F.lit(float(x)) for x in squares[:k] / squares.sum()])
    return (white.select(F.col("id").alias(id_col), "deviation", F.posexplode("white").alias("at", "whitened"))
            .select(id_col, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))
