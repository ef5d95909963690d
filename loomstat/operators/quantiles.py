"""Exact quantiles under two definitions, per group, without collecting data.

* ``linear``: interpolate at 1-based position ``1 + p (n - 1)``.
* ``cunnane``: interpolate at 1-based position ``n p + 0.4 + 0.2 p`` clipped
  to ``[1, n]`` (plotting position a = 0.4).

Rows are first reduced to (group, value, count), so repeated values cost
nothing; a running count over ranges of the sorted distinct values gives each
value's positions without one task that holds them all, and the two order
statistics around each target position are picked by a conditional aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.operators.ordinal import with_position


def position_expr(method: str, p: Column, n: Column) -> Column:
    if method == "linear":
        return F.lit(1.0) + p * (n - F.lit(1.0))
    if method == "cunnane":
        m = n * p + F.lit(0.4) + F.lit(0.2) * p
        return F.least(F.greatest(m, F.lit(1.0)), n.cast("double"))
    raise ValueError(f"unknown quantile method {method!r}")


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    methods: Sequence[str] = ("linear",),
) -> DataFrame:
    """One row per group and p with a column per method; NULL values ignored."""
    g = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*g, value).agg(F.count("*").alias("_c"))
    ranged = with_position(counts, [value], g, "_hi", weight="_c", total="_n").withColumn(
        "_lo", F.col("_hi") - F.col("_c") + 1)
    with_p = ranged.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
    aggs = []
    finals = []
    for m in methods:
        pos = position_expr(m, F.col("p"), F.col("_n").cast("double"))
        k_lo = F.floor(pos)
        k_hi = F.ceil(pos)
        in_lo = (F.col("_lo") <= k_lo) & (k_lo <= F.col("_hi"))
        in_hi = (F.col("_lo") <= k_hi) & (k_hi <= F.col("_hi"))
        aggs += [
            F.max(F.when(in_lo, F.col(value))).alias(f"_{m}_xl"),
            F.max(F.when(in_hi, F.col(value))).alias(f"_{m}_xh"),
            F.max(pos - k_lo).alias(f"_{m}_f"),
        ]
        xl, xh, fr = F.col(f"_{m}_xl"), F.col(f"_{m}_xh"), F.col(f"_{m}_f")
        finals.append((xl + fr * (xh - xl)).cast("double").alias(m))
    out = with_p.groupBy(*g, "p").agg(F.max("_n").alias("n"), *aggs)
    return out.select(*g, "p", "n", *finals)


def cunnane_fraction(p: float, n: int) -> float:
    """The linear-interpolation fraction equal to the Cunnane p-quantile of n values.

    Lets Spark's exact ``percentile`` compute a Cunnane quantile when n is known.
    """
    if n <= 1:
        return 0.0
    m = min(max(n * p + 0.4 + 0.2 * p, 1.0), float(n))
    return (m - 1.0) / (n - 1.0)
