"""Row positions without putting a whole group on one task.

``row_number()`` over ``Window.partitionBy(g)`` sorts every row of a group in
a single task.  When one group holds a large share of a table that task
becomes the whole job.  :func:`with_position` instead range-partitions the
rows by (group, order) into buckets, numbers rows inside each bucket, and adds
the number of rows of the same group in earlier buckets.  Only the small table
of (group, bucket) counts is windowed as a whole, and a hot group spreads over
as many buckets as its share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstat.session import materialize


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "position",
    buckets: int | None = None,
    weight: str | None = None,
    total: str | None = None,
) -> DataFrame:
    """Add a 1-based long ``name``: the rank of each row by ``order`` within ``by``.

    With ``weight``, a column of counts, a row stands for that many equal ones
    and gets the position of the last.  ``total`` names a further column for
    the number of rows in the group.

    ``order`` must be a total order (end it with a unique key) for the result
    to be deterministic.  The range-bucketed rows are written once below the
    shared folder: the bucket of a row is the partition the range exchange
    put it in, and the sampling behind those ranges is drawn anew whenever the
    exchange is planned again, so counting and numbering must read one copy.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_cols = list(by)
    order_names = []
    base = df
    for i, o in enumerate(order):
        if isinstance(o, str):
            order_names.append(o)
        else:
            base = base.withColumn(f"_o{i}", o)
            order_names.append(f"_o{i}")
    ranged = base.repartitionByRange(n, *[F.col(c) for c in by_cols + order_names]).withColumn(
        "_bucket", F.spark_partition_id())
    ranged = materialize(ranged, "positions")
    each = F.col(weight) if weight else F.lit(1)
    counts = ranged.groupBy(*by_cols, "_bucket").agg(F.sum(each).alias("_n"))
    before = Window.partitionBy(*by_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *by_cols, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *([F.sum("_n").over(Window.partitionBy(*by_cols)).alias(total)] if total else []))
    inside = Window.partitionBy("_bucket", *by_cols).orderBy(*[F.col(c) for c in order_names])
    numbered = ranged.withColumn("_r", F.sum(each).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.join(offsets, on=[*by_cols, "_bucket"], how="inner")
    extra = [c for c in order_names if c.startswith("_o") and c not in df.columns]
    return joined.withColumn(name, (F.col("_offset") + F.col("_r")).cast("long")).drop(
        "_bucket", "_r", "_offset", *extra)


def seeded_order(seed: int, *keys: Column | str) -> Column:
    """A reproducible shuffle key: a 64-bit hash of the seed and the row key.

    It depends only on the values, never on partitioning, so the same seed
    always gives the same order.
    """
    return F.xxhash64(F.lit(int(seed)), *_cols(keys))


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """A reproducible uniform double in [0, 1) from the seed and row key."""
    h = F.xxhash64(F.lit(int(seed)), *_cols(keys))
    # keep 53 bits so the value is exact in a double
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))
