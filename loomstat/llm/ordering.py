"""Orders and running totals over whole tables, without sorting them in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_buckets(df: DataFrame, by: str, name: str, buckets: int) -> DataFrame:
    """``df`` with an int column ``name`` that rises with the numeric column ``by``.

    Buckets hold about as many rows each; equal values share one.  NULL goes
    to the bucket after the last.  The cut points depend on the rows alone.
    """
    number = f"{name}_as_double"
    cuts = df.select(F.col(by).cast("double").alias(by)).approxQuantile(
        by, [i / buckets for i in range(1, buckets)], 0.2 / buckets)
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) == 2:
        splits.insert(1, 0.0)
    bucketizer = Bucketizer(splits=splits, inputCol=number, outputCol=name, handleInvalid="keep")
    return (bucketizer.transform(df.withColumn(number, F.col(by).cast("double")))
            .withColumn(name, F.col(name).cast("int")).drop(number))


def running_total(df: DataFrame, value: str, name: str, bucket: str, order: list[str | Column],
                  group: list[str] | None = None) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows before and including each, per ``group``.

    ``bucket`` must rise with ``order``.  Buckets are summed first; each row
    then needs only its bucket's rows and the total before it, so a group that
    holds most rows is spread over as many tasks as it has buckets.
    """
    keys = [*(group or []), bucket]
    before = Window.partitionBy(*(group or [])).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(*keys).agg(F.sum(value).alias("__sum")).select(
        *[F.col(k).alias(f"__{k}") for k in keys], F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__before"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    return (df.withColumn(name, F.sum(value).over(inside)).join(offsets, same)
            .withColumn(name, F.col(name) + F.col("__before")).drop("__before", *[f"__{k}" for k in keys]))
