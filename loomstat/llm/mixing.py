"""Mix document sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents.  A document's virtual finish time
is the number of its source's words up to and including it, divided by the
source's target; a second copy follows once the source has run out.  Taking
documents in order of finish time until the budget is spent gives every source
its share.  Within a source finish times rise with the shuffle order, so the
whole mix comes down to the last document that each source gives in each copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstat.llm.ordering import range_buckets, running_total
from loomstat.session import materialize

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
#: Parts of the 64-bit shuffle order; a source's words are summed per part.
_PARTS_BITS = 10


def word_count(text: Column) -> Column:
    """Number of words: runs without ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: its part of ``share`` times all words.

    ``weights`` are dealt to the sources by code point, null last, over and
    over.  No target exceeds ``most_copies`` times its source; what is left
    over is shared by weight among the others.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1)
    most = F.col("source_size") * most_copies
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = share * F.sum("source_size").over(Window.partitionBy())
    # with the sources that fill up first taken out one by one, the level is highest when only those are out
    level = (budget - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(rest)
    return (sizes.withColumn("weight", weight).withColumn("most", most).withColumn("level", level)
            .withColumn("target", F.least(F.col("most"), F.max("level").over(Window.partitionBy()) * F.col("weight")))
            .select("source", "source_size", F.col("target").cast("double").alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most_copies: int = MOST_COPIES, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", into: str = "mix") -> DataFrame:
    """``docs`` with the column ``into``: a struct of source_size, target and copies, how often the mix takes the document.

    Sizes are words.  The shuffle hashes seed, id and text, so reruns agree;
    equal rows stand together.  Null texts are empty and cost nothing.  A
    column of ``docs`` that is called like ``into`` is replaced.
    """
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    sized = materialize(docs.select(F.col(source_col).alias("source"), order.alias("place"),
                                    word_count(F.col(text_col)).alias("size")), "mix-sizes")
    targets = materialize(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_copies), "mix-targets")
    queued = running_total(sized.withColumn("part", F.shiftright("place", 64 - _PARTS_BITS)),
                           "size", "words", "part", ["place", "size"], ["source"])
    finish = F.transform(F.sequence(F.lit(0), F.lit(most_copies - 1)),
                         lambda k: (F.col("words") + k * F.col("source_size")) / F.col("target"))
    same = sized["source"].eqNullSafe(targets["source"])
    copies = materialize(
        queued.join(targets, same).where("target > 0").select(
            targets["source"], "place", "size", F.posexplode(finish).alias("copy", "finish")), "mix-copies")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    taken = running_total(range_buckets(copies, "finish", "bucket", buckets), "size", "taken", "bucket", ["finish", "size"])
    last_finish = taken.where(F.col("taken") <= budget * (1 + 1e-12)).agg(F.max("finish")).first()[0]
    last = copies.where(F.col("finish") <= F.lit(last_finish)).groupBy("source", "copy").agg(F.max("place").alias("last"))
    limits = materialize(
        targets.join(last.groupBy("source").agg(F.collect_list("last").alias("lasts"))
                     .withColumnRenamed("source", "queue"), F.col("source").eqNullSafe(F.col("queue")), "left")
        .select(F.struct("source", "source_size", "target", "lasts").alias("__limits")), "mix-limits")
    lasts = F.coalesce("__limits.lasts", F.array().cast("array<long>"))
    count = F.size(F.filter(lasts, lambda last: order <= last))
    return (docs.drop(into).join(limits, F.col(source_col).eqNullSafe(F.col("__limits.source")))
            .select(*[F.col(f"`{c}`") for c in docs.columns if c != into],
                    F.struct("__limits.source_size", "__limits.target", count.alias("copies")).alias(into)))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it; options as for ``mix_sources``."""
    planned = mix_sources(docs, into="__mix", **options)
    repeated = planned.where("__mix.copies > 0").withColumn("__mix", F.explode(F.sequence(F.lit(1), F.col("__mix.copies"))))
    return repeated.drop("__mix")
