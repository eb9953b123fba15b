"""Mixing document sources to target weights under a limit on repetition.

The words to take are shared among the sources in proportion to their weights.
A source that would be repeated more than ``max_epochs`` times is clamped
there and its excess goes to the others by weight, until no source is above
its limit.  Each source then takes a whole number of passes over all its
documents and one partial pass over documents in a seeded random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_EPOCHS = 2.0
#: Largest number of sources whose plan is broadcast; above it the join shuffles.
BROADCAST_SOURCES = 100_000
_BUCKET_SHIFT = 51  # the 63-bit draws fall into 4,096 buckets


def word_count(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw(seed: int, id_col: str, text_col: str) -> Column:
    """A row's place in the random order of its source, 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 1)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Per source: ``source_size`` and ``target``, the words that the mix takes from it.

    ``sizes`` has ``source`` and ``size``.  Sources take the ``weights`` in
    turn by code point, NULL last.  Sorted by how soon they fill up, the
    clamped sources come first, so running sums give the common level at
    once.  The windows run over one row per source, never over documents.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = (total.withColumn("w", F.element_at(cycle, (turn % len(weights) + 1).cast("int")))
                 .withColumn("cap", F.col("source_size") * max_epochs))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = (rows.withColumn("all_words", F.sum("source_size").over(everything) * share)
                .withColumn("level", (F.col("all_words") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                            / F.sum("w").over(after))
                .withColumn("clamped", F.col("cap") <= F.col("level") * F.col("w"))
                .withColumn("common", F.max(F.when(~F.col("clamped"), F.col("level"))).over(everything)))
    target = F.when(F.col("clamped"), F.col("cap")).otherwise(F.col("common") * F.col("w"))
    return rows.select("source", "source_size", target.alias("target"))


def mixing_plan(sizes: DataFrame, **settings) -> DataFrame:
    """Add to the targets ``passes`` (whole) and ``last_draw``, where the partial pass ends.

    ``sizes`` has ``source``, ``size`` and ``draw`` and should be stored, as
    it is read several times.  The end is found in two steps: sums per bucket
    of draws show in which bucket it lies, and only that bucket's rows are
    put in order.  The partial pass misses its aim by half a document at most.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (source_targets(sizes, **settings).withColumn("passes", passes.cast("int"))
            .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")).checkpoint())
    key = F.struct("source").alias("key")  # a struct holding NULL joins like any other value
    bucket = F.shiftright("draw", _BUCKET_SHIFT)
    running = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    aims = plan.where("rest > 0").select(key, "rest")
    edge = (sizes.groupBy(key, bucket.alias("bucket")).agg(F.sum("size").alias("n"))
                 .withColumn("upto", F.sum("n").over(running)).join(aims, "key")
                 .where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("n") <= F.col("rest")))
                 .select("key", "bucket", "rest", (F.col("upto") - F.col("n")).alias("base")))
    in_order = Window.partitionBy("key").orderBy("draw").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = (sizes.select(key, bucket.alias("bucket"), "draw", "size").join(_small(edge), ["key", "bucket"])
                   .groupBy("key", "bucket", "rest", "base", "draw").agg(F.sum("size").alias("n"))
                   .withColumn("upto", F.col("base") + F.sum("n").over(in_order)))
    taken = F.when(F.col("upto") - F.col("n") / 2 <= F.col("rest"), F.col("draw"))
    start = F.shiftleft(F.col("bucket"), _BUCKET_SHIFT) - 1
    ends = inside.groupBy("key", "bucket").agg(F.max(taken).alias("last")).select("key", F.coalesce("last", start).alias("last_draw"))
    return (plan.withColumn("key", F.struct("source")).join(ends, "key", "left").drop("key", "rest")
                .withColumn("last_draw", F.coalesce("last_draw", F.lit(-1).cast("long"))).checkpoint())


def _small(plan: DataFrame) -> DataFrame:
    """Broadcast a per-source table after checking its number of rows."""
    return F.broadcast(plan) if plan.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES else plan


def with_repeats(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``repeats`` to rows that have ``source`` and ``draw``.

    Every row gets a result, also one of size 0 or with a NULL source.  Rows
    alike in id and text have the same draw and are taken together.
    """
    side = plan.select(F.struct("source").alias("__key"), "source_size", "target", "passes", "last_draw")
    return (docs.withColumn("__key", F.struct("source")).join(_small(side), "__key", "left")
                .withColumn("repeats", F.col("passes") + (F.col("draw") <= F.col("last_draw")).cast("int"))
                .drop("__key", "passes", "last_draw"))
