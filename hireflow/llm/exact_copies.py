"""Exact deduplication by progressive refinement.

Texts are compared in three levels: by length, by a hash of their beginning,
and by a hash of the whole text.  Only rows whose key occurred at least twice
on one level are examined on the next, so whole texts are hashed only where a
copy is still possible.  Which keys occurred twice is kept in a bit filter of
fixed size; a false hit costs one more hash and never a wrong result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireflow.operators.joins import key_filter, with_hit

#: Characters hashed on the second level.
PREFIX_CHARS = 256


def _repeated_keys(keys: DataFrame) -> DataFrame:
    """Bit filter over the keys that occur at least twice."""
    return key_filter(keys.groupBy("key").count().where("count > 1"))


def with_content_key(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``content_key``, equal for two rows exactly when their texts are equal.

    A NULL text counts as the empty text.  A column of that name is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.octet_length(text)
    rows = with_hit(docs, size, _repeated_keys(docs.select(size.alias("key"))), "__same_size")
    start = F.struct(size, F.xxhash64(F.substring(text, 1, PREFIX_CHARS)))
    begins = F.xxhash64(start)
    rows = with_hit(rows, begins, _repeated_keys(rows.where("__same_size").select(begins.alias("key"))), "__same_start")
    key = (F.when(~F.col("__same_size"), F.concat(F.lit("size:"), size))
            .when(~F.col("__same_start"), F.concat(F.lit("start:"), begins))
            .otherwise(F.sha2(text, 256)))
    return rows.withColumn("content_key", key).drop("__same_size", "__same_start")


def mark_copies(keyed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to rows that have a ``content_key``.

    Of equal texts the row with the largest id stays; a NULL id is smaller
    than any other.  Rows alike in both text and id cannot be told apart here
    and share one mark; ``drop_copies`` returns one of them.
    """
    groups = (keyed.groupBy("content_key")
                   .agg(F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                   .where("group_size > 1"))
    return (keyed.drop("keep_id", "group_size", "kept").join(groups, "content_key", "left")
                 .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id")))
                 .withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("long")))
                 .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id"))))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, the one with the largest id.

    Copies are folded before the shuffle, so a text that fills a large share
    of the table reaches the reducers once per task.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(whole, F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (with_content_key(rows, "text").groupBy("content_key")
            .agg(F.max_by("row", F.struct("id", F.xxhash64("row"))).alias("row")).select("row.*"))
