"""Global order over rows that are never gathered in one place: positions, and pairs of neighbours."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # of an increasing id; the others number the partition


def with_position(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``position``, counting from 0 in the given order; the rows are stored on the way.

    Rows are sorted in ranges.  A row's position is its place in its partition
    plus the rows of all partitions before, of which there is one sum each.
    Equal rows are numbered in any order and kept together.
    """
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("__row", F.monotonically_increasing_id()).checkpoint()
                  .withColumn("__part", F.shiftright("__row", _ROW_BITS)))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
                   .select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before")))
    return (placed.join(F.broadcast(parts), "__part")  # one row per partition
                  .withColumn("position", F.col("__before") + F.col("__row").bitwiseAND((1 << _ROW_BITS) - 1))
                  .drop("__row", "__part", "__before"))


def map_with_next(docs: DataFrame, visit: Callable[[str | None, str, str], tuple], schema: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document from ``visit(id, text, text of the next document)``, in ascending order of id.

    After the last document comes the first.  NULL ids come first, a NULL text
    counts as empty; documents that share an id are ordered by a hash of their
    text.  Texts are shuffled once: ranges of about equal size are cut at
    known rows, and the row at each cut also goes to the range before it.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("tie"))
    keys = with_position(docs.select(key.alias("key")), [F.col("key")])
    size = F.greatest(F.ceil(F.lit(keys.count()) / ranges), F.lit(1))
    cuts = keys.where(F.col("position") % size == 0).agg(F.sort_array(F.collect_set("key")).alias("cuts"))  # one per range at most
    number = F.size(F.filter("cuts", lambda cut: cut <= F.col("key"))) - 1
    here = F.struct(F.col("number"), F.lit(False).alias("ahead"))
    before = F.struct(F.pmod(F.col("number") - 1, F.size("cuts")).alias("number"), F.lit(True).alias("ahead"))
    goes = F.when(F.col("key") == F.element_at("cuts", F.col("number") + 1), F.array(here, before)).otherwise(F.array(here))
    placed = (docs.select(key.alias("key"), F.coalesce(text_col, F.lit("")).alias("text")).crossJoin(F.broadcast(cuts))
                  .withColumn("number", number).select("key", "text", F.explode(goes).alias("range")).select("key", "text", "range.*")
                  .repartitionById(ranges, "number").sortWithinPartitions("number", "ahead", "key")
                  .select("number", "ahead", F.col("key.id").cast("string").alias("id"), "text"))

    def visited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            rows = []
            for number, ahead, name, text in batch.itertuples(index=False):
                if waiting and waiting[0] == number:
                    rows.append(visit(waiting[1], waiting[2], text))
                waiting = None if ahead else (number, name, text)
            yield pd.DataFrame(rows, columns=[field.split()[0] for field in schema.split(", ")], dtype=object)

    return placed.mapInPandas(visited, schema)
