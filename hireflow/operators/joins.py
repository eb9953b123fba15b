"""Matching of requests against a large table by conditions other than equality."""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from hireflow.sources.sinks import materialize
from hireflow.sources.tables import spread

# Largest request side that is broadcast to every task, in rows and in characters.
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_CHARS = 64_000_000
#: Size of a bit filter over keys; it is broadcast and takes a fixed 8 MB.
FILTER_BITS = 1 << 26


def key_filter(keys: DataFrame) -> DataFrame:
    """Bit filter over the keys (column ``key``), of a fixed size."""
    slot = F.pmod(F.xxhash64("key"), F.lit(FILTER_BITS)).alias("slot")
    return (keys.select(slot)
                .groupBy(F.bitmap_bucket_number("slot").alias("__page"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("__bits")))


def with_hit(rows: DataFrame, key: Column, bits: DataFrame, name: str) -> DataFrame:
    """Add boolean ``name``: whether ``key`` may be among the keys of the filter."""
    slot = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("__bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("__page", F.bitmap_bucket_number(slot))
                .join(F.broadcast(bits), "__page", "left")
                .withColumn(name, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)))
                .drop("__page", "__bits"))


def likely_rows(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Rows whose ``key`` is among ``keys`` (column ``key``), and a few others, found where they lie.

    Before a join this leaves behind the rows that have no partner, so they needn't be moved.
    """
    return with_hit(rows, key, key_filter(keys), "__likely").where("__likely").drop("__likely")


def without_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``key`` isn't among ``keys`` (column ``key``); only rows that may have to go are moved."""
    marked = with_hit(rows, F.col(key), key_filter(keys), "__likely")
    doubtful = marked.where("__likely").join(keys, F.col(key) == keys["key"], "left_anti")
    return marked.where("NOT __likely").unionByName(doubtful).drop("__likely")


def theta_join(small: DataFrame, big: DataFrame, cond: Column, max_broadcast_rows: int = MAX_BROADCAST_ROWS,
               max_broadcast_chars: int = MAX_BROADCAST_CHARS) -> DataFrame:
    """Inner non-equi join of a request-like side to a large table.

    A small side within both limits is broadcast to every task of the large
    side, which isn't shuffled.  Beyond them the small side is split into
    blocks within the limits and each row of the large side meets every block;
    the rows of one block are spread over as many tasks as the session has
    shuffle partitions.
    """
    big = spread(big)
    rows, chars = small.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length(F.to_json(F.struct("*")))), F.lit(0))).first()
    blocks = max(math.ceil(rows / max_broadcast_rows), math.ceil(chars / max_broadcast_chars))
    if blocks <= 1:
        return big.join(F.broadcast(small), cond)
    parts = int(small.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    s = (small.withColumn("_block", F.pmod(F.xxhash64(*small.columns), F.lit(blocks)))
              .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    b = (big.withColumn("_part", F.pmod(F.xxhash64(*big.columns), F.lit(parts)).cast("int"))
            .withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))
    return b.join(s, ["_block", "_part"]).where(cond).drop("_block", "_part")


def meeting_blocks(left: DataFrame, left_id: str, left_blocks: int, right: DataFrame, right_id: str,
                   right_blocks: int) -> PandasCogroupedOps:
    """Pairs of blocks, to be processed with ``applyInPandas``, so that every left row meets every right row in one task.

    Only the rows of both sides are copied, once per block of the other side;
    their pairs exist nowhere but inside a task.
    """
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # small blocks may take long, so Spark shan't merge them

    def dealt(rows: DataFrame, id_col: str, own: str, blocks: int, other: str, other_blocks: int) -> GroupedData:
        return (rows.withColumn(own, F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int"))
                    .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))
                    .repartition(tasks, "_left", "_right").groupBy("_left", "_right"))

    return (dealt(left, left_id, "_left", left_blocks, "_right", right_blocks)
            .cogroup(dealt(right, right_id, "_right", right_blocks, "_left", left_blocks)))


def _pairs(texts: list[Column], number: int, character: str = ".") -> Column:
    """Neighbouring characters in any of the lower-cased texts, each pair marked with the pattern's number."""
    found = [F.regexp_extract_all(F.coalesce(F.lower(t), F.lit("")), F.lit(f"(?s)(?=({character}{{2}}))"), F.lit(1)) for t in texts]
    return F.transform(F.array_distinct(F.concat(*found)), lambda pair: F.concat(F.lit(f"{number}:"), pair))


def pattern_join(searches: DataFrame, big: DataFrame, looked_for: list[tuple[Column, list[Column]]], cond: Column,
                 max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Inner join of distinct searches to the rows of a large table that hold their patterns.

    ``looked_for`` lists each pattern ('%' any run, '_' any one character) with
    the columns of ``big`` of which one must contain it whenever the pattern is
    neither NULL nor empty; ``cond`` is the whole condition.  A text that
    contains a pattern has all its pairs of neighbouring plain characters.  So
    each search meets only the rows with its rarest pair, and ``cond`` decides
    on those.  Pairs suit Korean, where many words have two characters.
    Searches without a pair, such as '%' or none at all, meet every row.
    """
    big = spread(big)
    of_search = F.concat(*[_pairs([pattern], i, "[^%_]") for i, (pattern, _) in enumerate(looked_for)])
    of_row = F.concat(*[_pairs(texts, i) for i, (_, texts) in enumerate(looked_for)])
    pairs = searches.select("*", F.explode_outer(of_search).alias("_pair"))
    counts = (big.select(F.explode(of_row).alias("_pair")).join(pairs.select("_pair").distinct(), "_pair", "left_semi")
                 .groupBy("_pair").agg(F.count(F.lit(1)).alias("_rows")))
    rarest = F.min_by("_pair", F.struct(F.coalesce("_rows", F.lit(0)), "_pair"))
    keyed = materialize(pairs.join(counts, "_pair", "left").groupBy(*searches.columns).agg(rarest.alias("_pair")))
    with_pair, without = keyed.agg(F.count("_pair"), F.count_if(F.col("_pair").isNull())).first()
    blocks = math.ceil(with_pair / max_broadcast_rows)
    rows = big.select("*", F.explode(of_row).alias("_pair"))
    found = [rows.join(F.broadcast(keyed.where(F.pmod(F.xxhash64(*searches.columns), F.lit(blocks)) == block)), "_pair")
                 .where(cond).drop("_pair") for block in range(blocks)]
    if without or not found:
        found.append(theta_join(keyed.where("_pair IS NULL").drop("_pair"), big, cond))
    return functools.reduce(DataFrame.unionByName, found)


def newest_matches(patterns: DataFrame, key: list[str], big: DataFrame, looked_for: list[tuple[Column, list[Column]]],
                   cond: Column, k: int, time_col: str = "created_at", id_col: str = "id") -> DataFrame:
    """The k newest rows of ``big`` that match each row of ``patterns``: (key, id, time).

    ``pattern_join`` finds the matches.  Every task keeps k rows per pattern
    before the shuffle, so a pattern that matches most of the table stays cheap.
    """
    newest = Window.partitionBy(*key).orderBy(F.col(time_col).desc(), F.col(id_col))
    return (pattern_join(patterns, big, looked_for, cond).select(*key, id_col, time_col)
            .withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= k).drop("_rank"))


def merge_newest(lists: DataFrame, key: list[str], k: int, time_col: str = "created_at", id_col: str = "id") -> DataFrame:
    """One list (key, rank, id) of the k newest distinct rows from several newest-k lists per key."""
    newest = Window.partitionBy(*key).orderBy(F.col(time_col).desc(), F.col(id_col))
    return (lists.select(*key, id_col, time_col).distinct().withColumn("rank", F.row_number().over(newest))
                 .where(F.col("rank") <= k).select(*key, F.col("rank").cast("int").alias("rank"), id_col))
