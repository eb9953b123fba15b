"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has eight bytes.  If two differ in at most three bits, at least
five of their bytes agree by position.  The inverted index lists fingerprints
under four positional bytes at a time: for any three positions that may
differ, one of the fourteen chosen sets of four avoids them all.  Pairs that
meet in a list have their shared positional bytes counted, those with fewer
than five are dropped, and the rest are verified bit by bit.

A list with very many fingerprints isn't expanded into pairs.  Two of its
members differ in at most three bits exactly when some value lies within one
bit of the first and two bits of the second, so members are linked through
such values instead, which takes a fixed number of rows per member.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hireflow.llm.components import connected_components

MAX_DISTANCE = 3
SHINGLE_WORDS = 3
SEED = 42
#: Sets of four byte positions; any three positions are avoided by at least one set.
POSITIONS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
#: Lists with more fingerprints are linked through values in between instead of pairs.
PAIRED_MEMBERS = 1000


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def simhash(text: str, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """Fingerprint as a signed 64-bit integer; a text without words has 0."""
    words = text.encode().lower().split()  # both touch ASCII characters only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(words_per_shingle, len(words)))), strict=False)
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for lo in range(0, len(hashes), 1 << 16):  # bounds the memory of very long texts
        ones += np.unpackbits(hashes[lo:lo + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash of each text as a long; NULL counts as the empty text."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t or "", words_per_shingle) for t in texts], dtype="int64")

    return of(text)


def _shared_bytes(difference: Column) -> Column:
    """Byte positions in which two fingerprints agree."""
    return sum((F.shiftrightunsigned(difference, 8 * i).bitwiseAND(255) == 0).cast("int") for i in range(8))


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE, paired_members: int = PAIRED_MEMBERS) -> DataFrame:
    """Links ``a``, ``b`` between the distinct values of ``fp``.

    Every link is between fingerprints that differ in at most ``max_distance``
    bits (3 or fewer), and any two such are linked, directly or over others.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("the index finds pairs that differ in at most three bits")
    masks = [_signed(sum(255 << (8 * i) for i in s)) for s in POSITIONS]
    entry = F.explode(F.array(*[F.struct(F.lit(n).alias("set"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes"))
                                for n, m in enumerate(masks)]))
    key = ["set", "bytes"]
    index = prints.select("fp", entry.alias("e")).select("fp", "e.*")
    shared = index.groupBy(key).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    lists = index.join(shared, key).checkpoint()

    short = lists.where(F.col("members") <= paired_members)
    difference = F.col("a").bitwiseXOR(F.col("b"))
    pairs = (short.select(*key, F.col("fp").alias("a")).join(short.select(*key, F.col("fp").alias("b")), key)
                  .where((F.col("a") < F.col("b")) & (_shared_bytes(difference) >= 8 - max_distance)
                         & (F.bit_count(difference) <= max_distance)).select("a", "b"))

    near, far = max_distance // 2, max_distance - max_distance // 2
    flips = [[_signed(sum(1 << b for b in bits)) for n in range(far + 1)
              for bits in combinations([b for b in range(64) if b // 8 not in s], n)] for s in POSITIONS]
    flip = F.explode(F.element_at(F.array(*[F.array(*map(F.lit, f)) for f in flips]), F.col("set") + 1))
    reached = (lists.where(F.col("members") > paired_members).select(*key, "fp", flip.alias("flip"))
                    .select(*key, "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"), F.bit_count("flip").alias("bits")))
    centres = reached.where(F.col("bits") <= near).groupBy(*key, "value").agg(F.min("fp").alias("a"))
    through = reached.join(centres, [*key, "value"]).where("a != fp").select("a", F.col("fp").alias("b"))
    return pairs.union(through).distinct()


def near_duplicate_groups(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Add ``component_id``, the smallest id reachable over close fingerprints, to rows with ``doc_id`` and ``fp``.

    Equal fingerprints are folded first, so a text with many copies is one
    entry of the index.  ``prints`` should be stored, as it is read several
    times.  NULL ids are ignored when the smallest is sought.
    """
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(close_pairs(first, max_distance)).withColumnRenamed("node", "fp")
    labelled = (first.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp")))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(labelled.join(smallest, "component").select("fp", "component_id"), "fp")


def drop_near_duplicates(docs: DataFrame, max_distance: int = MAX_DISTANCE, words_per_shingle: int = SHINGLE_WORDS,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Rows alike in id and text stay or go together; rows without an id stay.
    """
    text = F.xxhash64(text_col)
    prints = docs.select(F.col(id_col).alias("doc_id"), text.alias("text_hash"),
                         fingerprint(F.col(text_col), words_per_shingle).alias("fp")).checkpoint()
    extra = (near_duplicate_groups(prints, max_distance).where("doc_id != component_id")
             .select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")))
    return docs.join(extra, (F.col(id_col) == F.col("__id")) & (text == F.col("__hash")), "left_anti")
