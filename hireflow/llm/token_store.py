"""Directly addressable token files.

Ids are split into chunks of eight bits.  Level 0 holds the lowest chunk of
every id; a bitmap marks the ids that go on, and only those have a chunk on
the next level.  Each bitmap has a rank directory, the number of ones before
every 64 bits, so the chunks of any one id are found by counting at most 64
bits per level and nothing else is decoded.

A store is a Parquet folder of segments in ascending document order.  Each
segment holds the codes of about a million ids and the positions of its
documents.  Spark's writer commits it as a whole, on any shared file system.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireflow.llm.tokens import word_encoder

SEGMENT_IDS = 1 << 20
#: Segments whose starts are broadcast to the readers, at most; with more of them the codes are shuffled instead.
BROADCAST_SEGMENTS = 1_000_000
_RANK_BYTES = 8  # bytes of bitmap per entry of the rank directory
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def encode_ids(ids: np.ndarray) -> bytes:
    """Levels of chunks, each with its continuation bitmap and rank directory."""
    rest, levels = ids.astype("<u4"), []
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % _RANK_BYTES))
        ones = _ONES[bits].reshape(-1, _RANK_BYTES).sum(1, dtype=np.uint32)
        ranks = np.concatenate([[0], ones.cumsum()[:-1]]).astype("<u4") if len(ones) else ones
        levels.append(struct.pack("<I", len(rest)) + (rest & 255).astype(np.uint8).tobytes() + bits.tobytes() + ranks.tobytes())
        if not more.any():
            return struct.pack("<I", len(levels)) + b"".join(levels)
        rest = rest[more] >> 8


class TokenCodes:
    """Random access to the ids that ``encode_ids`` wrote."""

    def __init__(self, data: bytes) -> None:
        self._levels, at = [], 4
        for _ in range(struct.unpack_from("<I", data)[0]):
            n, at = struct.unpack_from("<I", data, at)[0], at + 4
            groups = -(-n // (8 * _RANK_BYTES))
            chunks = np.frombuffer(data, np.uint8, n, at)
            bits = np.frombuffer(data, np.uint8, groups * _RANK_BYTES, at + n)
            ranks = np.frombuffer(data, "<u4", groups, at + n + len(bits))
            self._levels.append((chunks, bits, ranks))
            at += n + len(bits) + 4 * groups

    def __len__(self) -> int:
        return len(self._levels[0][0])

    def _rank(self, level: int, i: int) -> int:
        """Ids before ``i`` on this level that go on to the next."""
        _, bits, ranks = self._levels[level]
        group = i // (8 * _RANK_BYTES)
        if group == len(ranks):
            return len(self._levels[level + 1][0]) if level + 1 < len(self._levels) else 0
        whole = bits[group * _RANK_BYTES:i // 8]
        part = int(bits[i // 8]) & ((1 << i % 8) - 1)
        return int(ranks[group]) + int(_ONES[whole].sum()) + int(_ONES[part])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level, (chunks, bits, _) in enumerate(self._levels):
            value |= int(chunks[i]) << (8 * level)
            if not bits[i // 8] >> (i % 8) & 1:
                break
            i = self._rank(level, i)
        return value

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only their own chunks are read."""
        out, where = np.zeros(stop - start, "<u4"), np.arange(stop - start)
        for level, (chunks, bits, _) in enumerate(self._levels):
            if start == stop:
                break
            out[where] |= chunks[start:stop].astype("<u4") << np.uint32(8 * level)
            more = np.unpackbits(bits[start // 8:-(-stop // 8)], bitorder="little")[start % 8:][:stop - start].astype(bool)
            where = where[more]
            start, stop = self._rank(level, start), self._rank(level, stop)
        return out


def write_store(docs: DataFrame, tokenizer: str, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write a store at ``path``, a folder that doesn't exist yet.

    ``tokenizer`` is the text of a tokenizer's JSON file.  A NULL or empty
    text has the end id alone.  Documents lie in ascending order of id, a NULL
    id first; rows that share an id are ordered by a hash of their text, which
    also lets a very frequent id spread over several tasks.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, number = word_encoder(definition.value), 0
        names, sizes, parts = [], [], []
        part, held = -1, 0

        def segment() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(parts), "<u4")
            row = pd.DataFrame({"part": [part], "segment": [number], "n_ids": [len(ids)], "doc_ids": [list(names)],
                                "sizes": [list(sizes)], "codes": [encode_ids(ids)]})
            for kept in (names, sizes, parts):
                kept.clear()
            return row

        for batch in batches:
            for part, name, text in zip(batch["part"], batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(text)
                if parts and held + len(ids) // 4 > SEGMENT_IDS:
                    yield segment()
                    number, held = number + 1, 0
                held += len(ids) // 4
                names.append(name)
                sizes.append(len(ids) // 4)
                parts.append(ids)
        if parts:
            yield segment()

    order = [F.col("__id").asc_nulls_first(), F.col("__tie")]
    rows = (docs.select(F.col(id_col).alias("__id"), F.xxhash64(text_col).alias("__tie"), F.col(text_col).alias("text"))
                .repartitionByRange(*order).sortWithinPartitions(*order)
                .select(F.spark_partition_id().alias("part"), F.col("__id").cast("string").alias("doc_id"), "text"))
    (rows.mapInPandas(segments, "part int, segment int, n_ids long, doc_ids array<string>, sizes array<long>, codes binary")
         .write.parquet(path))


def read_store(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian 32-bit integers.  Starts are added up over
    partitions, then over the segments of one.
    """
    store = spark.read.parquet(path)
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    parts = (store.groupBy("part").agg(F.sum("n_ids").alias("n"))
                  .select("part", F.coalesce(F.sum("n").over(before(Window.orderBy("part"))), F.lit(0)).alias("part_start")))
    starts = (store.select("part", "segment", "n_ids").join(parts, "part")
                   .select("part", "segment", (F.col("part_start") + F.coalesce(F.sum("n_ids").over(
                       before(Window.partitionBy("part").orderBy("segment"))), F.lit(0))).alias("segment_start")))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, names, sizes, codes in batch.itertuples(index=False):
                decoder = TokenCodes(codes)
                ends = np.cumsum(sizes)
                yield pd.DataFrame({"doc_id": pd.Series(list(names), dtype=object), "start": start + ends - sizes, "n_tokens": sizes,
                                    "ids": [decoder.read(int(end - size), int(end)).tobytes() for size, end in zip(sizes, ends, strict=True)]})

    if store.limit(BROADCAST_SEGMENTS + 1).count() <= BROADCAST_SEGMENTS:
        starts = F.broadcast(starts)
    return (store.join(starts, ["part", "segment"]).select("segment_start", "doc_ids", "sizes", "codes")
                 .mapInPandas(documents, "doc_id string, start long, n_tokens long, ids binary")
                 .withColumn("doc_id", F.col("doc_id").cast(id_type)))
