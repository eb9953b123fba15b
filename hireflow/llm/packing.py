"""Harmonic packing of token sequences.

A document is cut into pieces that fit a whole number of times into a
sequence: whole sequences first, then halves, thirds and so on, until a short
tail is left.  Pieces of one class fill its sequences by a fixed count, so
any worker can place a piece knowing only its number within the class.  The
few pieces left over in each class are packed together at the end.

``training_sequences`` gives the finished sequences.  Each task fills whole
ones from its own documents, so only the ids of its unfilled sequences move.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireflow.llm.tokens import END, WordEncoder, word_encoder

CAPACITY = 2048
#: Tails that fit this often are no longer cut.
TAIL_COUNT = 16
#: Growth of the count from one class of tails to the next; a tail wastes at most this share.
TAIL_STEP = 1.125
_CLASS_SHIFT = 40
_PIECE = ["doc_id", "start", "length", "doc_tokens", "per_sequence", "ids"]


def tail_counts(capacity: int) -> list[int]:
    """Documents per sequence of the tail classes, ascending."""
    counts, count = [], float(TAIL_COUNT)
    while count <= capacity:
        if not counts or int(count) > counts[-1]:
            counts.append(int(count))
        count *= TAIL_STEP
    return counts


def cut(length: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """(length, pieces per sequence) of each piece of a document, in order."""
    pieces = [(capacity, 1)] * (length // capacity)
    rest = length % capacity
    while rest:
        count = capacity // rest
        if count >= TAIL_COUNT:
            pieces.append((rest, max(c for c in tail_counts(capacity) if c <= count)))
            break
        size = rest if rest == capacity // count else capacity // (count + 1)
        pieces.append((size, count if size == rest else count + 1))
        rest -= size
    return pieces


def _cut_texts(batch: pd.DataFrame, encoder: WordEncoder, capacity: int) -> Iterator[list[tuple]]:
    """The pieces of 500 documents at a time, with the fields of ``_PIECE``."""
    for lo in range(0, len(batch), 500):
        rows = []
        for doc_id, text in zip(batch["doc_id"][lo:lo + 500], batch["text"][lo:lo + 500], strict=True):
            ids, start = encoder.encode(text), 0
            for length, count in cut(len(ids) // 4, capacity):
                rows.append((doc_id, start, length, len(ids) // 4, count, ids[4 * start:4 * (start + length)]))
                start += length
        yield rows


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The pieces of every document with their ids.

    ``tokenizer`` is the text of a tokenizer's JSON file.  A NULL or empty
    text has the end id alone.  ``ids`` holds little-endian 32-bit integers,
    ``start`` counts the document's ids before the piece.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(definition.value)
        for batch in batches:
            for rows in _cut_texts(batch, encoder, capacity):
                yield pd.DataFrame(rows, columns=_PIECE, dtype=object)

    kind = docs.select(id_col).dtypes[0][1]
    text_id = F.col(id_col).cast("string").alias("doc_id")  # pandas has no integer column with NULL
    return (docs.select(text_id, F.col(text_col).alias("text"))
                .mapInPandas(pieces, "doc_id string, start long, length long, doc_tokens long, per_sequence int, ids binary")
                .withColumn("doc_id", F.col("doc_id").cast(kind)))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset`` there.

    ``pieces`` has ``length`` and ``per_sequence``; its other columns are
    carried along, also those of repeated rows.  Pieces are numbered within
    their class by adding up counts per partition, so no class is gathered in
    one place.  What remains, less than one sequence per class, is packed
    first-fit, longest first.
    """
    rows = pieces.withColumn("__row", F.monotonically_increasing_id()).checkpoint()
    rows = rows.withColumn("__part", F.shiftright("__row", 33))
    here = ["per_sequence", "__part"]
    upto = Window.partitionBy("per_sequence").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (rows.groupBy(here).agg(F.count(F.lit(1)).alias("__n"))
                  .select(*here, F.coalesce(F.sum("__n").over(upto), F.lit(0)).alias("__before"),
                          F.sum("__n").over(Window.partitionBy("per_sequence")).alias("__total")))
    number = F.col("__before") + F.row_number().over(Window.partitionBy(here).orderBy("__row")) - 1
    bins = F.floor(F.col("__number") / F.col("per_sequence"))
    placed = (rows.join(counts, here).withColumn("__number", number).withColumn("__bin", bins)
                  .withColumn("__full", (F.col("__bin") + 1) * F.col("per_sequence") <= F.col("__total")))
    sequence = F.shiftleft(F.col("per_sequence").cast("long"), _CLASS_SHIFT) + F.col("__bin")
    before = Window.partitionBy("sequence_id").orderBy("__number").rowsBetween(Window.unboundedPreceding, -1)
    full = (placed.where("__full").withColumn("sequence_id", sequence)
                  .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))))
    columns = [*pieces.columns, "sequence_id", "offset"]

    def first_fit(left: pd.DataFrame) -> pd.DataFrame:
        used: list[int] = []
        spots = {}
        for row, length in left.sort_values(["length", "__row"], ascending=[False, True])[["__row", "length"]].itertuples(index=False):
            at = next((i for i, n in enumerate(used) if n + length <= capacity), len(used))
            if at == len(used):
                used.append(0)
            spots[row] = (at, used[at])
            used[at] += length
        return pd.DataFrame([(row, *spot) for row, spot in spots.items()], columns=["__row", "sequence_id", "offset"])

    left = placed.where("not __full")
    spots = left.select("__row", "length").groupBy().applyInPandas(first_fit, "__row long, sequence_id long, offset long")
    return full.select(columns).unionByName(left.join(spots, "__row").select(columns))


def training_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per training sequence, which together hold every id of every document once.

    ``ids`` has exactly ``capacity`` little-endian 32-bit integers, filled up
    with the end id.  ``doc_id``, ``start``, ``length``, ``doc_tokens`` and
    ``offset`` are arrays with one entry per piece, in order; the last piece
    ends where the filling begins.  Texts are read as in ``token_pieces``.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def row(pieces: list[tuple], full: bool) -> tuple:
        names, starts, lengths, totals, counts, ids = zip(*pieces, strict=True)
        offsets = list(accumulate(lengths[:-1], initial=0))
        return full, counts[0], b"".join(ids), list(names), list(starts), list(lengths), list(totals), offsets

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, waiting = word_encoder(definition.value), defaultdict(list)
        columns = ["full", "per_sequence", "ids", "doc_id", "start", "length", "doc_tokens", "offset"]
        for batch in batches:
            for pieces in _cut_texts(batch, encoder, capacity):
                rows = []
                for piece in pieces:
                    same = waiting[piece[4]]
                    same.append(piece)
                    if len(same) == piece[4]:
                        rows.append(row(same, True))
                        same.clear()
                yield pd.DataFrame(rows, columns=columns, dtype=object)
        yield pd.DataFrame([row([piece], False) for same in waiting.values() for piece in same], columns=columns, dtype=object)

    kind = docs.select(id_col).dtypes[0][1]
    text_id = F.col(id_col).cast("string").alias("doc_id")  # pandas has no integer column with NULL
    filled = (docs.select(text_id, F.col(text_col).alias("text"))
                  .mapInPandas(fill, "full boolean, per_sequence int, ids binary, doc_id array<string>, start array<long>, "
                                     "length array<long>, doc_tokens array<long>, offset array<long>")
                  .withColumn("doc_id", F.col("doc_id").cast(f"array<{kind}>"))
                  .withColumn("sequence_id", F.monotonically_increasing_id()).checkpoint())
    layout = ["doc_id", "start", "length", "doc_tokens"]
    left = filled.where("not full").select("per_sequence", "ids", F.col("sequence_id").alias("piece_id"), *(F.col(c)[0].alias(c) for c in layout))
    # a sequence takes the number of its first piece, which no other row has
    joined = (pack(left, capacity).groupBy("sequence_id")
              .agg(F.min("piece_id").alias("first"), F.expr("listagg(ids) within group (order by offset)").alias("ids"),
                   F.sort_array(F.collect_list(F.struct("offset", *layout))).alias("pieces"))
              .select(F.col("first").alias("sequence_id"), "ids", *(F.col(f"pieces.{c}").alias(c) for c in [*layout, "offset"])))
    return (filled.where("full").select(joined.columns).unionByName(joined)
                  .withColumn("ids", F.rpad("ids", F.lit(4 * capacity), F.lit(END))))
