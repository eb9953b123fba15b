"""Alignment of the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes.  ``merge_asof`` finds, for the start
of every token, the token of the other side that covers it; the union of both
directions holds every overlapping pair.  Where an overlapping pair ends
together, the text is cut, and the tokens between two cuts form a group.

Documents are aligned in blocks.  A block lists its distinct linked id pairs
once, so a pair that occurs in nearly every document costs one row per block
when pairs are counted over the whole corpus.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hireflow.llm.tokens import byte_characters

#: Bytes of text that are aligned at once; a longer text is a block of its own.
BLOCK_BYTES = 2_000_000
#: How byte-level vocabularies of this family cut a text before merging.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Runs of white space that the fast encoder's pattern can't take; such texts go to the plain one.
_LONG_SPACE = re.compile(r"\s{10000}")
_ALIGNED = ("doc_id string, block long, n_a long, n_b long, n_groups long, groups string, links binary, "
            "pairs array<long>, n array<long>")


class ByteLevelTokens:
    """Ids of a byte-level BPE vocabulary, given as the text of its JSON file."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)
        added = {t["content"] for t in model["added_tokens"]}
        character = byte_characters()
        ranks = {bytes(character[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in added}
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.token_bytes[i] = token
        self._fast = tiktoken.Encoding("vocabulary", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._plain = Tokenizer.from_str(definition)
        self._plain.encode_special_tokens = True  # their names inside a text are ordinary text
        sample = " Don't merge  in 2 orders,\n\n élan…"
        if self.encode(sample) != self._plain.encode(sample, add_special_tokens=False).ids:
            raise ValueError("the vocabulary doesn't merge in the order of its ids")

    def encode(self, text: str) -> list[int]:
        if _LONG_SPACE.search(text):
            return self._plain.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


class PieceTokens:
    """Ids of a sentence-piece model, given as the bytes of its file; it puts a space before each text."""

    def __init__(self, model: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [(self._model.is_byte(i), self._model.id_to_piece(i)) for i in range(self._model.get_piece_size())]
        self.token_bytes = [bytes([int(p[1:-1], 16)]) if is_byte else p.replace("▁", " ").encode() for is_byte, p in pieces]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


def overlapping_tokens(start_a: np.ndarray, start_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all token pairs that share a byte.

    The starts ascend over all documents of a block, each document in a range
    of its own, which keys the search by document.  Both sides cover the same
    bytes without gaps.
    """
    a = pd.DataFrame({"start": start_a, "a": np.arange(len(start_a))})
    b = pd.DataFrame({"start": start_b, "b": np.arange(len(start_b))})
    over_a = pd.merge_asof(a, b, on="start")
    over_b = pd.merge_asof(b, a, on="start")
    over_b = over_b[start_a[over_b["a"]] < over_b["start"]]  # equal starts are in over_a already
    return np.concatenate([over_a["a"], over_b["a"]]), np.concatenate([over_a["b"], over_b["b"]])


class TokenAligner:
    """Aligns the tokens of two vocabularies, the second of which adds a space before each text."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.a, self.b = ByteLevelTokens(byte_level), PieceTokens(pieces)
        self._sizes = [np.array([len(t) for t in side.token_bytes]) for side in (self.a, self.b)]
        # text of each id before a further id, and as the last of its side of a group
        self._names = [[name for i in range(len(side.token_bytes)) for name in (f"{i},", f"{i}{end}")]
                       for side, end in ((self.a, "|"), (self.b, ";"))]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids on both sides; none if the text is missing or a side doesn't reproduce it."""
        if not text:
            return [], []
        raw = f" {text}".encode()
        ids = self.a.encode(f" {text}"), self.b.encode(text)
        same = all(b"".join(map(side.token_bytes.__getitem__, i)) == raw for side, i in zip((self.a, self.b), ids, strict=True))
        return ids if same else ([], [])

    def align(self, texts: list[str | None]) -> tuple[pd.DataFrame, np.ndarray]:
        """Per text ``n_a``, ``n_b``, ``n_groups`` and ``groups``; and the linked ids, one code per group in order.

        ``groups`` reads ``a1,a2|b1;a3|b2,b3``.  A code is the first side's id
        times 2^32 plus the second side's.
        """
        encoded = [self.encode(t) for t in texts]
        counts = [np.array([len(e[side]) for e in encoded], np.int64) for side in (0, 1)]
        ids = [np.fromiter((i for e in encoded for i in e[side]), np.int64, counts[side].sum()) for side in (0, 1)]
        ends = [sizes[i].cumsum() for sizes, i in zip(self._sizes, ids, strict=True)]
        starts = [end - sizes[i] for end, sizes, i in zip(ends, self._sizes, ids, strict=True)]
        at_a, at_b = overlapping_tokens(*starts)
        cut = ends[0][at_a] == ends[1][at_b]
        last = [np.sort(at_a[cut]), np.sort(at_b[cut])]  # the groups' last tokens on each side
        first = [np.concatenate([[0], (end + 1)[:-1]]) if len(end) else end for end in last]
        # in the text form, each group's first side stands before its second one
        order = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
        names = np.empty(len(order), object)
        for side in (0, 1):
            length = last[side] - first[side] + 1
            others = last[0] + 1 if side else first[1]
            final = np.zeros(len(ids[side]), np.int64)
            final[last[side]] = 1
            place = np.arange(len(ids[side])) + np.repeat(others, length)
            order[place] = 2 * ids[side] + final
            names[place] = list(map(self._names[side].__getitem__, order[place].tolist()))
        bounds = np.concatenate([[0], (counts[0] + counts[1]).cumsum()])
        groups = ["".join(names[lo:hi])[:-1] for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)]
        n_groups = np.diff(np.searchsorted(last[0], np.concatenate([[0], counts[0].cumsum()])))
        codes = (ids[0][last[0]] << 32) | ids[1][last[1]]
        return pd.DataFrame({"n_a": counts[0], "n_b": counts[1], "n_groups": n_groups, "groups": groups}), codes


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> TokenAligner:
    return TokenAligner(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token groups of every document, one row each, whatever its text.

    ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` and ``groups`` describe the
    document; a text that is NULL, empty or not reproduced by a tokenizer has
    no tokens.  ``block`` numbers the block; its first row lists the distinct
    linked ids of the block as ``pairs`` with their counts ``n``.  ``links``
    holds, as 32-bit integers, the place in that list of each group's link.
    """
    models = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, number = _aligner(*models.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.array([len(t or "") for t in batch["text"]], np.int64)
            for _, part in batch.groupby(sizes.cumsum() // BLOCK_BYTES):
                rows, codes = aligner.align(list(part["text"]))
                pairs, where, n = np.unique(codes, return_inverse=True, return_counts=True)
                ends = rows["n_groups"].cumsum()
                links = where.astype("<i4")
                rows["links"] = [links[end - size:end].tobytes() for size, end in zip(rows["n_groups"], ends, strict=True)]
                rows.insert(0, "doc_id", part["doc_id"].to_numpy())
                rows.insert(1, "block", number)
                rows["pairs"] = [pairs, *[None] * (len(rows) - 1)]
                rows["n"] = [n, *[None] * (len(rows) - 1)]
                yield rows
                number += 1

    kind = docs.select(id_col).dtypes[0][1]
    return (docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
                .mapInPandas(aligned, _ALIGNED).withColumn("doc_id", F.col("doc_id").cast(kind)))


def link_counts(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to the rows of ``align_tokens``, which should be stored.

    The count of an id pair is its number of links over all documents.
    ``count_sum`` adds up the counts of a document's links; ``n_best`` is the
    number of those whose count is the highest that their second id has.
    """
    entry = F.posexplode(F.arrays_zip("pairs", "n")).alias("place", "e")
    entries = aligned.where("pairs is not null").select("block", entry).select("block", "place", F.col("e.pairs").alias("pair"), "e.n")
    totals = (entries.groupBy("pair").agg(F.sum("n").alias("total"))
                     .withColumn("b", F.col("pair").bitwiseAND((1 << 32) - 1)))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))  # one row per id of a vocabulary
    rated = totals.join(F.broadcast(highest), "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    rated = entries.join(rated, "pair").select(F.col("block").alias("of_block"), "place", "total", "best")
    kind = aligned.select("doc_id").dtypes[0][1]
    aligned = aligned.drop("pairs", "n").withColumn("doc_id", F.col("doc_id").cast("string"))  # pandas has no integer column with NULL
    kept = [f for f in aligned.schema if f.name not in ("block", "links")]

    def add_up(rows: pd.DataFrame, ratings: pd.DataFrame) -> pd.DataFrame:
        ratings = ratings.sort_values("place")
        total, best = ratings["total"].to_numpy(np.int64), ratings["best"].to_numpy(np.int64)
        links = [np.frombuffer(v, "<i4") for v in rows["links"]]
        return rows[[f.name for f in kept]].assign(n_best=[best[i].sum() for i in links], count_sum=[total[i].sum() for i in links])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_best long", "count_sum long"])
    return (aligned.groupBy("block").cogroup(rated.groupBy("of_block")).applyInPandas(add_up, schema)
                   .withColumn("doc_id", F.col("doc_id").cast(kind)))
