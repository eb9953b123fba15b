"""Quality rules for training text: fixed limits, then an n-gram likelihood ratio.

Every text is profiled in one pass.  A text fails the fixed limits when it is
very short or when most of its words lie in repeated five-word windows.  The
others are judged by the log-likelihood ratio between two multinomials over
hashed word n-grams: one fitted on trusted texts, one on the whole corpus.
The mean ratio per n-gram is compared with a fixed threshold, so each text
gets the same verdict wherever and whenever it is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: N-gram buckets, as a power of two.  Each task reports one sum per bucket, so more of them for a larger corpus would
#: let the sums outgrow the texts.
BUCKETS_LOG2 = 14
#: Lowest mean log-likelihood ratio per n-gram (in nats) of a text that stays.
MIN_RATIO = -0.08
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Words per window in which repetition inside a text is looked for.
WINDOW = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\x0b\x0c\r"

PROFILE_SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                  "n_repeat_words long, ratio double")


def _word_hashes(text: bytes) -> np.ndarray:
    words = text.split()  # bytes split at ASCII white space only
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _ngram_buckets(hashes: np.ndarray, buckets_log2: int) -> np.ndarray:
    """Buckets of all single words and adjacent word pairs."""
    pairs = (hashes[:-1] * _ODD + hashes[1:]) * _ODD
    return (np.concatenate([hashes, pairs]) >> np.uint64(64 - buckets_log2)).astype(np.int64)


def _repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a window occurring at least twice in the text."""
    n = len(hashes) - WINDOW + 1
    if n < 2:
        return 0
    grams = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        grams = grams * _ODD + hashes[i:i + n]
    order = np.argsort(grams, kind="stable")
    same = grams[order][1:] == grams[order][:-1]
    if not same.any():
        return 0
    starts = np.union1d(order[1:][same], order[:-1][same])
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((edges.cumsum() > 0).sum())


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    return len(lines) - len(set(lines))


def ngram_totals(texts: DataFrame, buckets_log2: int = BUCKETS_LOG2, text_col: str = "text") -> np.ndarray:
    """Occurrences of each n-gram bucket over all rows; NULL texts add nothing.

    Each task sums its rows into one vector, so what is shuffled and brought
    to the driver is bounded by the number of buckets.
    """
    buckets = 1 << buckets_log2

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                if text:
                    total += np.bincount(_ngram_buckets(_word_hashes(text.encode()), buckets_log2), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": seen, "n": total[seen]})

    counted = (texts.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket long, n long")
                    .groupBy("bucket").agg(F.sum("n").alias("n")))
    out, found = np.zeros(buckets, np.int64), counted.toArrow()  # one row per bucket at most
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def log_ratios(trusted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """log P(bucket | trusted) - log P(bucket | raw), both with add-one smoothing."""
    return np.log((trusted + 1) / (trusted.sum() + len(trusted))) - np.log((raw + 1) / (raw.sum() + len(raw)))


def judge_quality(docs: DataFrame, ratios: np.ndarray, text_col: str = "text",
                  min_ratio: float = MIN_RATIO) -> DataFrame:
    """Add the text profile, ``base_failed`` and ``kept`` to every row of ``docs``.

    NULL and empty texts have no words: all counts are 0, ``ratio`` is 0 and
    they fail the fixed limits.  Rows are judged one by one, so repeated rows
    get equal verdicts.  Columns of ``docs`` named like an added one are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios.astype(np.float32))

    @F.pandas_udf(PROFILE_SCHEMA)
    def profile(texts: pd.Series) -> pd.DataFrame:
        rows, ratios = [], shared.value
        power = len(ratios).bit_length() - 1
        for value in texts:
            text = (value or "").encode()
            hashes = _word_hashes(text)
            grams = _ngram_buckets(hashes, power)
            rows.append((len(hashes), len(value or "") - sum(map(text.count, (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r"))),
                         len(text) - len(text.translate(None, _SYMBOLS)), _repeated_lines(text),
                         _repeated_words(hashes), float(ratios[grams].mean(dtype=np.float64)) if len(grams) else 0.0))
        return pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio"])

    added = [field.split()[0] for field in PROFILE_SCHEMA.split(", ")]
    carried = [F.col(f"`{c}`") for c in docs.columns if c not in (*added, "base_failed", "kept")]
    rows = docs.select(*carried, profile(F.col(text_col)).alias("__profile")).select(*carried, "__profile.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (rows.withColumn("base_failed", failed)
                .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio)))
