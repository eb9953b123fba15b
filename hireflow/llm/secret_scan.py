"""Secrets in texts: fixed patterns, and values that would be hard to guess.

Fixed patterns find assignments to credential names, access key ids and long
hexadecimal runs.  Beyond those, any value that stands in a credential
context (``pwd: ...``, ``client_secret=...``) is rated by how many guesses an
attacker needs: dynamic programming splits it into words, dates, repeats,
keyboard walks and brute-force spans so that the product of their guesses is
smallest.  Placeholders such as ``changeme2024`` are cheap, real secrets aren't.
Words cost their rank in the corpus, other characters the size of the alphabet
that the value draws from.  Ranks stay in a table, which is joined with the
words that occur inside the values.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

#: Kinds in the order that settles equal starts; the last one is rated by guess cost.
KINDS = ("assign", "access", "hex", "value")
#: A value in a credential context is a secret from 10^10 guesses on.
MIN_LOG10_GUESSES = 10.0

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_HINTS = ("pass", "pwd", "secret", "token", "key", "auth", "cred")
_CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|auth|credentials?|(?:api|access|private|secret|signing)[_-]?key)
                          ["']?[ \t]*(?:=>|:=|[:=])[ \t]*["']?([^\s"'<>,;|]{6,})""", re.I | re.A | re.X)

#: Words that are tried first, most frequent first; prose uses them less than passwords do.
COMMON_WORDS = """
    password admin secret welcome letmein login master dragon monkey shadow sunshine princess football baseball
    superman batman trustno access hello freedom whatever michael jordan summer winter spring autumn monday friday
    love test guest root user default change changeme example sample demo temp token key pass none null true false
    required optional your here value string secure private public server database oracle mysql postgres cisco
    company office internet computer system service support account my the me in
    hunter buster soccer harley ranger tigger charlie thomas hockey killer george pepper ginger cookie
""".split()
_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
#: Letters of the words that are looked for in values.
_SHORTEST, _LONGEST = 3, 24
_WORD = re.compile(r"[^\W\d_]{3,}")
#: Counts of words are told apart in steps of an eighth of a doubling.
_LEVELS = 8
_LEET = str.maketrans("013457@$!", "oleastasi")
_WALKS = ["qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz", "1qaz2wsx3edc4rfv5tgb"]
_NEXT = {(a, b) for walk in _WALKS for way in (walk, walk[::-1]) for a, b in zip(way, way[1:], strict=False)}
_DATE = re.compile(r"(?:(?:19|20)\d\d([-/.]?)\d\d\1\d\d|\d\d([-/.]?)\d\d\2(?:19|20)\d\d|(?:19|20)\d\d)")
#: Characters of the longest unit whose repetition is looked for.
_LONGEST_UNIT = 8
#: Beginnings of words that are looked up at once in a long value.
_STARTS = 4096
#: Characters of each class that a value may draw from.
_ALPHABETS = [(re.compile(r"[a-z]"), 26), (re.compile(r"[A-Z]"), 26), (re.compile(r"[0-9]"), 10),
              (re.compile(r"[!-/:-@\[-`{-~]"), 32), (re.compile(r"[^!-~]"), 100)]

_SPANS = ArrayType(StructType().add("start", "long", False).add("kind", "integer", False).add("end", "long", False), False)
_VALUES = ArrayType(StructType().add("start", "long").add("end", "long").add("value", "string"))
_FOUND = (StructType().add("n_assign", "long").add("n_access", "long").add("n_hex", "long").add("base_sha256", "string")
          .add("fixed", _SPANS).add("values", _VALUES))


def word_ranks(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Each word of all texts with its rank by frequency (``word``, ``rank``).

    Values in a credential context are not counted, so a secret that was copied
    often doesn't become a word.  About equally frequent words share the last
    of their ranks.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = Counter()
            for text in batch["text"]:
                low = (text or "").lower()
                if any(hint in low for hint in _HINTS):
                    low = _CONTEXT.sub(" ", text).lower()
                words.update(_WORD.findall(low))
            yield pd.DataFrame({"word": list(words), "n": list(words.values())}, dtype=object)

    counts = (texts.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
                   .groupBy("word").agg(F.sum("n").alias("n"))
                   .select("word", F.floor(F.log2("n") * _LEVELS).alias("level")).checkpoint())
    ranks, seen = [], 0
    for level, n in sorted(counts.groupBy("level").count().collect(), reverse=True):  # a few hundred rows
        seen += n
        ranks.append((level, seen))
    levels = counts.sparkSession.createDataFrame(ranks, "level long, rank long")
    return counts.join(F.broadcast(levels), "level").select("word", "rank")


def _words_inside(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every piece of letters in a value that could be a word, a bounded number at a time."""
    for batch in batches:
        for number, value in zip(batch["number"], batch["value"], strict=True):
            for run in _WORD.finditer(value.lower().translate(_LEET)):
                for first in range(0, len(run[0]) - _SHORTEST + 1, _STARTS):
                    part = run[0][first:first + _STARTS + _LONGEST]
                    words = {part[i:j] for i in range(min(_STARTS, len(part))) for j in range(i + _SHORTEST, min(len(part), i + _LONGEST) + 1)}
                    yield pd.DataFrame({"number": number, "word": list(words)})


def hard_values(values: DataFrame, ranks: DataFrame) -> DataFrame:
    """The different texts in ``value`` that take too many guesses for anything but a secret."""
    numbered = values.select("value").distinct().withColumn("number", F.monotonically_increasing_id()).checkpoint()
    known = (numbered.mapInPandas(_words_inside, "number long, word string").join(ranks, "word")
             .groupBy("number").agg(F.collect_set(F.struct("word", "rank")).alias("known")))

    @F.pandas_udf("boolean")
    def hard(texts: pd.Series, words: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([log10_guesses(text, {} if found is None else dict(zip(found, rank, strict=True))) >= MIN_LOG10_GUESSES
                          for text, found, rank in zip(texts, words, places, strict=True)], dtype=bool)

    return numbered.join(known, "number", "left").where(hard("value", "known.word", "known.rank")).select("value")


def _run_ends(value: str, low: str) -> tuple[list[int], dict[int, list[int]]]:
    """Where the keyboard walk from each position ends, and each repetition by length of its unit.

    Filled from the back, so that even a value that is one long run takes linear time.
    """
    n = len(value)
    walks = list(range(1, n + 1))
    repeats = {unit: [n] * n for unit in range(1, min(_LONGEST_UNIT, n) + 1)}
    for i in range(n - 2, -1, -1):
        if (low[i], low[i + 1]) in _NEXT:
            walks[i] = walks[i + 1]
        for unit, ends in repeats.items():
            if i + unit < n:
                ends[i] = ends[i + 1] if value[i] == value[i + unit] else i + unit
    return walks, repeats


def _segments(value: str, low: str, start: int, walks: list[int], repeats: dict[int, list[int]], character: float,
              ranks: Mapping[str, int]) -> list[tuple[int, float]]:
    """(end, log10 of guesses) of the guessable segments that begin at ``start``."""
    found = []
    for end in range(start + 2, min(len(value), start + _LONGEST) + 1):
        part = low[start:end]
        plain = part.translate(_LEET)
        if rank := min(filter(None, (_RANKS.get(part), _RANKS.get(plain), ranks.get(plain))), default=0):
            variants = 1 if value[start:end].islower() else 2 if part.isalpha() else 4
            found.append((end, math.log10(rank * variants + 1)))
    if date := _DATE.match(value, start):
        found.append((date.end(), math.log10(150 * (366 if date.end() - start > 4 else 1))))
    for unit, ends in repeats.items():
        times = (ends[start] - start) // unit
        if times > 1:
            found.append((start + times * unit, character * unit + math.log10(times)))
            break
    if walks[start] - start >= 3:
        found.append((walks[start], math.log10(50 * (walks[start] - start))))
    return found


def log10_guesses(value: str, ranks: Mapping[str, int] = {}) -> float:
    """Guesses for the cheapest segmentation of ``value``, as a power of ten; ``ranks`` adds words to the common ones."""
    character = math.log10(sum(size for kind, size in _ALPHABETS if kind.search(value)) or 1)
    best = [0.0] + [math.inf] * len(value)
    low = value.lower() if len(value.lower()) == len(value) else value
    walks, repeats = _run_ends(value, low)
    for start in range(len(value)):
        best[start + 1] = min(best[start + 1], best[start] + character)
        for end, cost in _segments(value, low, start, walks, repeats, character, ranks):
            best[end] = min(best[end], best[start] + cost)
    return best[-1]


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of what the fixed patterns find, in order; ends are exclusive."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return sorted(spans + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)])


def context_values(text: str) -> list[tuple[int, int, str]]:
    """(start, end, value) of all values in a credential context."""
    low = text.lower()
    return [(*m.span(1), m[1]) for m in _CONTEXT.finditer(text)] if any(hint in low for hint in _HINTS) else []


@F.pandas_udf(_FOUND)
def _scan(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        spans = fixed_spans(text or "")
        kinds = [kind for _, kind, _ in spans]
        listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        rows.append((*map(kinds.count, range(3)), hashlib.sha256(listed.encode()).hexdigest(),
                     [dict(zip(("start", "kind", "end"), span, strict=True)) for span in spans],
                     [dict(zip(("start", "end", "value"), value, strict=True)) for value in context_values(text or "")]))
    return pd.DataFrame(rows, columns=_FOUND.names, dtype=object)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, counts by fixed pattern, a digest of their spans, and all spans as ``kind:start:end``.

    Positions count code points.  A NULL or empty text has no spans, and rows
    with the same id or text are scanned each.  Other columns are not read.
    """
    found = (docs.select(F.col(id_col).alias("id"), _scan(F.col(text_col)).alias("s"))
             .select(F.monotonically_increasing_id().alias("row"), "id", "s.*").checkpoint())
    rated = found.where(F.size("values") > 0)
    values = rated.select("row", F.inline("values"))
    secret = (values.join(hard_values(values, word_ranks(docs, text_col)), "value", "left_semi").groupBy("row")
              .agg(F.collect_list(F.struct("start", F.lit(KINDS.index("value")).alias("kind"), "end")).alias("hard")))
    spans = F.array_sort(F.concat("fixed", F.coalesce("hard", F.array().cast(_SPANS))))
    names = F.array(*map(F.lit, KINDS))
    listed = F.array_join(F.transform(spans, lambda span: F.concat_ws(":", names[span.kind], span.start, span.end)), ",")
    every = found.where(F.size("values") == 0).withColumn("hard", F.lit(None).cast(_SPANS)).unionByName(rated.join(secret, "row", "left"))
    return every.select(F.col("id").alias(id_col), "n_assign", "n_access", "n_hex", "base_sha256", listed.alias("spans"))
