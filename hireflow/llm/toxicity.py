"""Toxicity scores learned by weak supervision.

Voters mark a text as toxic or abstain.  Some are written down: lists of
insults in several languages, and patterns such as masked swear words.  Many
more are mined: words and word beginnings that labelled toxic texts have far
more often than clean ones.  A generative model of the votes estimates how
reliable each voter is and which voters repeat each other, and turns votes
into a probability.  A logistic regression trained on those probabilities
scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts that a model is fitted on, at most; the rest of the labels stay unused.
MAX_LABELLED = 20_000
MAX_MINED = 400
#: Likelihood-ratio statistic that a mined voter needs; chance hardly reaches it among a million words.
MIN_EVIDENCE = 20.0
MIN_PRECISION = 0.8
#: How far a given label is trusted against the votes.
LABEL_ACCURACY = 0.95
#: Lengths of the word beginnings that are looked at.
PREFIX_CHARS = (5, 6, 7)

INSULTS = {lang: frozenset(words.split()) for lang, words in {
    "en": "idiot moron stupid scum trash loser worthless pathetic disgusting clown imbecile dumbass bastard asshole bitch retard vermin",
    "de": "idiot trottel dumm dummkopf abschaum arschloch wertlos erbärmlich widerlich versager hurensohn schlampe missgeburt",
    "fr": "idiot connard connasse salope ordure minable débile crétin abruti imbécile dégoûtant enculé",
    "es": "idiota imbécil estúpido basura asqueroso patético gilipollas cabrón pendejo escoria inútil zorra",
}.items()}
PATTERNS = {
    "masked": re.compile(r"\b(?:f[*@#]+c?k|s[*@#]+t|b[*@#]+ch|a[*@#]+hole)", re.I),
    "wish": re.compile(r"\b(?:kill yourself|go die|drop dead|shut up)\b", re.I),
}
_WORD = re.compile(r"\w+")


def text_words(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def with_beginnings(words: set[str]) -> set[str]:
    """The words, and the beginnings of the longer ones marked with ``*``."""
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in PREFIX_CHARS))


@dataclass(frozen=True)
class ToxicityModel:
    """Voters with the weights of the linear classifier."""

    voters: dict[str, int]  # term, or name of a list or pattern -> number
    weights: np.ndarray
    intercept: float

    def votes(self, text: str) -> list[int]:
        words = text_words(text)
        fired = {self.voters[t] for t in self.voters.keys() & with_beginnings(words)}
        fired |= {self.voters[f"list {lang}"] for lang, listed in INSULTS.items() if not words.isdisjoint(listed)}
        fired |= {self.voters[f"pattern {name}"] for name, pattern in PATTERNS.items() if pattern.search(text)}
        return sorted(fired)

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-self.intercept - self.weights[self.votes(text)].sum())))


def _mined_terms(sample: DataFrame) -> list[str]:
    """Terms that mark toxic texts, the strongest first; counted per task before the shuffle."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                (toxic if label else clean).update(with_beginnings(text_words(text)))
        terms = list(toxic)  # a term without a toxic text can't mark one
        clean_terms = [t for t in clean if t not in toxic]
        yield pd.DataFrame({"term": pd.Series(terms + clean_terms, dtype=object), "toxic": [toxic[t] for t in terms] + [0] * len(clean_terms),
                            "clean": [clean[t] for t in terms] + [clean[t] for t in clean_terms]})

    sizes = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    if not 0 < sizes[0] < sizes[1]:
        return []
    base = sizes[0] / sizes[1]
    a, b = F.col("toxic").cast("double"), F.col("clean").cast("double")
    term = lambda x, share: F.when(x > 0, x * F.log(x / ((a + b) * share))).otherwise(0.0)
    return [row.term for row in sample.mapInPandas(count, "term string, toxic long, clean long").groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(a >= MIN_PRECISION * (a + b))
            .withColumn("evidence", 2 * (term(a, base) + term(b, 1 - base))).where(F.col("evidence") >= MIN_EVIDENCE)
            .orderBy(F.desc("evidence"), "term").limit(MAX_MINED).collect()]


def label_probabilities(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """P(toxic) per row of a 0/1 matrix (texts x voters).

    Expectation maximisation estimates how much more often each voter fires
    on toxic texts than on clean ones; silence says nothing, as most voters
    know one language only.  The given label (1, 0 or NaN) votes as well,
    with a fixed reliability, so a few wrong ones are outvoted.  A voter that
    goes along with others beyond what the class explains counts for less.
    """
    given = np.where(np.isnan(labels), 0.0, (2 * np.nan_to_num(labels) - 1) * np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY)))
    toxic = np.where(np.isnan(labels), np.where(votes.any(1), 0.9, 0.02), np.nan_to_num(labels))
    share = np.ones(votes.shape[1])
    for step in range(rounds):
        prior = np.clip(toxic.mean(), 1e-3, 0.5)
        on_toxic = (toxic @ votes + 0.1) / (toxic.sum() + 1)
        on_clean = ((1 - toxic) @ votes + 0.1) / ((1 - toxic).sum() + 1)
        if step == 1:
            rest = votes - np.outer(toxic, on_toxic) - np.outer(1 - toxic, on_clean)
            spread = np.sqrt((rest ** 2).sum(0)) + 1e-9
            correlation = (rest.T @ rest) / np.outer(spread, spread)
            np.fill_diagonal(correlation, 1)
            share = 1 / np.where(correlation > 0.3, correlation, 0).sum(0).clip(1)
        odds = np.log(prior / (1 - prior)) + given + votes @ (share * np.log(on_toxic / on_clean))
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def _logistic(votes: np.ndarray, target: np.ndarray, penalty: float = 0.05, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Weights and intercept for soft targets, by Newton's method."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    ridge = np.full(x.shape[1], penalty)
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - target) + ridge * w)
        w -= np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` (id and ``toxic``) covers.

    At most ``MAX_LABELLED`` labels are used, chosen by a hash of the id, so
    they can be broadcast.  Without any labels the written voters remain.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col("toxic").isNotNull())
                    .orderBy(F.xxhash64(id_col), id_col).limit(MAX_LABELLED)
                    .select(F.col(id_col).alias("__id"), (F.col("toxic") > 0).cast("int").alias("toxic")))
    sample = (docs.join(F.broadcast(chosen), F.col(id_col) == F.col("__id"))
                  .select(F.coalesce(text_col, F.lit("")).alias("text"), "toxic"))
    names = [*[f"list {x}" for x in INSULTS], *[f"pattern {x}" for x in PATTERNS], *_mined_terms(sample)]
    blank = ToxicityModel({name: i for i, name in enumerate(names)}, np.zeros(len(names)), 0.0)

    @F.pandas_udf("array<int>")
    def cast_votes(texts: pd.Series) -> pd.Series:
        return texts.map(blank.votes)

    fired = sample.select(cast_votes("text").alias("votes"), "toxic").collect()  # at most MAX_LABELLED short lists
    written = len(INSULTS) + len(PATTERNS)
    # one toxic example for each written voter, and ten silent clean ones for each, stand in where labels are few
    votes = np.zeros((len(fired) + 11 * written, len(names)), np.float32)
    for row, (numbers, _) in enumerate(fired):
        votes[row, numbers] = 1
    votes[len(fired):len(fired) + written, :written] = np.eye(written)
    given = np.array([label for _, label in fired] + [1.0] * written + [0.0] * (10 * written))
    weights, intercept = _logistic(votes, label_probabilities(votes, given))
    return ToxicityModel(blank.voters, weights, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to every row; NULL counts as the empty text."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t or "") for t in texts], dtype="float64")

    return docs.withColumn("score", score(F.col(text_col))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
