"""A stored index for approximate vector search that new items are added to.

Items lie in cells of similar vectors, in one folder per day.  The cells'
centres are fitted once, in two levels: a coarse k-means over a sample, then
one within each coarse cell.  So the number of cells can grow with the root of
the items, and placing an item still takes few comparisons.  Later items go to
the nearest cell that there is.  A query asks for the items before its own
day, so the requests of all days are answered together.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.operators.vectors import BLOCK_ROWS, cell_plan, search_cells
from hireflow.sources.sinks import materialize, read_versioned, write_versioned

#: Vectors per cell that the centres are fitted on.
SAMPLE_PER_CELL = 50
_ROUNDS = 8


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _split_cell(count: int):
    """Centres of up to ``count`` parts of one coarse cell, by k-means on directions."""
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("iid")
        unit = _unit(np.vstack(rows["vec"].to_numpy()).astype(np.float64))
        centres = unit[np.linspace(0, len(unit) - 1, min(count, len(unit))).astype(int)]
        for _ in range(_ROUNDS):
            nearest = (unit @ centres.T).argmax(1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, unit)
            filled = np.bincount(nearest, minlength=len(centres)) > 0
            centres = np.where(filled[:, None], _unit(sums), centres)
        return pd.DataFrame({"coarse": int(rows["coarse"].iloc[0]), "centre": list(centres)})
    return fit


class VectorIndex:
    """The index stored under ``root``; items are (iid, vec, day), day as a date."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _centres(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Coarse cell and centre of every cell, in order of their numbers; as many as the root of the first items."""
        stored = read_versioned(self.spark, f"{self.root}/centres")
        if stored is None:
            return None
        rows = stored.orderBy("cell").collect()
        return np.array([r.coarse for r in rows]), np.array([r.centre for r in rows])

    def _fit(self, items: DataFrame, n: int) -> None:
        cells = max(1, math.isqrt(n))
        coarse = max(1, math.isqrt(cells))
        share = min(1.0, SAMPLE_PER_CELL * cells / n)
        sample = materialize(items.where(F.pmod(F.xxhash64("iid"), F.lit(1_000_000)) < math.ceil(1_000_000 * share)).select("iid", "vec"))
        model = KMeans(k=coarse, maxIter=_ROUNDS, initSteps=1, seed=42, distanceMeasure="cosine").fit(
            sample.select(array_to_vector("vec").alias("features")))
        top = _unit(np.array(model.clusterCenters()))

        @F.pandas_udf("int")
        def nearest(vectors: pd.Series) -> pd.Series:
            return pd.Series((np.vstack(vectors.to_numpy()).astype(np.float64) @ top.T).argmax(1))

        parts = (sample.withColumn("coarse", nearest("vec")).groupBy("coarse")
                       .applyInPandas(_split_cell(math.ceil(cells / coarse)), "coarse int, centre array<double>").collect())
        rows = [(i, r.coarse, r.centre) for i, r in enumerate(sorted(parts))]
        write_versioned(self.spark.createDataFrame(rows, "cell int, coarse int, centre array<double>"), f"{self.root}/centres")

    def items(self) -> DataFrame | None:
        """All stored items: iid, vec, cell, day."""
        try:
            return self.spark.read.schema("iid string, vec array<float>, cell int, day date").parquet(f"{self.root}/items")
        except AnalysisException:  # nothing was added yet
            return None

    def add(self, items: DataFrame) -> int:
        """Store the items whose ids aren't in the index yet, in the folders of their days; returns their number."""
        stored = self.items()
        fresh = materialize(items if stored is None else items.join(stored.select("iid"), "iid", "left_anti"))
        n = fresh.count()
        if n == 0:
            return 0
        if self._centres() is None:
            self._fit(fresh, n)
        coarse, centres = self._centres()
        members = [np.flatnonzero(coarse == c) for c in range(coarse.max() + 1)]
        top = _unit(np.array([centres[m].mean(0) if len(m) else np.zeros(centres.shape[1]) for m in members]))

        @F.pandas_udf("int")
        def place(vectors: pd.Series) -> pd.Series:
            unit = np.vstack(vectors.to_numpy()).astype(np.float64)
            inside, cells = (unit @ top.T).argmax(1), np.zeros(len(unit), np.int64)
            for c in np.unique(inside):
                rows = np.flatnonzero(inside == c)
                cells[rows] = members[c][(unit[rows] @ centres[members[c]].T).argmax(1)]
            return pd.Series(cells)

        (fresh.select("iid", F.col("vec").cast("array<float>").alias("vec"), place("vec").alias("cell"), "day")
              .repartition("day", F.pmod("cell", F.lit(8))).write.mode("append").partitionBy("day").parquet(f"{self.root}/items"))
        return n

    def search(self, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
        """The k most similar items from before each query's day: (qid, iid, score, rank) with exact scores.

        ``queries`` has (qid, vec, day).  The share of the cells that a query
        looks into falls with the number of items that there were by then.
        """
        items, known = self.items(), self._centres()
        if items is None or known is None:
            return self.spark.createDataFrame([], "qid STRING, iid STRING, score DOUBLE, rank INT")
        days = items.groupBy("day").count().collect()  # one row per day
        asked = [row[0] for row in queries.select("day").distinct().collect()]

        def looked_into(day) -> int:
            cells, searched = cell_plan(sum(n for d, n in days if d < day))
            return math.ceil(len(known[1]) * searched / cells)

        counts = self.spark.createDataFrame([(day, looked_into(day)) for day in asked if day is not None], "day date, cells int")

        @F.pandas_udf("array<int>")
        def nearest(vectors: pd.Series, cells: pd.Series) -> pd.Series:
            order = np.argsort(-(np.vstack(vectors.to_numpy()).astype(np.float64) @ known[1].T), axis=1)
            return pd.Series([row[:n].astype(np.int32) for row, n in zip(order, cells, strict=True)])

        number = lambda day: F.datediff(day, F.lit("1970-01-01"))
        q = (queries.join(F.broadcast(counts), "day")
                    .select("qid", "vec", number("day").alias("before_day"), F.explode(nearest("vec", "cells")).alias("cell")))
        return search_cells(materialize(q), items.select("iid", "vec", "cell", number("day").alias("day")), k, block_rows=block_rows)
