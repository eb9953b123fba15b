"""Text encoders that turn posting texts into stored vectors.

Two encoders are provided.  The built-in one hashes tokens into a fixed
number of dimensions (MLlib ``HashingTF``) and normalises to unit length:
deterministic, independent of batch size and row order, and fully
JVM-side.  Any other model can be injected as a function of a batch of
texts, run inside the tasks through an iterator pandas UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, FloatType

from hireflow.functions.text import tokens

HASH_MODEL = "hash-64"
HASH_DIM = 64


def hashing_encode(texts: DataFrame, dim: int = HASH_DIM, model_id: str = HASH_MODEL) -> DataFrame:
    """(owner_id, model_id, embedding) from (owner_id, text) by token hashing, unit length.

    A text without tokens is encoded from its whole lower-cased value so the
    vector is never all zeros.
    """
    toks = F.when(F.size(tokens(F.col("text"))) > 0, tokens(F.col("text"))) \
        .otherwise(F.array(F.lower(F.coalesce(F.col("text"), F.lit("")))))
    staged = texts.select("owner_id", toks.alias("toks"))
    tf = HashingTF(inputCol="toks", outputCol="tf", numFeatures=dim).transform(staged)
    unit = Normalizer(inputCol="tf", outputCol="unit", p=2.0).transform(tf)
    return unit.select("owner_id", F.lit(model_id).alias("model_id"),
                       vector_to_array("unit", "float32").alias("embedding"))


Encoder = Callable[[list[str]], np.ndarray]


def model_encode(texts: DataFrame, encoder: Encoder, model_id: str) -> DataFrame:
    """(owner_id, model_id, embedding) using an injected batch encoder, normalised to unit length."""
    @pandas_udf(ArrayType(FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in batches:
            m = np.asarray(encoder([t or "" for t in s]), dtype=np.float64)
            n = np.linalg.norm(m, axis=1, keepdims=True)
            m = np.divide(m, n, out=np.zeros_like(m), where=n > 0)
            yield pd.Series([row.astype(np.float32) for row in m])

    return texts.select("owner_id", F.lit(model_id).alias("model_id"), encode(F.col("text")).alias("embedding"))


def store_vectors(existing: DataFrame, fresh: DataFrame, owner_type: str = "job") -> DataFrame:
    """Vector table after re-encoding: a fresh vector replaces the one of the same (owner, model)."""
    new = fresh.select(F.xxhash64(F.lit(owner_type), "owner_id", "model_id").alias("vector_id"), F.lit(owner_type).alias("owner_type"),
                       "owner_id", "model_id", "embedding")
    keys = new.select("owner_type", "owner_id", "model_id").distinct()
    kept = existing.select("vector_id", "owner_type", "owner_id", "model_id", "embedding") \
        .join(keys, ["owner_type", "owner_id", "model_id"], "left_anti")
    return kept.unionByName(new)
