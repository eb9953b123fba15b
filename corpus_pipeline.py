"""From raw documents to packed training sequences, in five stages.

Each stage is ``f(spark, docs, root)``: it works on all documents that the one
before kept and returns the next ones.  The result of every stage is written
as Parquet and read back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hireflow.llm import jobs
from hireflow.session import ensure_checkpoint_dir
from hireflow.sources.sinks import current_version, read_versioned, write_versioned
from hireflow.sources.tables import table_path

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("exact copies", jobs.drop_exact_copies),
    ("near duplicates", jobs.drop_near_duplicates),
    ("source mixture", jobs.mix_sources),
    ("packing", jobs.pack_sequences),
]


def run(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``.

    Results are stored under ``folder``, by default a new one beside the
    checkpoints.  A run that is given the folder of an interrupted one skips
    the stages that were finished there.
    """
    folder = folder or f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(root, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        place = f"{folder}/{number}"
        if current_version(spark, place) is None:
            write_versioned(stage(spark, docs, root), place)
        docs = read_versioned(spark, place)
    return docs
