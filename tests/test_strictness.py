"""Inputs that look almost right: text after JSON, clock times, malformed links, split tables, many pairs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from hireflow.functions.variant import parse_json
from hireflow.operators import pages

# made up for the test
JSON_TEXTS = ['{"a":1}', ' {"a": [1, 2]} ', '{"a":1} trailing', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1,"a":2}', "[1,2]",
              "1] x [", "1} x {", "", "  ", "{", '"text"', "12"]


def test_json_is_read_whole(spark):
    def expected(text):
        try:
            return json.loads(text)
        except ValueError:
            return None

    rows = spark.createDataFrame([(t,) for t in JSON_TEXTS], "t string").select("t", F.to_json(parse_json(F.col("t"))).alias("j")).collect()
    assert {r.t: None if r.j is None else json.loads(r.j) for r in rows} == {t: expected(t) for t in JSON_TEXTS}


def test_malformed_links_are_dropped():
    assert pages._resolved("http://a.b/c", "d") == "http://a.b/d" and pages._resolved("http://a.b", "http://[x") is None


def _copy(spark, source, target, names, parts):
    for name in names:
        table = spark.read.parquet(f"{source}/{name}.parquet").withColumn("__n", F.monotonically_increasing_id()).cache()
        size = table.count()
        for part in range(parts):
            lo, hi = (size * part ** 2) // parts ** 2, (size * (part + 1) ** 2) // parts ** 2  # of unequal size
            (table.where((F.col("__n") >= lo) & (F.col("__n") < hi)).coalesce(1).orderBy("__n").drop("__n")
                  .write.mode("append").parquet(f"{target}/tmp-{name}-{part}"))
        yield name, [f"{target}/tmp-{name}-{part}" for part in range(parts)]
