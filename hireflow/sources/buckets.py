"""Tables that change in place: keyed rows in buckets, with one manifest per version.

A manifest lists for every bucket the folder that holds its rows.  A change
rewrites only the buckets that its keys fall into; the next version's manifest
points to the untouched ones where they lie, so readers of an earlier version
are never disturbed.  A change names the version that it was made from, and
fails without a trace if another one has been committed since.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64
_MANIFEST = "version LONG, bucket INT, folder STRING"


class OutdatedVersionError(RuntimeError):
    """Raised when a change was made from a version that is no longer the newest."""


class BucketTable:
    """A table under ``root``, found by ``key``; ``buckets`` should give files of some hundred megabytes.

    ``by`` places rows by an SQL expression of the key instead of its hash,
    such as its day; the expression gives an integer.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = BUCKETS, by: str | None = None) -> None:
        self.spark, self.root, self.key, self.buckets, self.by = spark, root.rstrip("/"), key, buckets, by
        self._known = 0

    def _bucket(self) -> Column:
        number = F.expr(self.by) if self.by else F.pmod(F.xxhash64(self.key), F.lit(self.buckets))
        return number.cast("int")

    def version(self) -> int:
        """The newest committed version; 0 before the first one.

        Versions have consecutive numbers, so a few looks beyond the last
        known one find it, however many there are.
        """
        step = 1
        while step:
            if self._has_rows(f"{self.root}/_versions/{self._known + step}"):
                self._known += step
                step *= 2
            else:
                step //= 2
        return self._known

    def folders(self, version: int) -> dict[int, str]:
        """Where each non-empty bucket of a version lies."""
        rows = self.spark.read.schema(_MANIFEST).parquet(f"{self.root}/_versions/{version}").where("folder IS NOT NULL").collect()
        return {row.bucket: row.folder for row in rows}  # one row per bucket

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of a version, by default the newest."""
        version = version or self.version()
        return self._rows(version, self.folders(version).values())

    def _rows(self, version: int, folders) -> DataFrame:
        schema = self.spark.read.parquet(f"{self.root}/_schemas/{version}").schema
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame) -> int:
        """Start anew with these rows, whatever the table held; returns the new version."""
        return self._commit(rows, self.version(), {})

    def change(self, keys: DataFrame, update: Callable[[DataFrame], DataFrame], base: int | None = None) -> int:
        """Store ``update(old rows)`` in place of the buckets that ``keys`` fall into; returns the new version.

        ``update`` gets all rows of those buckets and must return all that
        shall be there, none of another bucket.  ``base`` is the version that
        the change was made from, by default the newest.
        """
        base = self.version() if base is None else base
        kept = self.folders(base)
        touched = [row[0] for row in keys.select(self._bucket()).distinct().collect()]  # at most one per bucket
        old = self._rows(base, [kept.pop(bucket) for bucket in touched if bucket in kept])
        return self._commit(update(old), base, kept)

    def _commit(self, rows: DataFrame, base: int, kept: dict[int, str]) -> int:
        version, place = base + 1, f"{self.root}/rows-{uuid.uuid4().hex}"
        rows = rows.withColumn("__bucket", self._bucket())
        rows.repartition("__bucket").write.partitionBy("__bucket").parquet(place)
        written = self.spark.read.parquet(place).select("__bucket").distinct().collect() if self._has_rows(place) else []
        manifest = [*kept.items(), *((row[0], f"{place}/__bucket={row[0]}") for row in written)]
        if self.version() != base:
            raise OutdatedVersionError(f"{self.root}: version {base} was changed meanwhile")
        rows.drop("__bucket").limit(0).write.mode("overwrite").parquet(f"{self.root}/_schemas/{version}")
        listed = self.spark.createDataFrame([(version, bucket, folder) for bucket, folder in manifest] or [(version, -1, None)], _MANIFEST)
        try:
            listed.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_versions/{version}")
        except AnalysisException as e:
            raise OutdatedVersionError(f"{self.root}: version {version} was committed meanwhile") from e
        return version

    def _has_rows(self, place: str) -> bool:
        try:
            return not self.spark.read.parquet(place).isEmpty()
        except AnalysisException:  # a write without rows leaves no schema
            return False
