"""File and database sources: event JSON lines, posting export envelopes, JDBC tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.functions.variant import parse_json
from hireflow.sources.schemas import BEHAVIOR_EVENTS, RAW_POSTINGS
from hireflow.sources.tables import EmptyInputError, require_rows


def read_event_logs(spark: SparkSession, path: str, glob: str = "user-events-*.jsonl",
                    schema: str = BEHAVIOR_EVENTS) -> DataFrame:
    """All behaviour-event rows of the JSON-lines files under ``path`` with one declared schema.

    No matching file, or files without rows, is an error.  Malformed lines
    become NULL rows of the declared schema, as Spark's permissive mode does.
    """
    reader = spark.read.schema(schema).option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    try:
        df = reader.json(path)
    except Exception as e:  # no file matched the path
        raise EmptyInputError(f"no event files under {path}") from e
    return require_rows(df, f"event files under {path}")


def write_event_logs(events: DataFrame, path: str) -> str:
    """Append events as daily JSON-lines folders (``day=`` the first 10 characters of the timestamp)."""
    (events.withColumn("day", F.substring("timestamp", 1, 10))
     .write.mode("append").option("ignoreNullFields", "false").partitionBy("day").json(path))
    return path


def read_posting_envelopes(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """Postings of whole-file JSON exports, one row per posting, with the envelope category.

    A file is either ``{"site", "category", "jobs": [...]}`` or a bare list
    of postings.  Each file is parsed as one document (``multiLine``) in its
    own task; the postings are exploded with their position in the file.
    """
    text = (spark.read.option("pathGlobFilter", glob).text(path, wholetext=True)
            .withColumn("source_file", F.col("_metadata.file_name")))
    v = parse_json(F.col("value"))
    is_list = F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))
    jobs = F.when(is_list, F.try_variant_get(v, "$", "array<variant>")) \
        .otherwise(F.try_variant_get(v, "$.jobs", "array<variant>"))
    staged = text.select("source_file", F.try_variant_get(v, "$.site", "string").alias("site"),
                         F.try_variant_get(v, "$.category", "string").alias("file_category"),
                         F.posexplode(jobs).alias("pos", "job"))
    from pyspark.sql.types import StructType
    fields = StructType.fromDDL(RAW_POSTINGS).fields
    cols = [F.try_variant_get(F.col("job"), f"$.{f.name}", f.dataType.simpleString()).alias(f.name)
            for f in fields if f.name not in ("source_file", "site", "file_category", "line_no")]
    return staged.select(*cols, "source_file", "site", "file_category",
                         (F.col("pos") + 1).cast("int").alias("line_no"))


def read_jdbc_table(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Projected JDBC read, split over ``partitions`` ranges of a numeric column when one is given."""
    query = f"(SELECT {', '.join(columns)} FROM {table}) src" if columns else table
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", query)
    for k, val in (properties or {}).items():
        reader = reader.option(k, val)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()
