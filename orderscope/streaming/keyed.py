"""Stored tables with one row per key that a stream merges its batches into.

The stream keeps no state of its own.  A table is split into buckets by key;
a batch reads and rewrites only the buckets that it has rows for.

The merged buckets are first written whole beside the table, together with the
batch number, and then moved into it.  A batch that is repeated after a
failure finds them there and moves them again instead of merging twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.sources import sinks

# Buckets of a table; the number is fixed for a table's life.  About 100 MB each is a good size.
BUCKETS = 16


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def create_keyed_table(spark: SparkSession, table: str, schema: str) -> None:
    sinks.create_table(spark, table, f"{schema}, bucket INT", ["bucket"])


def read_keyed_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    return sinks.read_output(spark, table, f"{schema}, bucket INT").drop("bucket")


def _staged_batch(spark: SparkSession, staged: str, schema: str) -> int | None:
    """Number of the batch whose merged buckets are completely written to ``staged``."""
    if not sinks.path_exists(spark, f"{staged}/_SUCCESS"):
        return None
    row = sinks.read_output(spark, staged, schema).select("batch").first()
    return row.batch if row else None


def merge_batch(new: DataFrame, batch: int, table: str, schema: str, key: str, merge: Callable[[DataFrame], DataFrame],
                buckets: int = BUCKETS) -> None:
    """Merge the rows ``new`` of a batch into ``table``; doing so again changes nothing while it is the latest batch.

    ``merge`` makes one row per key of rows with the columns of ``schema``.
    All rows with the same ``key`` column lie in one bucket.
    """
    spark, staged = new.sparkSession, f"{table}-staged"
    columns = f"{schema}, bucket INT"
    if _staged_batch(spark, staged, f"{columns}, batch BIGINT") != batch:
        rows = new.withColumn("bucket", bucket_of(key, buckets)).persist()
        touched = [row.bucket for row in rows.select("bucket").distinct().collect()]
        if not touched:
            return
        stored = sinks.read_output(spark, table, columns).filter(F.col("bucket").isin(touched))
        whole = merge(stored.unionByName(rows).drop("bucket"))
        (whole.withColumn("bucket", bucket_of(key, buckets)).withColumn("batch", F.lit(batch).cast("long"))
         .write.mode("overwrite").parquet(staged))
        rows.unpersist()
    sinks.replace_partitions(sinks.read_output(spark, staged, columns), table, ["bucket"])
