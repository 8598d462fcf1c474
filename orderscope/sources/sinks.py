"""Writing results: typed empty tables, per-run replacement, partition replacement.

Paths are folders of Parquet files.  Every writer works with Spark's own
writers, so a lost executor only reruns its tasks and the job commit stays
atomic per file set.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderscope.session import shared_dir


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def create_table(spark: SparkSession, path: str, schema: StructType | str,
                 partition_by: Sequence[str] = ()) -> None:
    """Create an empty typed table at ``path`` unless one exists."""
    if path_exists(spark, path):
        return
    spark.createDataFrame([], schema).write.partitionBy(*partition_by).mode("errorifexists").parquet(path)


def read_output(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by their output partition before a partitioned write.

    The rebalance hint lets AQE gather each partition's rows into few tasks
    (few files per folder) while still splitting a large partition into
    advisory-size pieces, so one busy date never becomes one huge task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the whole table, replacing what a previous run wrote."""
    clustered(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (clustered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def replace_dates(df: DataFrame, path: str, column: str, replaced: DataFrame) -> None:
    """Replace the partitions named by ``replaced`` (one column) with the rows of ``df``.

    A partition for which ``df`` has no rows ends up empty.  ``df`` must not
    read from ``path``.  ``replaced`` holds dates, so it's small.
    """
    spark = df.sparkSession
    stored: set = set()
    if path_exists(spark, path):
        wanted = replaced.toDF(column).distinct()
        stored = {row[0] for row in read_output(spark, path, df.schema).select(column).distinct()
                  .join(wanted, column, "left_semi").collect()}
    replace_partitions(df, path, [column])
    rest = df.drop(column)
    for value in stored - {row[0] for row in df.select(column).distinct().collect()}:
        # Written as a table of its own, an empty result replaces just that partition.
        rest.limit(0).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    clustered(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@contextmanager
def small_partitions(spark: SparkSession, size: str = "2m") -> Iterator[None]:
    """Let AQE merge shuffle partitions only up to ``size`` while a query runs.

    It goes by compressed bytes.  Wide rows of flags and nulls shrink so much in
    a shuffle that a task would otherwise sort ever more of them as data grows.
    """
    before = spark.conf.get(PARTITION_SIZE)
    spark.conf.set(PARTITION_SIZE, size)
    try:
        yield
    finally:
        spark.conf.set(PARTITION_SIZE, before)


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` in a fresh staging folder and return it read back.

    Cuts the lineage, so a result that depends on a table can then overwrite
    that table, and a lost executor does not recompute the whole plan.  It is
    computed in small partitions; the many small files are only read once or twice.
    """
    path = new_folder(spark, name)
    with small_partitions(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a result as a temporary view for SQL users."""
    df.createOrReplaceTempView(name)
    return df
