"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderscope.session import shared_dir


def written(rows: DataFrame) -> DataFrame:
    """``rows`` as a Parquet table: it outlives lost executors, and Spark plans later joins by its size."""
    path = f"{shared_dir(rows.sparkSession)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files as soon as it has run, for results that are stored as a whole.

    Otherwise they stay on disk until Spark's driver happens to collect garbage.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


# Spark's Bloom filter of join keys at its largest: 8 MB, whatever the size of the tables.
JOIN_FILTER = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": str(2 ** 60),
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(2 ** 26),
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def joins_filtered(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop rows without a match before it shuffles them for a join.

    It does so if the other side is a stored table with a condition.  The filter
    lets some rows without a match pass, more of them from many millions of keys on.
    """
    before = {key: spark.conf.get(key) for key in JOIN_FILTER}
    try:
        for key, value in JOIN_FILTER.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
