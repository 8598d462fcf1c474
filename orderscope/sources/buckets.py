"""Order tables stored in buckets by order, so that joining them again and again needs no shuffle.

Reports that run daily over the same orders shuffle the same tables each time.
Stored once in buckets of the order key, rows of an order lie in the bucket of
the same number in every table.  Spark then joins bucket with bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderscope.sources.tables import Tables

ORDER_KEY = "order_header_key"
ORDER_TABLES = ("order_header", "order_line", "fulfillment", "line_txn")

# Lets a join on order and line, say, use tables that are bucketed by order alone.
BUCKET_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def store_by_order(t: Tables, prefix: str, buckets: int, names: Sequence[str] = ORDER_TABLES) -> None:
    """Save tables as ``<prefix><name>`` in the session's catalog, in ``buckets`` buckets by order.

    An order has few rows in each table, so buckets are even.  Aim at 100 to
    500 MB for a bucket of the largest table.  Rows are first dealt out by
    bucket, so each bucket is one file.
    """
    for name in names:
        rows = getattr(t, name).repartition(buckets, ORDER_KEY)
        rows.write.mode("overwrite").format("parquet").bucketBy(buckets, ORDER_KEY).sortBy(ORDER_KEY).saveAsTable(f"{prefix}{name}")


def tables_by_order(spark: SparkSession, prefix: str, t: Tables, names: Sequence[str] = ORDER_TABLES) -> Tables:
    """The tables ``t`` with those saved by ``store_by_order`` in place of their sources.

    The session must have ``BUCKET_JOIN_CONF``.
    """
    return t.replaced({name: spark.table(f"{prefix}{name}") for name in names})
