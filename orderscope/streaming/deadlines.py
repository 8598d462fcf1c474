"""Streaming alert: vendor allocations whose ship deadline passed without a shipment.

Ledger rows arrive in any order, some weeks late.  So the stream stores what is
known of each line and fulfilment: its deadlines and its first shipment.  The
alerts are read from that.  A late row that shows a deadline was met changes
what is known, and its alert is gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope import config
from orderscope.functions import dates as D
from orderscope.sources.tables import Tables
from orderscope.streaming.keyed import create_keyed_table, merge_batch, read_keyed_table
from orderscope.streaming.sources import stream_table

COMMITMENT_SCHEMA = ("order_sku_key BIGINT, order_fulfill_key BIGINT, deadlines ARRAY<TIMESTAMP_NTZ>, first_ship_dttm TIMESTAMP_NTZ, "
                     "cancelled BIGINT, latest_txn_dttm TIMESTAMP_NTZ")


def merged(rows: DataFrame) -> DataFrame:
    """One row per line and fulfilment; cancels have no fulfilment and stand in a row of their own."""
    return rows.groupBy("order_sku_key", "order_fulfill_key").agg(
        F.array_distinct(F.flatten(F.collect_list("deadlines"))).alias("deadlines"), F.min("first_ship_dttm").alias("first_ship_dttm"),
        F.max("cancelled").alias("cancelled"), F.max("latest_txn_dttm").alias("latest_txn_dttm"))


def commitments(ledger: DataFrame) -> DataFrame:
    """What ledger rows say about each line and fulfilment; repeated rows add nothing."""
    kind, deadline = F.col("txn_type"), D.ship_deadline("vdc_estimated_ship_dttm")
    return merged(ledger.select(
        "order_sku_key", "order_fulfill_key",
        F.when((kind == "ALLOC") & deadline.isNotNull(), F.array(deadline)).otherwise(F.array().cast("array<timestamp_ntz>")).alias("deadlines"),
        F.when(kind == "SHIP", F.col("txn_dttm")).alias("first_ship_dttm"), (kind == "CANCEL").cast("long").alias("cancelled"),
        F.col("txn_dttm").alias("latest_txn_dttm")))


def apply_batch(ledger: DataFrame, batch: int, table: str) -> None:
    merge_batch(commitments(ledger), batch, table, COMMITMENT_SCHEMA, "order_sku_key", merged)


def missed_deadlines(spark: SparkSession, table: str, fulfilments: DataFrame) -> DataFrame:
    """Vendor deadlines before the latest transaction read that no shipment met."""
    known = read_keyed_table(spark, table, COMMITMENT_SCHEMA)
    now = known.select(F.max("latest_txn_dttm")).scalar()
    vendors = (fulfilments.filter(F.col("fulfill_channel") == config.VENDOR_CHANNEL)
               .select("order_fulfill_key", "fulfill_vendor_number", "fulfill_vendor_name"))
    shipped, deadline = F.col("first_ship_dttm"), F.col("ship_deadline")
    return (known.withColumn("cancelled", F.max("cancelled").over(Window.partitionBy("order_sku_key")))
            .select("*", F.explode("deadlines").alias("ship_deadline"))
            .filter((deadline < now) & (shipped.isNull() | (shipped > deadline))).join(vendors, "order_fulfill_key")
            .select("order_sku_key", "order_fulfill_key", "ship_deadline", "fulfill_vendor_number", "fulfill_vendor_name", "first_ship_dttm",
                    "cancelled"))


def run_missed_deadlines(spark: SparkSession, data_dir: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Drain the available ledger rows into the table of commitments and return the alerts."""
    create_keyed_table(spark, table, COMMITMENT_SCHEMA)
    query = (stream_table(spark, data_dir, "line_txn", files_per_batch).writeStream
             .foreachBatch(lambda rows, batch: apply_batch(rows, batch, table))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return missed_deadlines(spark, table, Tables(spark, data_dir).fulfillment)
