"""Streaming parcel tracker: a table with the latest known status of each tracking number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.streaming.keyed import create_keyed_table, merge_batch, read_keyed_table
from orderscope.streaming.sources import stream_table

STATUS_SCHEMA = "tracking_number STRING, last_event_dttm TIMESTAMP_NTZ, last_status STRING, delivered BIGINT, events BIGINT"


def merged(statuses: DataFrame) -> DataFrame:
    """One row per tracking number from partial ones: the latest event's status (ties: the greatest), whether any
    event says delivered, and the number of events."""
    return (statuses.groupBy("tracking_number")
            .agg(F.max(F.struct("last_event_dttm", "last_status")).alias("last"), F.max("delivered").alias("delivered"),
                 F.sum("events").alias("events"))
            .select("tracking_number", "last.*", "delivered", "events"))


def status_aggregate(events: DataFrame) -> DataFrame:
    """The status of each tracking number among ``events``."""
    return merged(events.select("tracking_number", F.col("event_dttm").alias("last_event_dttm"),
                                F.col("status_description").alias("last_status"),
                                (F.upper("status_description") == "DELIVERED").cast("long").alias("delivered"),
                                F.lit(1).cast("long").alias("events")))


def latest_status(spark: SparkSession, table: str) -> DataFrame:
    """The status table: one row per tracking number."""
    return read_keyed_table(spark, table, STATUS_SCHEMA)


def apply_batch(events: DataFrame, batch: int, table: str) -> None:
    merge_batch(status_aggregate(events), batch, table, STATUS_SCHEMA, "tracking_number", merged)


def run_tracking_status(spark: SparkSession, data_dir: str, table: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Drain the available tracking events into the status table and return it."""
    create_keyed_table(spark, table, STATUS_SCHEMA)
    query = (stream_table(spark, data_dir, "tracking_event", files_per_batch).writeStream
             .foreachBatch(lambda events, batch: apply_batch(events, batch, table))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_status(spark, table)
