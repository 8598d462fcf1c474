"""Streaming segment staging: each (date, store, order) of a segment emitted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.plans.incremental import SEGMENT_KEYS, SEGMENT_SCHEMA
from orderscope.sources import sinks
from orderscope.streaming.sources import stream_table

# Keys dated more than this before the latest date seen may be dropped as too late.
LATENESS = "6 days"


def segment_key_stream(hits: DataFrame, segment: str, lateness: str = LATENESS) -> DataFrame:
    """Distinct segment keys of a hit stream, with state bounded by the watermark."""
    keys = (hits.filter(F.col("_order_id").isNotNull() & F.array_contains("segments", segment))
            .select(*SEGMENT_KEYS, F.col("tran_date").cast("timestamp").alias("event_time")))
    return (keys.withWatermark("event_time", lateness)
            .dropDuplicates(["event_time", "_webstore_key", "_order_id"])
            .select(*SEGMENT_KEYS))


def run_segment_staging(spark: SparkSession, data_dir: str, sink: str, checkpoint: str,
                        segment: str = "app_main", lateness: str = LATENESS) -> DataFrame:
    """Drain the available hits into the staging table ``sink`` and return it.

    The checkpoint holds the offsets and the dedup state, and the file sink
    commits each micro-batch once, so a restart resumes without emitting a key
    twice.
    """
    hits = stream_table(spark, data_dir, "site_hit")
    query = (segment_key_stream(hits, segment, lateness).writeStream
             .format("parquet").outputMode("append")
             .option("path", sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sinks.read_output(spark, sink, SEGMENT_SCHEMA)
