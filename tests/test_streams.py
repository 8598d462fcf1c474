"""Streaming jobs: restarting on the same checkpoint emits nothing twice, and the
drained result equals the batch answer."""

from collections import Counter

from pyspark.sql import functions as F

from orderscope.streaming import segments, tracking


def test_segment_stream_restart_emits_each_key_once(spark, sf_dir, tmp_path):
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    first = Counter(tuple(r) for r in segments.run_segment_staging(spark, sf_dir, sink, ck).collect())
    again = Counter(tuple(r) for r in segments.run_segment_staging(spark, sf_dir, sink, ck).collect())
    assert first == again
    assert first and max(first.values()) == 1
    hits = spark.read.parquet(f"{sf_dir}/site_hit.parquet")
    batch = (hits.filter(F.col("_order_id").isNotNull() & F.array_contains("segments", "app_main"))
             .select("tran_date", "_webstore_key", "_order_id").distinct())
    assert Counter(tuple(r) for r in batch.collect()) == first


def test_tracking_stream_restart_does_not_double_count(spark, sf_dir, tmp_path):
    table, ck = str(tmp_path / "status"), str(tmp_path / "ck")
    first = {r.tracking_number: tuple(r) for r in tracking.run_tracking_status(spark, sf_dir, table, ck).collect()}
    again = {r.tracking_number: tuple(r) for r in tracking.run_tracking_status(spark, sf_dir, table, ck).collect()}
    assert first == again
    events = spark.read.parquet(f"{sf_dir}/tracking_event.parquet")
    counts = {r.tracking_number: r[1] for r in events.groupBy("tracking_number").count().collect()}
    assert {k: v[4] for k, v in first.items()} == counts


def test_segment_stream_keeps_late_but_bounded_keys(spark, tmp_path):
    # Made-up hits: the second micro-batch brings a key 3 days older than the newest seen.
    schema = "tran_date date, _webstore_key bigint, _order_id bigint, segments array<string>"
    import datetime as dt

    rows1 = [(dt.date(2024, 1, 20), 6, 1, ["app_main"])]
    rows2 = [(dt.date(2024, 1, 17), 6, 2, ["app_main"]), (dt.date(2024, 1, 20), 6, 1, ["app_main"])]
    src = tmp_path / "hits"
    spark.createDataFrame(rows1, schema).write.parquet(str(src / "b1"))
    spark.createDataFrame(rows2, schema).write.parquet(str(src / "b2"))
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1) \
        .parquet(str(src))
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    q = (segments.segment_key_stream(stream, "app_main").writeStream.format("parquet")
         .option("path", sink).option("checkpointLocation", ck).trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(tuple(r)[1:] for r in spark.read.parquet(sink).collect())
    assert got == [(6, 1), (6, 2)]
