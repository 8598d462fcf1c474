"""Stored tables stay right when rows move, are corrected or vanish.

All rows below are made up for the tests.
"""

import datetime as dt
import uuid
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderscope import config
from orderscope.functions import dates as D
from orderscope.plans import delivery, facts, incremental
from orderscope.sources import buckets, sinks
from orderscope.sources.tables import Tables
from test_cases import YEAR, frames

d, ts = dt.date, dt.datetime


@pytest.mark.parametrize("day, start", [
    (d(2023, 1, 28), d(2022, 1, 30)), (d(2023, 1, 29), d(2023, 1, 29)), (d(2024, 2, 3), d(2023, 1, 29)),
    (d(2024, 2, 4), d(2024, 2, 4)), (d(2027, 1, 8), d(2026, 2, 1)), (d(2031, 12, 31), d(2031, 2, 2))])
def test_fiscal_year_is_known_for_any_day(day, start):
    assert config.fiscal_start(day) == start


def test_last_quarter_takes_the_53rd_week(spark):
    days = [(d(2024, 1, 27),), (d(2024, 1, 28),), (d(2024, 2, 3),), (d(2024, 2, 4),)]
    got = spark.createDataFrame(days, "day date").select(D.fiscal_quarter("day", d(2023, 1, 29))).collect()
    assert [r[0] for r in got] == ["4QTR", "4QTR", "4QTR", None]


def test_upsert_moves_a_row_out_of_its_only_partition(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k long, v long, created_date date, date_last_modified date, day date"
    day = d(2024, 1, 1)
    sinks.replace_table(spark.createDataFrame([(1, 5, day, day, day), (2, 6, day, day, d(2024, 1, 3))], schema), path, ["day"])
    source = spark.createDataFrame([(1, 7, day, day, d(2024, 1, 2))], schema)
    incremental.upsert_partitions(spark, path, source, ["k"], ["v", "day"], day, "day")
    assert sorted((r.k, r.v, r.day) for r in spark.read.parquet(path).collect()) == [(1, 7, d(2024, 1, 2)), (2, 6, d(2024, 1, 3))]


def test_parcels_are_counted_per_order_not_per_order_number(spark):
    rows = spark.createDataFrame([(1, 10), (1, 10), (2, 20), (2, 21)], "order_header_key long, order_delivery_key long")
    got = rows.select("order_header_key", facts._parcels_per_order().alias("n")).distinct().collect()
    assert sorted(map(tuple, got)) == [(1, 1), (2, 2)]


def test_executive_summary_by_hand(spark):
    """Two delivered parcels of one day: one within the promise, one late; one of them holds two lines."""
    key = dict(order_header_key=1, webstore_key=6, web_ord_num=7)
    line = dict(key, order_date=d(2023, 5, 1), promise_date=d(2023, 5, 4), presale_flg="N")
    ship = dict(txn_type="SHIP", order_header_key=1, order_fulfill_key=5, webstore_key=6, txn_date=d(2023, 5, 2),
                units=1, amount=Decimal(1))
    alloc = dict(ship, txn_type="ALLOC")
    t = frames(
        spark, order_header=[dict(key, order_date=d(2023, 5, 1), order_placed_dttm=ts(2023, 5, 1, 9), demand_ind=1)],
        order_line=[dict(line, order_sku_key=k) for k in (1, 2, 3)],
        fulfillment=[dict(order_fulfill_key=5, order_header_key=1, fulfill_channel="DC")],
        parcel=[dict(order_delivery_key=k, delivery_status="Delivered", local_delivery_date=day, carrier_code="UPSG",
                     parcel_zone="2", fulfillment_mode_key=1) for k, day in ((50, d(2023, 5, 3)), (51, d(2023, 5, 6)))],
        line_txn=[dict(row, txn_id=10 * n + k, order_sku_key=k, **parcel)
                  for n, row in enumerate((ship, alloc)) for k, p in ((1, 50), (2, 50), (3, 51))
                  for parcel in [dict(order_delivery_key=p) if row is ship else {}]],
        order_marketing=[], shipping_mode=[dict(fulfillment_mode_key=1, shipping_definition="Ground")])
    rows = delivery.otd_exec_summary(t, YEAR).orderBy("local_delivery_date").collect()
    got = [(r.local_delivery_date, r.on_time_success, r.delivered_package_count, r.order_date_to_promise_date_days,
            r.click_to_deliver_days, r.total_packages, r.delivered_3_days, r.delivered_1_days) for r in rows]
    assert got == [(d(2023, 5, 3), 1, 1, 3, 2, 1, 1, 0), (d(2023, 5, 6), 0, 1, 3, 5, 1, 0, 0)]
    channels = delivery.otd_presale_channels(t, YEAR).collect()
    assert [tuple(r) for r in channels] == [("DC", "N"), ("DC", "N")]
    assert delivery.otd_exec_summary(t, YEAR).agg(F.sum("total_packages")).first()[0] == 2


def test_tables_stored_by_order_join_without_a_shuffle(spark, data_root):
    source = Tables(spark, f"{data_root}/sf0.001")
    name = f"by_order_{uuid.uuid4().hex}_"
    old = {key: spark.conf.get(key) for key in (*buckets.BUCKET_JOIN_CONF, "spark.sql.autoBroadcastJoinThreshold")}
    try:
        buckets.store_by_order(source, name, 4)
        for key, value in {**buckets.BUCKET_JOIN_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"}.items():
            spark.conf.set(key, value)
        stored = facts.vendor_order_line_fact(buckets.tables_by_order(spark, name, source), YEAR)
        plain = facts.vendor_order_line_fact(source, YEAR)
        assert "Exchange" not in stored._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" in plain._jdf.queryExecution().executedPlan().toString()
        assert Counter(map(str, stored.collect())) == Counter(map(str, plain.collect()))
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
        for table in buckets.ORDER_TABLES:
            spark.sql(f"DROP TABLE IF EXISTS {name}{table}")


def test_staged_tables_are_computed_in_small_partitions(spark):
    before = {k: spark.conf.get(k) for k in (sinks.PARTITION_SIZE, "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        rows = sinks.stage(spark, spark.range(4_000_000).select(F.xxhash64("id").alias("k")).repartition("k"), "small")
        assert spark.conf.get(sinks.PARTITION_SIZE) == before[sinks.PARTITION_SIZE]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before["spark.sql.shuffle.partitions"])
    counts = [r["count"] for r in rows.groupBy(F.input_file_name()).count().collect()]
    assert sum(counts) == 4_000_000 and max(counts) < 300_000
