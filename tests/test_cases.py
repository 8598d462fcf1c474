"""Hand-built cases for the rules that are easy to get wrong.

All rows below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from orderscope import config
from orderscope.config import DateWindow
from orderscope.functions import dates as D
from orderscope.functions.text import browser_family
from orderscope.operators.merge import apply_upsert, upsert_changed
from orderscope.plans import clickstream, delivery, margin, marketing, vendor
from orderscope.plans import incremental
from orderscope.sources.tables import Tables, schema_of

d = dt.date
ts = dt.datetime
YEAR = DateWindow(d(2023, 1, 29), d(2024, 1, 27))


def frames(spark, **rows):
    """Tables from lists of dicts under the declared schemas; absent columns are NULL."""
    out = {}
    for name, recs in rows.items():
        schema = schema_of(name)
        out[name] = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in recs], schema)
    return Tables.from_frames(spark, out)


def test_business_days_examples(spark):
    df = spark.createDataFrame(
        [(d(2023, 3, 10), d(2023, 3, 13)), (d(2023, 3, 11), d(2023, 3, 13)), (d(2023, 3, 13), d(2023, 3, 13)),
         (None, d(2023, 3, 13)), (d(2023, 3, 13), d(2023, 3, 10))], "a date, b date")
    got = [r[0] for r in df.select(D.business_days_between("a", "b")).collect()]
    assert got == [1, 0, 0, None, 1]


def test_business_days_match_numpy(spark):
    rng = np.random.default_rng(7)
    base = np.datetime64("2020-01-01")
    a = base + rng.integers(0, 2000, 400)
    b = a + rng.integers(-40, 40, 400)
    rows = [(x.astype(object), y.astype(object)) for x, y in zip(a, b)]
    df = spark.createDataFrame(rows, "a date, b date")
    got = [r[0] for r in df.select(D.business_days_between("a", "b")).collect()]
    want = [abs(int(np.busday_count(min(x, y), max(x, y)))) for x, y in zip(a, b)]
    assert got == want
    gaps = [abs((y - x).astype(int)) for x, y in zip(a, b)]
    assert all(0 <= g <= c for g, c in zip(got, gaps))


def test_minutes_cross_boundaries(spark):
    df = spark.createDataFrame([(ts(2023, 3, 1, 10, 0, 59), ts(2023, 3, 1, 10, 1, 0))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(D.minutes_between("a", "b")).first()[0] == 1


def test_ship_deadlines_and_grace(spark):
    ledger = [
        # estimate on Friday, shipped Monday 11:00: late for the day, on time for the grace noon
        dict(txn_id=1, txn_type="ALLOC", order_sku_key=1, order_header_key=1, order_fulfill_key=10,
             webstore_key=6, txn_date=d(2023, 9, 6), txn_dttm=ts(2023, 9, 6), load_dttm=ts(2023, 9, 6),
             vdc_estimated_ship_dttm=ts(2023, 9, 8, 23, 59, 59)),
        dict(txn_id=2, txn_type="SHIP", order_sku_key=1, order_header_key=1, order_fulfill_key=10,
             order_delivery_key=100, webstore_key=6, txn_date=d(2023, 9, 11), txn_dttm=ts(2023, 9, 11),
             load_dttm=ts(2023, 9, 11)),
        # estimate on Thursday, shipped that day: on time, no grace deadline
        dict(txn_id=3, txn_type="ALLOC", order_sku_key=2, order_header_key=1, order_fulfill_key=10,
             webstore_key=6, txn_date=d(2023, 9, 6), txn_dttm=ts(2023, 9, 6), load_dttm=ts(2023, 9, 6),
             vdc_estimated_ship_dttm=ts(2023, 9, 7, 8, 0)),
        dict(txn_id=4, txn_type="SHIP", order_sku_key=2, order_header_key=1, order_fulfill_key=10,
             order_delivery_key=101, webstore_key=6, txn_date=d(2023, 9, 7), txn_dttm=ts(2023, 9, 7),
             load_dttm=ts(2023, 9, 7)),
    ]
    t = frames(spark, line_txn=ledger,
               fulfillment=[dict(order_fulfill_key=10, order_header_key=1, fulfill_channel="VDC",
                                 distribution_fulfill_status_cd="A", distribution_create_dttm=ts(2023, 9, 6))],
               parcel=[dict(order_delivery_key=100, delivery_status_cd="D", actual_shipped_dttm=ts(2023, 9, 11, 11)),
                       dict(order_delivery_key=101, delivery_status_cd="D", actual_shipped_dttm=ts(2023, 9, 7, 15))])
    got = {r.order_sku_key: (r.shipped_on_time, r.shipped_on_time_grace)
           for r in vendor.vendor_on_time_shipped(t).collect()}
    assert got == {1: (0, 1), 2: (1, 0)}
    dl = {r.order_sku_key: r for r in vendor.ship_deadline(t).collect()}
    assert dl[1].ship_deadline == ts(2023, 9, 8, 23, 59, 59) and dl[1].grace_deadline == ts(2023, 9, 11, 12, 0)
    assert dl[2].grace_deadline is None


def _ship(txn_id, sku, parcel, fulfil=10, order=1, units=1, amount="10.00", unit_cost="5.00"):
    return dict(txn_id=txn_id, txn_type="SHIP", order_sku_key=sku, order_header_key=order, order_fulfill_key=fulfil,
                order_delivery_key=parcel, webstore_key=6, txn_date=d(2023, 3, 5), txn_dttm=ts(2023, 3, 5),
                units=units, amount=Decimal(amount), unit_cost=Decimal(unit_cost), load_dttm=ts(2023, 3, 5))


def _line(sku, **kw):
    base = dict(order_sku_key=sku, order_header_key=1, web_ord_num=7001, webstore_key=6, product_id=5,
                order_date=d(2023, 3, 5), orig_tot_units=1, orig_tot_extended_amt=Decimal("10.00"))
    base.update(kw)
    return base


def test_delivery_class_with_promise_range(spark):
    lines = [_line(i, promise_date=d(2023, 3, 8), start_promise_date=d(2023, 3, 6)) for i in range(1, 5)]
    ledger = [_ship(i, i, 100 + i) for i in range(1, 5)]
    parcels = [dict(order_delivery_key=101, delivery_status_cd="D", local_delivery_date=d(2023, 3, 5)),
               dict(order_delivery_key=102, delivery_status_cd="D", local_delivery_date=d(2023, 3, 7)),
               dict(order_delivery_key=103, delivery_status_cd="D", local_delivery_date=d(2023, 3, 9)),
               dict(order_delivery_key=104, delivery_status_cd="I", local_delivery_date=None)]
    t = frames(spark, order_line=lines, line_txn=ledger, parcel=parcels)
    got = {r.order_delivery_key: (r.delivery_class, r.on_time, r.early, r.range_early)
           for r in delivery.package_delivery_class(t).collect()}
    assert got == {101: ("Truly Early", 1, 1, 1), 102: ("Truly On-Time", 1, 1, 0),
                   103: ("Truly Late", 0, 0, 0), 104: (None, 0, 0, 0)}


def test_open_range_line_makes_parcel_no_range(spark):
    lines = [_line(1, promise_date=d(2023, 3, 8), start_promise_date=d(2023, 3, 6)),
             _line(2, promise_date=d(2023, 3, 8), start_promise_date=None)]
    t = frames(spark, order_line=lines, line_txn=[_ship(1, 1, 100), _ship(2, 2, 100)],
               parcel=[dict(order_delivery_key=100, delivery_status_cd="D", local_delivery_date=d(2023, 3, 7))])
    r = delivery.package_delivery_class(t).first()
    assert (r.range_type, r.start_promise_date) == ("no-range", None)
    mm = delivery.missing_milestones(t).first()
    assert mm.missing_start_promise == 0


def test_speed_buckets_nest_and_ignore_status(spark):
    lines = [_line(i, order_date=d(2023, 3, 5)) for i in range(1, 4)]
    ledger = [_ship(i, i, 100 + i, order=i) for i in range(1, 4)]
    parcels = [dict(order_delivery_key=101, delivery_status_cd="I", local_delivery_date=d(2023, 3, 4)),
               dict(order_delivery_key=102, delivery_status_cd="D", local_delivery_date=d(2023, 3, 7)),
               dict(order_delivery_key=103, delivery_status_cd="D", local_delivery_date=None)]
    t = frames(spark, order_line=lines, line_txn=ledger, parcel=parcels)
    got = {r.order_delivery_key: (r.delivered_1_days, r.delivered_2_days, r.delivered_3_days)
           for r in delivery.delivery_speed_buckets(t).collect()}
    assert got == {101: (1, 1, 1), 102: (0, 1, 1), 103: (0, 0, 0)}


def test_split_line_is_costed_in_full_in_each_parcel(spark):
    lines = [_line(1, orig_tot_units=2, orig_tot_extended_amt=Decimal("30.00"))]
    ledger = [_ship(1, 1, 100, amount="15.00", unit_cost="10.00"), _ship(2, 1, 101, amount="15.00", unit_cost="10.00"),
              _ship(2, 1, 101, amount="15.00", unit_cost="10.00")]  # a delivered copy of row 2
    t = frames(spark, order_line=lines, line_txn=ledger)
    got = {r.order_delivery_key: (r.units, r.revenue, r.cost, r.margin) for r in delivery.package_margin(t).collect()}
    assert got == {100: (1, Decimal("15.00"), Decimal("20.00"), Decimal("-5.00")),
                   101: (1, Decimal("15.00"), Decimal("20.00"), Decimal("-5.00"))}


def test_cancels_are_capped_per_transaction(spark):
    lines = [_line(1, orig_tot_units=2, orig_tot_extended_amt=Decimal("20.00"), designated_ff_channel="VDC",
                   sku_average_cost=Decimal("4.00"))]
    cancels = [dict(txn_id=i, txn_type="CANCEL", order_sku_key=1, order_header_key=1, webstore_key=6,
                    txn_date=d(2023, 3, 6), txn_dttm=ts(2023, 3, 6), load_dttm=ts(2023, 3, 6), units=u,
                    amount=Decimal(a), reason_code=None) for i, u, a in ((1, 3, "30.00"), (2, 1, "10.00"))]
    r = vendor.line_cancels(frames(spark, order_line=lines, line_txn=cancels), YEAR).first()
    assert (r.cancel_units, r.cancel_amt, r.cancel_cost, r.cancel_reason_code) == (3, Decimal("30.00"),
                                                                                   Decimal("12.00"), "Unk")


def test_open_allocation_prorates_to_cents(spark):
    lines = [_line(i, orig_tot_units=3, orig_tot_extended_amt=Decimal("100.00"), sku_average_cost=Decimal("1.00"))
             for i in (1, 2, 3)]
    allocs = [dict(txn_id=i, txn_type="ALLOC", order_sku_key=i, order_header_key=1, order_fulfill_key=10,
                   webstore_key=6, txn_date=d(2023, 3, 6), txn_dttm=ts(2023, 3, 6), load_dttm=ts(2023, 3, 6),
                   units=3, decline_units=dec) for i, dec in ((1, 2), (2, None), (3, 3))]
    ful = [dict(order_fulfill_key=10, order_header_key=1, fulfill_channel="VDC", distribution_fulfill_status_cd="A",
                distribution_create_dttm=ts(2023, 3, 6))]
    t = frames(spark, order_line=lines, line_txn=allocs, fulfillment=ful)
    got = {r.order_sku_key: (r.open_units, r.open_amt) for r in vendor.open_allocated(t, YEAR).collect()}
    assert got == {1: (1, Decimal("33.33")), 2: (3, Decimal("100.00")), 3: (0, None)}


def test_match_within_one_day_only(spark):
    orders = [dict(order_header_key=1, web_ord_num=501, webstore_key=6, order_date=d(2024, 1, 5),
                   order_date_key=20240105, order_placed_dttm=ts(2024, 1, 5), demand_ind=1, order_source_code="WEB"),
              dict(order_header_key=2, web_ord_num=502, webstore_key=6, order_date=d(2024, 1, 5),
                   order_date_key=20240105, order_placed_dttm=ts(2024, 1, 5), demand_ind=1, order_source_code="web ")]
    hits = [dict(hit_id=1, tran_date=d(2024, 1, 6), hit_dttm=ts(2024, 1, 6), date_id=20240106, _report_suite="shopweb",
                 _visit_id="v1", _webstore_key=6, _order_id=501, post_purchaseid="p", duplicate_purchase="0",
                 segments=["ecomm"]),
            dict(hit_id=2, tran_date=d(2024, 1, 7), hit_dttm=ts(2024, 1, 7), date_id=20240107, _report_suite="shopweb",
                 _visit_id="v2", _webstore_key=6, _order_id=502, post_purchaseid="p", duplicate_purchase="0",
                 segments=["ecomm"])]
    t = frames(spark, order_header=orders, site_hit=hits)
    got = sorted((r.order_id, r.status) for r in clickstream.match_status(t, config.RECONCILIATION_WINDOW).collect())
    assert got == [(501, "match"), (502, "clk missing"), (502, "ods missing")]


def test_browser_family(spark):
    df = spark.createDataFrame([("Mobile Safari 16.1",), ("123",), (None,)], "b string")
    assert [r[0] for r in df.select(browser_family("b")).collect()] == ["Mobile Safari", None, None]


def _catalog_row(day, **kw):
    row = dict(inv_date=day, product_id=1, product_number=11, vdc_sku_eligible_flg="N",
               b6_flag="N", b6_clearance_type_flag="N", b6_current_margin=Decimal("-1.00"), b6_web_eligibility="N")
    row.update(kw)
    return row


def test_negative_margin_alerts_regardless_of_flags(spark):
    t = frames(spark, catalog_snapshot=[_catalog_row(d(2024, 1, 28)), _catalog_row(d(2024, 1, 27))])
    assert margin.margin_alerts(t, d(2024, 1, 28)).count() == 1
    assert margin.margin_watchlist(t, d(2024, 1, 28)).count() == 0


def test_period_counts_zero_versus_null(spark):
    orders = [dict(order_header_key=i, web_ord_num=i, web_cust_num=42, webstore_key=6, order_date=d(2023, 2, 1),
                   order_date_key=20230201, order_placed_dttm=ts(2023, 2, 1), demand_ind=1) for i in (1, 2)]
    lines = [_line(i, order_header_key=i, order_date=d(2023, 2, 1), designated_ff_channel="VDC",
                   orig_tot_cost_amt=Decimal("11.00")) for i in (1, 2)]
    t = frames(spark, order_header=orders, order_line=lines)
    impact = margin.negative_margin_impact(t, YEAR).first()
    history = margin.negative_margin_history(t, YEAR).first()
    assert (impact.q1_customers, impact.q2_customers, impact.window_customers) == (1, 0, 1)
    assert (history.q1_customers, history.q2_customers, history.day_customers) == (1, None, None)


def test_staging_reinserts_null_keys_only(spark, tmp_path):
    hits = [dict(hit_id=i, tran_date=d(2024, 1, 27), hit_dttm=ts(2024, 1, 27), date_id=20240127,
                 _report_suite="shopapp", _visit_id="v", _webstore_key=store, _order_id=900 + i,
                 segments=["app_main"]) for i, store in ((1, 6), (2, None))]
    t = frames(spark, site_hit=hits)
    target = str(tmp_path / "staged")
    incremental.stage_segment_orders(spark, t, target, d(2024, 1, 28))
    second = incremental.stage_segment_orders(spark, t, target, d(2024, 1, 28))
    got = sorted((r._order_id, r._webstore_key) for r in second.collect())
    assert got == [(901, 6), (902, None), (902, None)]


def test_upsert_ignores_null_to_default_and_keeps_created(spark):
    schema = "k bigint, a string, created_date date, date_last_modified date"
    target = spark.createDataFrame([(1, None, d(2024, 1, 1), d(2024, 1, 1)), (2, "a", d(2024, 1, 1), d(2024, 1, 1))],
                                   schema)
    source = spark.createDataFrame([(1, "", None, None), (2, "b", None, None), (3, "c", None, None)], schema)
    changes = upsert_changed(target, source, ["k"], ["a"], d(2024, 1, 28))
    got = sorted(tuple(r) for r in changes.collect())
    assert got == [(2, "b", d(2024, 1, 1), d(2024, 1, 28)), (3, "c", d(2024, 1, 28), d(2024, 1, 28))]
    merged = sorted(tuple(r) for r in apply_upsert(target, changes, ["k"]).collect())
    assert merged[0] == (1, None, d(2024, 1, 1), d(2024, 1, 1))
    assert len(merged) == 3


def test_sql_business_days_function_agrees(spark):
    from orderscope.functions.sql import register_sql_functions

    register_sql_functions(spark)
    df = spark.sql("SELECT d1, d2 FROM VALUES (DATE'2023-03-10', DATE'2023-03-13'), (DATE'2023-03-11', DATE'2023-03-13'),"
                   " (DATE'2023-03-20', DATE'2023-01-02') AS v(d1, d2)")
    got = [r[0] for r in df.selectExpr("business_days_between(d1, d2)").collect()]
    want = [r[0] for r in df.select(D.business_days_between("d1", "d2")).collect()]
    assert got == want == [1, 0, 55]


def test_null_safe_staging_option(spark):
    from orderscope.operators.merge import missing_rows

    schema = "a bigint, b bigint"
    target = spark.createDataFrame([(1, None)], schema)
    source = spark.createDataFrame([(1, None), (2, 3)], schema)
    assert sorted(tuple(r) for r in missing_rows(target, source, ["a", "b"]).collect()) == [(1, None), (2, 3)]
    assert [tuple(r) for r in missing_rows(target, source, ["a", "b"], null_safe=True).collect()] == [(2, 3)]


def test_grace_on_all_days_option(spark):
    df = spark.createDataFrame([(ts(2023, 9, 7, 8, 0),)], "e timestamp_ntz")
    assert df.select(D.grace_deadline("e")).first()[0] is None
    assert df.select(D.grace_deadline("e", all_days=True)).first()[0] == ts(2023, 9, 7, 23, 59, 59)


def test_cluster_settings_scale_with_input():
    from orderscope.session import cluster_settings

    small = cluster_settings(10 * 1024 ** 2, total_cores=8)
    big = cluster_settings(100 * 1024 ** 4, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(big["spark.sql.shuffle.partitions"]) == 409_600


def test_first_source_with_a_value(spark):
    rows = spark.createDataFrame(
        [(1, 0, "a"), (1, 1, "z"),                  # the first source wins, whatever the second has
         (2, 1, "b"), (2, 2, "z"),                  # the first source has no row
         (3, 0, "a"), (3, 0, None), (3, 1, "b"),    # a row without a value falls back on the next source
         (4, 0, None)], "k int, _src int, v string")
    got = rows.groupBy("k").agg(marketing.first_source("v", 3)).collect()
    assert {r.k: r.v for r in got} == {1: "a", 2: "b", 3: "b", 4: None}
