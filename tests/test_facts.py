"""Grain and consistency laws of the wide fact tables."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from orderscope import config, jobs
from orderscope.plans import facts
from orderscope.sources.tables import Tables
from test_cases import YEAR, frames


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _dupes(df, keys):
    return df.groupBy(*keys).count().filter("count > 1").count()


def test_package_fact_one_row_per_parcel_and_fulfilment(spark, sf_dir):
    df = jobs.otd_package_fact(spark, sf_dir)
    assert df.count() > 0
    assert _dupes(df, ["order_delivery_key", "order_fulfill_key"]) == 0


def test_package_fact_on_time_plus_late_covers_dated_parcels(spark, sf_dir):
    df = jobs.otd_package_fact(spark, sf_dir)
    dated = df.filter(F.col("local_delivery_date").isNotNull() & F.col("promise_date").isNotNull())
    row = dated.agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"), F.count("*").alias("n")).first()
    assert row.on_time + row.late == row.n


def test_package_fact_agrees_with_delivery_class(spark, sf_dir):
    fact = jobs.otd_package_fact(spark, sf_dir).select("order_delivery_key", "order_fulfill_key", "promise_date",
                                                       "range_type", "delivery_class", "on_time", "late")
    cls = jobs.package_delivery_class(spark, sf_dir).select(*fact.columns)
    # Where the fact saw every shipped line of the parcel, promise and class match
    # the stand-alone query.
    only_fact = _bag(fact) - _bag(cls)
    assert sum(only_fact.values()) <= 0.05 * fact.count()


def test_partner_fact_equals_base_fact_where_feed_is_silent(spark, sf_dir):
    base = jobs.otd_package_fact(spark, sf_dir)
    partner = jobs.otd_package_fact_partner(spark, sf_dir)
    assert partner.count() == base.count()
    silent = partner.filter(F.col("partner_confirmed") == 0).drop("partner_confirmed")
    assert not (_bag(silent.select(*base.columns)) - _bag(base))


def test_vendor_order_line_fact_keeps_allocation_grain(spark, sf_dir):
    df = jobs.vendor_order_line_fact(spark, sf_dir)
    keys = ["order_sku_key", "order_fulfill_key", "alloc_date", "est_ship_dttm"]
    assert df.count() > 0
    assert df.select(*keys).distinct().count() == df.count()


def test_vendor_package_line_fact_grain(spark, sf_dir):
    df = facts.vendor_package_line_fact(Tables(spark, sf_dir), config.year_to_yesterday(config.RUN_DATE))
    assert df.count() > 0
    assert _dupes(df, ["order_delivery_key", "order_fulfill_key", "order_sku_key"]) == 0


def test_vendor_order_line_fact_by_hand(spark):
    """Made-up line 1: two allocations by one vendor (one declined in part), one shipment, one cancel of too many units.
    Line 2: allocated once, by a fulfilment that is closed, so the whole line is open again."""
    day, at = dt.date(2023, 9, 6), dt.datetime(2023, 9, 6)
    line = dict(order_header_key=1, web_ord_num=7, webstore_key=6, order_date=day, product_id=5, designated_ff_channel="VDC",
                orig_tot_units=4, orig_tot_extended_amt=Decimal("40.00"), sku_average_cost=Decimal("6.00"))
    txn = dict(order_header_key=1, webstore_key=6, txn_date=day, txn_dttm=at, load_dttm=at)
    alloc = dict(txn, txn_type="ALLOC", order_fulfill_key=10, vdc_estimated_ship_dttm=dt.datetime(2023, 9, 8, 9))
    ledger = [dict(alloc, txn_id=1, order_sku_key=1, units=2),
              dict(alloc, txn_id=2, order_sku_key=1, units=2, decline_units=1, reason_code="B", reason_desc="no stock",
                   txn_date=dt.date(2023, 9, 7)),
              dict(txn, txn_id=3, txn_type="SHIP", order_sku_key=1, order_fulfill_key=10, order_delivery_key=50, units=1,
                   amount=Decimal("10.00"), unit_cost=Decimal("5.00")),
              dict(txn, txn_id=4, txn_type="CANCEL", order_sku_key=1, units=9, amount=Decimal("90.00")),
              dict(alloc, txn_id=5, order_sku_key=2, order_fulfill_key=11, units=4)]
    fulfil = dict(order_header_key=1, fulfill_channel="VDC", fulfill_vendor_key=3, distribution_create_dttm=at)
    t = frames(spark, line_txn=ledger + ledger[:2], parcel=[dict(order_delivery_key=50)],
               order_header=[dict(order_header_key=1, order_source_code="WEB")],
               order_line=[dict(line, order_sku_key=1, order_sku_status_desc="Released"),
                           dict(line, order_sku_key=2, order_sku_status_desc="Backordered")],
               fulfillment=[dict(fulfil, order_fulfill_key=10, distribution_fulfill_status_cd="A"),
                            dict(fulfil, order_fulfill_key=11, distribution_fulfill_status_cd="X")])
    rows = facts.vendor_order_line_fact(t, YEAR).orderBy("order_sku_key", "alloc_date").collect()
    got = [(r.order_sku_key, r.alloc_date.day, r.demand_cost, r.cancel_units, r.cancel_amt, r.cancel_cost, r.cancel_reason_code,
            r.declined_units, r.decline_reason_code, r.open_units, r.open_amt, r.open_cost, r.fulfilled_units, r.fulfilled_cost)
           for r in rows]
    first = (Decimal(24), 4, Decimal(40), Decimal(24), "Unk", 1, "B", 3, Decimal(30), Decimal(18), 1, Decimal(5))
    assert got == [(1, 6, *first), (1, 7, *first),
                   (2, 6, Decimal(24), None, None, None, None, None, None, 4, Decimal(40), Decimal(24), None, None)]


def test_vendor_package_line_fact_by_hand(spark):
    """A made-up line whose estimate is a Friday; it ships on Monday morning and arrives a day after the promise."""
    ts = dt.datetime
    ledger = [dict(txn_id=1, txn_type="ALLOC", order_sku_key=1, order_header_key=1, order_fulfill_key=10, webstore_key=6,
                   txn_date=dt.date(2023, 9, 6), vdc_estimated_ship_dttm=ts(2023, 9, 8, 9)),
              dict(txn_id=2, txn_type="SHIP", order_sku_key=1, order_header_key=1, order_fulfill_key=10, order_delivery_key=50,
                   webstore_key=6, txn_date=dt.date(2023, 9, 11), units=1, amount=Decimal("10.00"), unit_cost=Decimal("5.00"))]
    t = frames(spark, line_txn=ledger + ledger, order_header=[dict(order_header_key=1, order_placed_dttm=ts(2023, 9, 5, 9))],
               order_line=[dict(order_sku_key=1, order_header_key=1, web_ord_num=7, webstore_key=6, order_date=dt.date(2023, 9, 5),
                                promise_date=dt.date(2023, 9, 13), orig_tot_units=2)],
               fulfillment=[dict(order_fulfill_key=10, order_header_key=1, fulfill_channel="VDC", ship_state="AK")],
               parcel=[dict(order_delivery_key=50, actual_shipped_dttm=ts(2023, 9, 11, 11), actual_shipped_date=dt.date(2023, 9, 11),
                            local_delivery_date=dt.date(2023, 9, 14))], tracking_event=[])
    r = facts.vendor_package_line_fact(t, YEAR).collect()
    assert len(r) == 1
    r = r[0]
    assert (r.ship_deadline, r.grace_deadline) == (ts(2023, 9, 8, 23, 59, 59), ts(2023, 9, 11, 12))
    assert (r.shipped_on_time, r.shipped_on_time_grace, r.on_time, r.early, r.late) == (0, 1, 0, 0, 1)
    assert (r.package_count, r.units, r.revenue, r.cost, r.margin) == (1, 1, Decimal(10), Decimal(10), Decimal(0))
    assert (r.missing_promise, r.missing_pickup, r.missing_delivery, r.missing_est_ship) == (0, 1, 0, 0)
