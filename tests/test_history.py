"""Queries over days, months and weeks against brute-force versions.

All rows below are made up for the tests.
"""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from orderscope import config, jobs, reports
from orderscope.config import DateWindow
from orderscope.functions import dates as D
from orderscope.functions.sql import register_sql_functions
from orderscope.plans import clickstream, demand, ledger, margin, marketing, prices, reach
from orderscope.sources import sinks
from orderscope.sources.tables import Tables
from orderscope.streaming import deadlines, keyed, tracking
from test_cases import YEAR, frames

d, ts = dt.date, dt.datetime
DAY = dt.timedelta(days=1)


def test_loss_spells_match_brute_force(spark):
    rng = random.Random(5)
    days = [d(2024, 1, 1) + DAY * k for k in range(30) if k not in (4, 5, 17)]  # no catalog on three dates
    rows = [dict(inv_date=day, product_id=p, product_number=p,
                 **{f"b{b}_current_margin": rng.choice([None, Decimal(0), Decimal(2), Decimal(-1), Decimal(-3)]) for b in config.BANNERS})
            for p in range(12) for day in days if rng.random() < 0.85]
    want = set()
    for b in config.BANNERS:
        for p in range(12):
            loss = {r["inv_date"]: r[f"b{b}_current_margin"] for r in rows
                    if r["product_id"] == p and (r[f"b{b}_current_margin"] or 0) < 0}
            for lost, run in groupby(days, key=loss.__contains__):
                run = list(run)
                if lost:
                    want.add((b, p, run[0], run[-1], len(run), min(loss[x] for x in run), int(run[-1] == days[-1])))
    got = margin.margin_loss_spells(frames(spark, catalog_snapshot=rows + rows[:40])).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def _order(key, day, amount="1.00", store=6, **kw):
    return dict(dict(order_header_key=key, web_ord_num=key, webstore_key=store, order_date=day, order_placed_dttm=ts(2024, 1, 1),
                     order_date_key=int(day.strftime("%Y%m%d")), demand_ind=1, order_dmd_amt=amount and Decimal(amount)), **kw)


def test_demand_to_date_restarts_after_a_53rd_week(spark):
    orders = [_order(1, d(2023, 1, 28)), _order(2, d(2023, 1, 29), "2.00"), _order(3, d(2024, 1, 20), "4.00"),
              _order(4, d(2024, 2, 3), "8.00"), _order(5, d(2024, 2, 4), None), _order(6, d(2024, 2, 5), "16.00", store=2),
              _order(7, d(2024, 2, 5), "99.00", demand_ind=0)]
    out = demand.fiscal_demand_to_date(frames(spark, order_header=orders)).collect()
    got = {(r.webstore_key, r.calendar_date): tuple(r)[2:] for r in out}
    assert len(got) == len(out) == (d(2024, 2, 5) - d(2023, 1, 28)).days + 2
    money = lambda *amounts: [Decimal(a).quantize(Decimal("0.01")) for a in amounts]
    for key, fiscal, counts, amounts in [
            ((6, d(2023, 1, 28)), (2022, "4QTR", 52), (1, 1, 1), money(1, 1, 1)),
            ((6, d(2023, 1, 29)), (2023, "1QTR", 1), (1, 1, 1), money(2, 2, 2)),
            ((6, d(2023, 4, 30)), (2023, "2QTR", 14), (0, 0, 1), money(0, 0, 2)),
            ((6, d(2024, 2, 3)), (2023, "4QTR", 53), (1, 2, 3), money(8, 12, 14)),
            ((6, d(2024, 2, 4)), (2024, "1QTR", 1), (1, 1, 1), money(0, 0, 0)),
            ((2, d(2024, 2, 5)), (2024, "1QTR", 1), (1, 1, 1), money(16, 16, 16))]:
        assert got[key] == (*fiscal, *[x for pair in zip(counts, amounts) for x in pair])


def test_fiscal_columns_agree_with_the_calendar(spark):
    days = [d(2015, 12, 25) + DAY * k for k in range(4000)]
    out = (spark.createDataFrame([(x,) for x in days], "x date")
           .select("x", D.fiscal_year_start("x").alias("start"), D.fiscal_week("x").alias("week")).collect())
    assert all(r.start == config.fiscal_start(r.x) and r.week == (r.x - r.start).days // 7 + 1 for r in out)


def test_cohorts_follow_customers_and_leave_guests_out(spark):
    buys = [(7, d(2023, 1, 31)), (7, d(2023, 2, 1)), (7, d(2024, 2, 9)), (8, d(2023, 1, 2)), (9, d(2023, 2, 2)),
            (0, d(2022, 1, 1)), (None, d(2022, 1, 1))]
    orders = [_order(k, day, web_cust_num=customer) for k, (customer, day) in enumerate(buys)]
    got = {tuple(r)[:5] + (r.retention,) for r in demand.customer_retention_cohorts(frames(spark, order_header=orders)).collect()}
    assert got == {(d(2023, 1, 1), 0, 2, 2, 2, 1.0), (d(2023, 1, 1), 1, 2, 1, 1, 0.5), (d(2023, 1, 1), 13, 2, 1, 1, 0.5),
                   (d(2023, 2, 1), 0, 1, 1, 1, 1.0)}


def test_price_of_the_order_day_matches_brute_force(spark):
    rng = random.Random(6)
    price = lambda: rng.choice([None, Decimal(5), Decimal(7)])
    catalog = [dict(inv_date=d(2024, 1, 1) + DAY * k, product_id=p, product_number=p, b6_web_price=price(), b6_current_margin=price())
               for p in range(5) for k in range(3, 25) if rng.random() < 0.3]
    lines = [dict(order_sku_key=k, order_header_key=k, web_ord_num=k, webstore_key=rng.choice([6, 4]), product_id=rng.randrange(6),
                  order_date=d(2024, 1, 1) + DAY * rng.randrange(30), orig_tot_units=2, orig_tot_extended_amt=Decimal(12))
             for k in range(300)]
    out = prices.order_price_check(frames(spark, catalog_snapshot=catalog + catalog[:5], order_line=lines)).collect()
    assert len(out) == len(lines)
    found = {r.order_sku_key: r for r in out}
    for line in lines:
        before = [c for c in catalog if c["product_id"] == line["product_id"] and c["inv_date"] <= line["order_date"]]
        state = max(before, key=lambda c: c["inv_date"], default={})
        r, want = found[line["order_sku_key"]], state.get("b6_web_price") if line["webstore_key"] == 6 else None
        assert (r.price_date, r.site_price) == (state.get("inv_date"), want)
        assert r.difference_amt == (None if want is None else 12 - 2 * want)
        assert r.price_check == ("no price" if want is None else "above" if want == 5 else "below")
    assert {r.price_check for r in out} == {"no price", "above", "below"}


def _hit(hit_id, order, day, store=6, **kw):
    return dict(dict(hit_id=hit_id, tran_date=day, hit_dttm=ts(2024, 1, 5), date_id=int(day.strftime("%Y%m%d")), _report_suite="shopweb",
                     _visit_id="v", _webstore_key=store, _order_id=order, post_purchaseid="p", duplicate_purchase="0",
                     segments=["ecomm"]), **kw)


def test_device_profile_ignores_other_stores_and_hits_without_one(spark):
    day = d(2023, 5, 5)
    hits = [_hit(1, 1, day, browser_name="Safari 1"), _hit(2, 1, day, store=2, browser_name="Zeta 2"),
            _hit(3, 1, day, store=None, browser_name="Zoo 3"), _hit(4, 2, day, store=2), _hit(5, 3, day, store=None)]
    t = frames(spark, order_header=[_order(1, day), _order(2, day), _order(3, day)], site_hit=hits, order_marketing=[])
    assert [(r.order_header_key, r.browser_family) for r in marketing.order_device_profile(t, YEAR).collect()] == [(1, "Safari")]
    summary = {r.order_header_key: r.browser_name for r in marketing.order_marketing_summary(t, YEAR, d(2024, 1, 28)).collect()}
    assert summary.get(1) == "Safari" and not summary.get(2) and not summary.get(3)


def test_match_keeps_the_segments_of_hits_without_a_store(spark):
    t = frames(spark, order_header=[], site_hit=[_hit(1, 5, d(2024, 1, 5), store=None), _hit(2, 6, d(2024, 1, 5))])
    rows = clickstream.order_match(t, config.RECONCILIATION_WINDOW).collect()
    assert sorted((r.order_id, r.webstore_key is None, r.flag_ecomm, r.flag_mobile) for r in rows) == [(5, True, 1, None), (6, False, 1, None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_match_status_against_pairing_by_hand(spark, data_root, folder):
    """Each order looks up the hits with its store and number, day by day; both sides' leftovers follow."""
    path = f"{data_root}/{folder}"
    if not sinks.path_exists(spark, path):
        pytest.skip("no such tables next to the scale folders")
    t, window = Tables(spark, path), config.RECONCILIATION_WINDOW
    hits = defaultdict(set)
    for h in t.site_hit.filter(window.contains("tran_date") & (F.col("duplicate_purchase") == "0") & F.col("post_purchaseid").isNotNull()).collect():
        hits[h._webstore_key, h._order_id, h.tran_date].add(h._visit_id)
    want, used = set(), set()
    for o in t.order_header.filter(window.contains("order_date")).collect():
        if o.order_source_code is None or o.order_source_code.upper() in config.RECONCILE_EXCLUDED_SOURCES:
            continue
        near = [key for k in (-1, 0, 1) if (key := (o.webstore_key, o.web_ord_num, o.order_date + DAY * k)) in hits]
        used.update(near)
        status = "test order" if o.test_order_flg == "Y" else "match" if near else "clk missing"
        want |= {(o.order_date, o.webstore_key, o.web_ord_num, o.order_header_key, visit, status)
                 for visit in {v for key in near for v in hits[key]} or {None}}
    want |= {(day, store, order, None, visit, "ods missing") for (store, order, day), visits in hits.items()
             if order is not None and (store, order, day) not in used for visit in visits}
    got = jobs.match_status(spark, path).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    daily = {(r.match_date, r.webstore_key, r.status): (r.orders, r.rows) for r in jobs.order_match_daily_status(spark, path).collect()}
    rows, orders = Counter((r[0], r[1], r[5]) for r in want), Counter(x for x, _ in {((r[0], r[1], r[5]), r[2]) for r in want})
    assert daily == {key: (orders[key], n) for key, n in rows.items()}


def _txn(txn_id, day, loaded, units=1, **kw):
    return dict(dict(txn_id=txn_id, txn_type="SHIP", order_sku_key=1, order_header_key=1, webstore_key=6, txn_date=day,
                     txn_dttm=ts(2024, 1, 1), units=units, amount=Decimal(units), load_dttm=loaded), **kw)


def test_late_ledger_row_updates_its_own_date_only(spark, tmp_path):
    target = str(tmp_path / "totals")
    first = [_txn(k, d(2024, 1, k), ts(2024, 1, k, 12)) for k in (1, 2, 3)]
    late = _txn(9, d(2024, 1, 1), ts(2024, 1, 31), units=5)

    def refresh(rows, until=None):
        out = ledger.refresh_daily_totals(spark, frames(spark, line_txn=rows).line_txn, target, until)
        return {r.txn_date.day: (r.transactions, r.units, r.refreshed_run) for r in out.collect()}

    assert refresh([]) == {}
    assert refresh(first, ts(2024, 1, 3)) == {1: (1, 1, 1), 2: (1, 1, 1)}
    assert refresh(first + first) == {1: (1, 1, 1), 2: (1, 1, 1), 3: (1, 1, 2)}
    assert refresh(first + [late]) == {1: (2, 6, 3), 2: (1, 1, 1), 3: (1, 1, 2)}
    assert refresh(first + [late]) == {1: (2, 6, 3), 2: (1, 1, 1), 3: (1, 1, 2)}


def test_repeated_batch_counts_no_event_twice(spark, tmp_path):
    table = str(tmp_path / "status")
    keyed.create_keyed_table(spark, table, tracking.STATUS_SCHEMA)
    schema = "tracking_number string, status_description string, event_dttm timestamp_ntz"
    batches = [[(f"p{k}", "In transit", ts(2024, 1, 1)) for k in range(40)], [("p1", "Delivered", ts(2024, 1, 2)), ("p99", "Scan", ts(2024, 1, 2))]]
    want = {f"p{k}": ("In transit", 0, 1) for k in range(40)} | {"p1": ("Delivered", 1, 2), "p99": ("Scan", 0, 1)}
    for number, rows in enumerate(batches):
        for _ in range(2):
            tracking.apply_batch(spark.createDataFrame(rows, schema), number, table)
    rows = tracking.latest_status(spark, table).collect()
    assert len(rows) == 41 and {r.tracking_number: (r.last_status, r.delivered, r.events) for r in rows} == want
    # A batch that broke off while its buckets were moved into the table: one of them is gone.
    lost = spark.read.parquet(table).filter("tracking_number = 'p1'").first().bucket
    spark.createDataFrame([], tracking.STATUS_SCHEMA).write.mode("overwrite").parquet(f"{table}/bucket={lost}")
    tracking.apply_batch(spark.createDataFrame(batches[1], schema), 1, table)
    assert {r.tracking_number: (r.last_status, r.delivered, r.events) for r in tracking.latest_status(spark, table).collect()} == want


def test_customer_reach_is_close_and_grows_by_day(spark, tmp_path):
    rng = random.Random(8)
    buys = [(rng.choice([1, 1, 1, 2, 3]), d(2023, 2, 1) + DAY * rng.randrange(60), rng.randrange(1, 2500)) for _ in range(12_000)]
    buys += [(4, day, customer) for _, day, customer in buys[:90]]
    t = frames(spark, order_header=[_order(k, day, web_cust_num=customer) for k, (_, day, customer) in enumerate(buys)],
               order_line=[dict(order_sku_key=k, order_header_key=k, product_id=p, order_date=day) for k, (p, day, _) in enumerate(buys)])
    stored, until = str(tmp_path / "reach"), DateWindow(d(2023, 2, 1), d(2023, 3, 31))
    assert len(reach.add_days(spark, t, stored, until)) == 59
    assert reach.add_days(spark, t, stored, DateWindow(until.start, d(2023, 4, 1))) == [d(2023, 4, 1)]
    out = reach.product_customer_reach(sinks.read_output(spark, stored, reach.REACH_SCHEMA), DateWindow(d(2023, 2, 1), d(2023, 4, 8))).collect()
    assert len(out) == 4 * 10
    for r in out:
        for weeks in reach.PERIODS:
            exact = len({c for p, day, c in buys if p == r.product_id and 0 <= (r.week_end - day).days < 7 * weeks and day <= d(2023, 4, 1)})
            estimate = r[f"customers_{weeks}w"]
            assert estimate == exact if exact <= 100 else abs(estimate - exact) <= 0.1 * exact
        assert r.lines_13w == sum(p == r.product_id and day <= min(r.week_end, d(2023, 4, 1)) for p, day, _ in buys)


def test_sql_reports_give_the_rows_of_the_jobs(spark, data_root):
    path = f"{data_root}/sf0.001"
    reports.register_reports(Tables(spark, path))
    for name in reports.REPORTS:
        for day in (d(2024, 1, 28), d(2024, 1, 20)):
            called, job = spark.sql(f"SELECT * FROM {name}(DATE'{day}')"), getattr(jobs, name)(spark, path, as_of=day)
            assert called.dtypes == job.dtypes
            assert Counter(map(str, called.collect())) == Counter(map(str, job.collect()))


def test_sql_fiscal_year_start_agrees_with_the_calendar(spark):
    register_sql_functions(spark)
    days = [d(2019, 12, 25) + DAY * k for k in range(0, 3000, 3)]
    out = spark.createDataFrame([(x,) for x in days], "x date").selectExpr("x", "fiscal_year_start(x) AS start").collect()
    assert all(r.start == config.fiscal_start(r.x) for r in out)


def test_late_shipment_withdraws_a_deadline_alert(spark, tmp_path):
    table, day = str(tmp_path / "deadlines"), d(2024, 1, 1)
    keyed.create_keyed_table(spark, table, deadlines.COMMITMENT_SCHEMA)
    alloc = dict(txn_type="ALLOC", order_fulfill_key=5, vdc_estimated_ship_dttm=ts(2024, 1, 3, 9), txn_dttm=ts(2024, 1, 1))
    batches = [[_txn(1, day, None, **alloc), _txn(2, day, None, **dict(alloc, order_sku_key=2)), _txn(1, day, None, **alloc)],
               [_txn(3, day, None, txn_type="CANCEL", order_sku_key=2, txn_dttm=ts(2024, 1, 9))],
               [_txn(4, day, None, order_fulfill_key=5, txn_dttm=ts(2024, 1, 3, 12)),
                _txn(5, day, None, order_sku_key=2, order_fulfill_key=5, txn_dttm=ts(2024, 1, 4))]]
    fulfilments = frames(spark, fulfillment=[dict(order_fulfill_key=5, fulfill_channel="VDC", fulfill_vendor_number=8)]).fulfillment
    seen = []
    for number, rows in enumerate(batches):
        for _ in range(2):
            deadlines.apply_batch(frames(spark, line_txn=rows).line_txn, number, table)
        alerts = deadlines.missed_deadlines(spark, table, fulfilments).collect()
        seen.append(sorted((r.order_sku_key, r.ship_deadline.day, r.first_ship_dttm, r.cancelled) for r in alerts))
    assert seen == [[], [(1, 3, None, 0), (2, 3, None, 1)], [(2, 3, ts(2024, 1, 4), 1)]]
