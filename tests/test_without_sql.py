"""Checks for queries that have no exact SQL statement: brute-force comparisons,
error bounds of the sketches, and round trips of the incremental loads."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderscope import config, jobs
from orderscope.plans import clickstream, marketing
from orderscope.sources.tables import Tables


def test_approx_customers_within_bounds(spark, sf_dir):
    approx = {(r.webstore_key, r.product_id): (r.lines, r.approx_customers)
              for r in jobs.approx_negative_margin_customers(spark, sf_dir).collect()}
    lines = jobs.negative_margin_lines(spark, sf_dir).filter(F.col("basis") == "designated").collect()
    exact_lines = Counter((r.webstore_key, r.product_id) for r in lines)
    custs = defaultdict(set)
    for r in lines:
        if r.web_cust_num is not None:
            custs[(r.webstore_key, r.product_id)].add(r.web_cust_num)
    assert approx and set(approx) == set(exact_lines)
    within = 0
    for k, (n_lines, est) in approx.items():
        exact = len(custs[k])
        assert n_lines == exact_lines[k]
        if exact <= 100:
            assert est == exact
        else:
            assert abs(est - exact) <= 0.10 * exact
        within += abs(est - exact) <= 0.05 * max(exact, 1)
    assert within >= 0.95 * len(approx)


def test_lead_time_percentiles_rank_bound(spark, sf_dir):
    out = jobs.lead_time_quantiles_approx(spark, sf_dir).collect()
    t = Tables(spark, sf_dir)
    ship = (t.line_txn.filter((F.col("txn_type") == "SHIP") & (F.col("order_delivery_key") != -1))
            .select("order_delivery_key", "order_fulfill_key").distinct()
            .join(t.fulfillment.select("order_fulfill_key", "fulfill_channel"), "order_fulfill_key")
            .select("order_delivery_key", "fulfill_channel").distinct())
    parcels = (t.parcel.filter(F.col("actual_shipped_date").isNotNull() & F.col("local_delivery_date").isNotNull()
                               & (F.col("order_delivery_key") != -1))
               .select("order_delivery_key", F.trunc("actual_shipped_date", "month").alias("month"),
                       F.datediff("local_delivery_date", "actual_shipped_date").alias("days")))
    groups = defaultdict(list)
    for r in ship.join(parcels, "order_delivery_key").collect():
        groups[(r.fulfill_channel, r.month)].append(r.days)
    assert out and len(out) == len(groups)
    for r in out:
        values = sorted(groups[(r.fulfill_channel, r.month)])
        n = len(values)
        assert r.parcels == n
        for q, got in ((0.5, r.p50_days), (0.9, r.p90_days)):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n) + 1


def test_audit_counts_match_rows(spark, sf_dir):
    rows = jobs.order_match(spark, sf_dir).collect()
    audit = jobs.order_match_audit(spark, sf_dir).first()
    assert audit.rows == len(rows)
    assert audit.distinct_order_ids == len({r.order_id for r in rows})
    for s in config.ORDER_SEGMENTS:
        assert audit[f"flag_{s}_rows"] == sum(1 for r in rows if r[f"flag_{s}"] is not None)
        assert all(r[f"flag_{s}"] in (None, 1) for r in rows)


@pytest.mark.parametrize("days", [1, 4])
def test_order_match_refresh_equals_full_recompute(spark, sf_dir, days):
    start, end = config.RECONCILIATION_WINDOW.start, config.RECONCILIATION_WINDOW.end
    as_of = end + dt.timedelta(days=days)
    refreshed = jobs.order_match_refresh(spark, sf_dir, as_of=as_of)
    whole = config.DateWindow(start, as_of - dt.timedelta(days=1))
    full = clickstream.complete_order_match(Tables(spark, sf_dir), whole, start)
    assert Counter(map(tuple, refreshed.collect())) == Counter(map(tuple, full.select(*refreshed.columns).collect()))


def test_marketing_refresh_is_idempotent(spark, sf_dir, tmp_path):
    target = str(tmp_path / "summary")
    first = Counter(tuple(r) for r in jobs.order_marketing_refresh(spark, sf_dir, target=target).collect())
    again = Counter(tuple(r) for r in jobs.order_marketing_refresh(spark, sf_dir, target=target).collect())
    assert first == again
    keys = [r[0] for r in first.elements()]
    assert len(keys) == len(set(keys))


def test_marketing_summary_one_row_per_order_and_covers_touches(spark, sf_dir):
    t = Tables(spark, sf_dir)
    window = config.year_to_yesterday(config.RUN_DATE)
    summary = marketing.order_marketing_summary(t, window, config.RUN_DATE)
    rows = summary.collect()
    keys = [r.order_header_key for r in rows]
    assert len(keys) == len(set(keys))
    in_window = {r.order_header_key for r in t.order_header.filter(window.contains("order_date")).collect()}
    touched = {r.order_header_key for r in marketing.touch_attribution(t, window).collect()}
    assert (touched & in_window) <= set(keys)


def test_history_fulfilled_quarters_add_up(spark, sf_dir):
    rows = jobs.negative_margin_history_fulfilled(spark, sf_dir).collect()
    assert rows
    for r in rows:
        if r.window_lines is not None:
            assert r.q1_lines + r.q2_lines + r.q3_lines + r.q4_lines == r.window_lines
            assert r.day_lines <= r.window_lines
