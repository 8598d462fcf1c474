"""Reconciling orders with clickstream purchase hits, and clickstream segments.

The match pairs each order with the purchase hits of the same store and
order number dated within one day, keeps every pair and every leftover, and
classifies it.  Purchase attributes and money are rolled up per order and
visit, and segment and staff flags are attached per (date, store, order).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope import config
from orderscope.config import DateWindow
from orderscope.functions.money import MONEY
from orderscope.operators.dedup import one_per_key
from orderscope.operators.joins import full_outer_band_join
from orderscope.sources.tables import Tables

# Purchase attributes taken as the greatest value per order and visit.
PURCHASE_ATTRIBUTES = ("_report_suite", "cart_id", "payment_methods", "checkout_type", "fulfillment_methods",
                       "internal_flag", "browser_name", "device_type")
# Purchase measures summed per order and visit.
PURCHASE_MEASURES = ("units", "revenue", "order_level_discount", "item_level_discount", "shipping_revenue",
                     "shipping_discount", "tax_amount", "warranty_revenue")
MATCH_STATUSES = ("test order", "match", "clk missing", "ods missing")


def purchase_hits(t: Tables, window: DateWindow) -> DataFrame:
    """Purchase hits in the window: a purchase id and not marked duplicate, one per hit id.

    Repeated hits are exact copies, so distinct rows are one per hit id.  Unlike
    keeping the first row per id, a distinct runs as a hash aggregate with
    map-side partial aggregation, which stays cheap when the reconciliation
    reads the hits in several branches.
    """
    hits = t.site_hit.filter(window.contains("tran_date") & F.col("post_purchaseid").isNotNull()
                             & (F.col("duplicate_purchase") == "0"))
    return hits.select("hit_id", "tran_date", "date_id", "_webstore_key", "_order_id", "_visit_id",
                       *PURCHASE_ATTRIBUTES, *PURCHASE_MEASURES).distinct()


def reconcilable_orders(t: Tables, window: DateWindow) -> DataFrame:
    """Orders in the window whose upper-cased source is known and not excluded."""
    src = F.upper(F.col("order_source_code"))
    return t.order_header.filter(window.contains("order_date") & src.isNotNull()
                                 & ~src.isin(*config.RECONCILE_EXCLUDED_SOURCES))


def reconcilable_records(t: Tables, window: DateWindow) -> DataFrame:
    """Both sides of the reconciliation as one list of records."""
    hits = purchase_hits(t, window).select(
        F.lit("hit").alias("side"), F.col("hit_id").alias("record_id"), F.col("_order_id").alias("order_id"),
        F.col("_webstore_key").alias("webstore_key"), F.col("tran_date").alias("record_date"))
    orders = reconcilable_orders(t, window).select(
        F.lit("order").alias("side"), F.col("order_header_key").alias("record_id"),
        F.col("web_ord_num").alias("order_id"), "webstore_key", F.col("order_date").alias("record_date"))
    return hits.unionByName(orders)


def _pairs(t: Tables, window: DateWindow) -> DataFrame:
    """Orders and purchase hits paired within one day; every pair and leftover, classified."""
    orders = reconcilable_orders(t, window).select(
        "order_header_key", "web_ord_num", "webstore_key", "order_date", "order_date_key", "test_order_flg",
        "order_source_code", "order_dmd_amt")
    hits = purchase_hits(t, window)
    j = full_outer_band_join(orders, hits, [("webstore_key", "_webstore_key"), ("web_ord_num", "_order_id")],
                             "order_date", "tran_date", 1)
    has_order = F.col("web_ord_num").isNotNull()
    has_hit = F.col("_order_id").isNotNull()
    status = (F.when(F.col("test_order_flg") == "Y", F.lit("test order"))
              .when(has_order & has_hit, F.lit("match"))
              .when(has_order, F.lit("clk missing"))
              .otherwise(F.lit("ods missing")))
    return (j.select("*",
                     F.coalesce("order_date", "tran_date").alias("match_date"),
                     F.coalesce("order_date_key", "date_id").alias("date_key"),
                     F.coalesce("webstore_key", "_webstore_key").alias("match_webstore_key"),
                     F.coalesce("web_ord_num", "_order_id").alias("order_id"),
                     status.alias("status"),
                     F.col("_visit_id").alias("visit_id"))
             .filter(F.col("order_id").isNotNull())
             .drop("webstore_key").withColumnRenamed("match_webstore_key", "webstore_key"))


def match_status(t: Tables, window: DateWindow) -> DataFrame:
    """Distinct (date, store, order, order key, visit, status) of the order/hit pairing."""
    return _pairs(t, window).select("match_date", "webstore_key", "order_id", "order_header_key", "visit_id",
                                    "status").distinct()


def order_match_daily_status(t: Tables, window: DateWindow) -> DataFrame:
    """Orders and match rows per match status, date and store."""
    return (match_status(t, window).groupBy("match_date", "webstore_key", "status")
            .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("rows")))


def purchase_rollup(t: Tables, window: DateWindow) -> DataFrame:
    """Purchase attributes (greatest) and money (sums) per order and visit."""
    return (purchase_hits(t, window)
            .groupBy("tran_date", "_webstore_key", "_order_id", "_visit_id")
            .agg(*[F.max(c).alias(c) for c in PURCHASE_ATTRIBUTES],
                 F.sum("units").alias("units"),
                 *[F.sum(c).cast(MONEY).alias(c) for c in PURCHASE_MEASURES if c != "units"]))


def _moved_visits(t: Tables) -> DataFrame:
    return (t.site_hit.filter(F.array_contains("segments", config.MOVED_VISIT_SEGMENT))
            .select("tran_date", "_visit_id").distinct())


def _order_hits(t: Tables, window: DateWindow) -> DataFrame:
    return t.site_hit.filter(window.contains("tran_date") & F.col("_order_id").isNotNull())


def _drop_moved_primary_app(hits: DataFrame, t: Tables) -> DataFrame:
    moved = _moved_visits(t)
    cond = ((hits["tran_date"] == moved["tran_date"]) & (hits["_visit_id"] == moved["_visit_id"])
            & (hits["_report_suite"] == config.PRIMARY_APP_SUITE))
    return hits.join(moved, cond, "left_anti")


def exclude_moved_visits(t: Tables, window: DateWindow) -> DataFrame:
    """Order-bearing hits left after dropping primary-app hits of visits listed as moved."""
    hits = one_per_key(_order_hits(t, window).select("hit_id", "tran_date", "_visit_id", "_report_suite",
                                                     "_order_id"), ["hit_id"])
    return _drop_moved_primary_app(hits, t)


def segment_flags(t: Tables, window: DateWindow) -> DataFrame:
    """1-or-NULL segment membership per (date, store, order); app segments ignore
    primary-app hits of moved visits."""
    hits = _order_hits(t, window).select("tran_date", "_webstore_key", "_order_id", "_visit_id",
                                         "_report_suite", "segments")
    moved = _moved_visits(t).withColumn("_moved", F.lit(True))
    marked = hits.join(moved, ["tran_date", "_visit_id"], "left")
    excluded = F.coalesce(F.col("_moved"), F.lit(False)) & (F.col("_report_suite") == config.PRIMARY_APP_SUITE)

    def flag(seg):
        member = F.array_contains("segments", seg)
        if seg in config.APP_SEGMENTS:
            member = member & ~excluded
        return F.max(F.when(member, F.lit(1).cast("long"))).alias(f"flag_{seg}")

    return (marked.groupBy("tran_date", "_webstore_key", "_order_id")
            .agg(*[flag(s) for s in config.ORDER_SEGMENTS]))


def employee_orders(t: Tables, window: DateWindow) -> DataFrame:
    """Orders placed from a visit that shows a staff marker anywhere in the window."""
    hits = t.site_hit.filter(window.contains("tran_date"))
    url = F.lower(F.col("page_url"))
    marker = F.lower(F.col("internal_flag")) == "true"
    for m in config.STAFF_URL_MARKERS:
        marker = marker | url.contains(m)
    visits = hits.filter(marker).select("_visit_id").distinct()
    orders = hits.filter(F.col("_order_id").isNotNull()).select("_visit_id", "_order_id")
    return (orders.join(visits, "_visit_id", "left_semi").select("_order_id").distinct()
            .withColumn("employee_flg", F.lit(1).cast("long")))


def traffic_segment(hits: DataFrame, suites=config.WEB_SUITES) -> DataFrame:
    """Hits of one kind of traffic, selected by report suite (web or app)."""
    return hits.filter(F.col("_report_suite").isin(*suites))


def daily_traffic_by_segment(t: Tables, suites: dict | None = None) -> DataFrame:
    """Daily hits, visits and orders of web and app traffic."""
    web = config.WEB_SUITES if suites is None else suites["web"]
    app = config.APP_SUITES if suites is None else suites["app"]
    s = F.col("_report_suite")
    traffic = F.when(s.isin(*web), F.lit("web")).when(s.isin(*app), F.lit("app"))
    hits = t.site_hit.select("hit_id", "tran_date", "_visit_id", "_order_id", traffic.alias("traffic"))
    return (hits.filter(F.col("traffic").isNotNull())
            .groupBy("tran_date", "traffic")
            .agg(F.count_distinct("hit_id").alias("hits"), F.count_distinct("_visit_id").alias("visits"),
                 F.count_distinct("_order_id").alias("orders")))


def complete_order_match(t: Tables, window: DateWindow, staff_from: dt.date) -> DataFrame:
    """The order match of ``window``'s dates as any longer window would give it.

    A record may pair with one of the day before or after, so both are read as
    well.  Staff markers count from ``staff_from`` on.
    """
    day = dt.timedelta(days=1)
    staff = DateWindow(min(staff_from, window.start), window.end)
    return order_match(t, DateWindow(window.start - day, window.end + day), staff).filter(window.contains("match_date"))


MATCH_KEYS = ("match_date", "date_key", "webstore_key", "order_id", "order_header_key", "status", "visit_id")


def order_match(t: Tables, window: DateWindow, staff_window: DateWindow | None = None) -> DataFrame:
    """The order match table: one row per date, store, order, order key, status and
    visit, with purchase attributes, sums, 1-or-NULL segment flags and a staff flag."""
    keys = list(MATCH_KEYS)
    rolled = _pairs(t, window).groupBy(*keys).agg(
        F.max("order_source_code").alias("order_source_code"),
        *[F.max(c).alias(c.lstrip("_")) for c in PURCHASE_ATTRIBUTES],
        F.sum("units").alias("units"),
        *[F.sum(c).cast(MONEY).alias(c) for c in PURCHASE_MEASURES if c != "units"])
    # Hits without a store keep their segments: NULL matches NULL here.
    flags = segment_flags(t, window)
    same_order = ((rolled["match_date"] == flags["tran_date"]) & (rolled["order_id"] == flags["_order_id"])
                  & rolled["webstore_key"].eqNullSafe(flags["_webstore_key"]))
    staff = employee_orders(t, staff_window or window).withColumnRenamed("_order_id", "order_id")
    return (rolled.join(flags, same_order, "left").drop("tran_date", "_webstore_key", "_order_id")
            .join(staff, "order_id", "left")
            .select(*keys, *[c for c in rolled.columns if c not in keys],
                    *[f"flag_{s}" for s in config.ORDER_SEGMENTS], "employee_flg"))


def order_match_audit(matched: DataFrame) -> DataFrame:
    """One row: distinct order ids and the number of rows carrying each segment flag."""
    return matched.agg(F.count_distinct("order_id").alias("distinct_order_ids"),
                       F.count(F.lit(1)).alias("rows"),
                       *[F.count(f"flag_{s}").alias(f"flag_{s}_rows") for s in config.ORDER_SEGMENTS],
                       F.count("employee_flg").alias("employee_rows"))


def order_revenue_reconciliation(t: Tables, window: DateWindow) -> DataFrame:
    """Per date and store: demand and tracked revenue of matched orders, and what either side misses.

    Test orders are left out.  Pairs are summed per order first, so that an
    order's own amount counts once however many hits and visits it has.
    """
    orders = (_pairs(t, window).filter(F.col("status") != "test order")
              .groupBy("match_date", "webstore_key", "status", "order_id", "order_header_key")
              .agg(F.coalesce(F.max("order_dmd_amt"), F.lit(0)).alias("demand"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("tracked")))

    def count(status: str, differing: bool = False):
        rows = F.col("status") == status
        return F.count(F.when(rows & (F.col("demand") != F.col("tracked")) if differing else rows, F.lit(1)))

    def total(status: str, amount: str):
        return F.sum(F.when(F.col("status") == status, F.col(amount)).otherwise(0)).cast(MONEY)

    # One order key has one order number; orders the order system doesn't know have a number only.
    return orders.groupBy(F.col("match_date").alias("tran_date"), "webstore_key").agg(
        count("match").alias("matched_orders"), total("match", "demand").alias("demand_amt"), total("match", "tracked").alias("tracked_amt"),
        count("match", differing=True).alias("differing_orders"),
        count("clk missing").alias("untracked_orders"), total("clk missing", "demand").alias("untracked_amt"),
        count("ods missing").alias("unknown_orders"), total("ods missing", "tracked").alias("unknown_amt"))
