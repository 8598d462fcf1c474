"""On-time delivery: the executive summary, package-level measures and the package fact.

Grain vocabulary: a *line* is one ordered SKU, a *fulfilment* is the work sent
to one location or vendor, a *parcel* is one delivery.  The SHIP rows of the
line ledger link the four.  Aggregates that only take MIN or MAX read the
ledger as it is, since delivered copies of a row cannot change them; sums read
one row per ``txn_id``.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope import config
from orderscope.config import DateWindow
from orderscope.functions import dates as D
from orderscope.functions.money import MONEY
from orderscope.operators.dedup import one_per_key
from orderscope.sources.tables import Tables


# ---------------------------------------------------------------- ledger views

def ship_rows(t: Tables, *, distinct: bool = False) -> DataFrame:
    """SHIP rows of the ledger that belong to a real parcel (not the -1 placeholder)."""
    df = t.line_txn.filter((F.col("txn_type") == "SHIP") & (F.col("order_delivery_key") != -1))
    return one_per_key(df, ["txn_id"]) if distinct else df


def shipped_lines(t: Tables, window: DateWindow, channels=config.SHIP_CHANNELS,
                  orders: DataFrame | None = None) -> DataFrame:
    """SHIP ledger rows with their line, order, parcel and fulfilment: line ordered in
    the window, fulfilment channel listed, parcel not the placeholder.

    ``orders`` replaces the order table (for example pre-filtered or enriched
    per order).  The parcel join comes last, so aggregates keyed by parcel
    reuse its partitioning.
    """
    lines = t.order_line.filter(window.contains("order_date"))
    ful = t.fulfillment.filter(F.col("fulfill_channel").isin(*channels))
    parcels = t.parcel.filter(F.col("order_delivery_key") != -1)
    ledger = ship_rows(t).select("txn_id", "order_sku_key", "order_header_key", "order_delivery_key",
                                 "order_fulfill_key", "txn_date", "units", "amount", "unit_cost")
    orders = (t.order_header if orders is None else orders).drop("webstore_key", "order_date", "order_date_key")
    return (ledger.join(lines.drop("order_header_key", "web_ord_num"), "order_sku_key")
            .join(orders, "order_header_key")
            .join(ful.drop("order_header_key"), "order_fulfill_key")
            .join(parcels, "order_delivery_key"))


def first_allocation_date(t: Tables) -> DataFrame:
    """Earliest allocation date and time of each line over all history."""
    return (t.line_txn.filter(F.col("txn_type") == "ALLOC")
            .groupBy("order_sku_key")
            .agg(F.min("txn_date").alias("first_alloc_date"), F.min("txn_dttm").alias("first_alloc_dttm")))


def carrier_pickup_dates(t: Tables) -> DataFrame:
    """Pickup per parcel: earliest trusted-carrier 'Picked up' scan with an order number,
    else the origin scan date."""
    pickups = (t.tracking_event
               .filter((F.col("feed") == "CARRIER") & (F.col("status_description") == config.PICKUP_STATUS)
                       & F.col("order_number").isNotNull())
               .groupBy("tracking_number").agg(F.min("event_dttm").alias("carrier_pickup_dttm")))
    parcels = t.parcel.filter(F.col("order_delivery_key") != -1).select(
        "order_delivery_key", "tracking_number", "carrier_code", "local_origin_scan_date")
    # The carrier test sits in the join condition: other carriers keep their row, without a pickup.
    cond = ((parcels["tracking_number"] == pickups["tracking_number"])
            & parcels["carrier_code"].isin(*config.PICKUP_CARRIERS))
    joined = parcels.join(pickups, cond, "left")
    return joined.select(
        parcels["order_delivery_key"],
        F.col("carrier_pickup_dttm"),
        F.coalesce(D.as_date("carrier_pickup_dttm"), F.col("local_origin_scan_date")).alias("pickup_date"),
        F.col("carrier_pickup_dttm").isNull().cast("long").alias("pickup_missing"),
    )


def partner_delivery_override(t: Tables) -> DataFrame:
    """Parcel delivery status and date after applying the partner's DELIVERED feed."""
    return partner_deliveries(t).drop("partner_dttm")


def partner_deliveries(t: Tables) -> DataFrame:
    """The override of each parcel, with the time that the feed gives.

    A feed row confirms a parcel when tracking number, upper-cased carrier and
    order number all match; it forces status D and only fills a missing date.
    """
    shipped = ship_rows(t).select("order_delivery_key", "order_header_key").distinct()
    orders = t.order_header.select("order_header_key", F.col("web_ord_num").cast("string").alias("order_number"))
    parcels = (t.parcel.filter(F.col("order_delivery_key") != -1)
               .join(shipped.select("order_delivery_key").distinct(), "order_delivery_key", "left_semi"))
    feed = (t.tracking_event
            .filter((F.col("feed") == "PARTNER") & (F.col("status_description") == "DELIVERED"))
            .select("tracking_number", F.upper("actual_carrier").alias("carrier_code"), "order_number",
                    "event_dttm"))
    matches = (parcels.select("order_delivery_key", "tracking_number", "carrier_code")
               .join(shipped.join(orders, "order_header_key"), "order_delivery_key")
               .join(feed, ["tracking_number", "carrier_code", "order_number"])
               .groupBy("order_delivery_key").agg(F.min("event_dttm").alias("partner_dttm")))
    j = parcels.join(matches, "order_delivery_key", "left")
    hit = F.col("partner_dttm").isNotNull()
    return j.select(
        "order_delivery_key",
        F.when(hit, F.lit("D")).otherwise(F.col("delivery_status_cd")).alias("delivery_status_cd"),
        F.when(hit, F.lit("Delivered")).otherwise(F.col("delivery_status")).alias("delivery_status"),
        F.when(hit, F.coalesce("local_delivery_date", D.as_date("partner_dttm")))
         .otherwise(F.col("local_delivery_date")).alias("local_delivery_date"),
        hit.cast("long").alias("partner_confirmed"), "partner_dttm",
    )


def promise_context(t: Tables, window: DateWindow) -> DataFrame:
    """Promise shown for each purchased SKU: MAX shown marker and calendar offset
    per (date, order, SKU, store)."""
    return (t.site_hit
            .filter(window.contains("tran_date") & F.col("_order_id").isNotNull() & F.col("_sku").isNotNull()
                    & F.col("shown_promise_date").isNotNull())
            .groupBy("tran_date", "_order_id", "_sku", "_webstore_key")
            .agg(F.max("sa_shown").alias("sa_shown"), F.max("calendar_offset").alias("calendar_offset")))


# ------------------------------------------------------- package-level measures

def range_columns(promise: str = "promise_date", start: str = "start_promise_date",
                   range_type: str = "range_type", delivered: str = "local_delivery_date") -> dict:
    """Promise-range aware delivery class and 1/0 on-time counters."""
    p, s, d = F.col(promise), F.col(start), F.col(delivered)
    lo = F.when(F.col(range_type) == "range", s).otherwise(p)
    cls = (F.when((lo <= d) & (d <= p), F.lit("Truly On-Time"))
           .when(d < lo, F.lit("Truly Early"))
           .when(d > p, F.lit("Truly Late")))

    def flag(c):
        return F.when(c, F.lit(1)).otherwise(F.lit(0)).cast("long")

    return {
        "delivery_class": cls,
        "on_time": flag(d <= p),
        "early": flag(d < p),
        "late": flag(d > p),
        "range_on_time": flag((lo <= d) & (d <= p)),
        "range_early": flag(d < lo),
    }


def _parcel_fulfil_lines(t: Tables) -> DataFrame:
    """(parcel, fulfilment) pairs of SHIP rows with their lines' promise dates."""
    pairs = ship_rows(t).select("order_delivery_key", "order_fulfill_key", "order_sku_key").distinct()
    lines = t.order_line.select("order_sku_key", "order_date", "promise_date", "start_promise_date")
    return pairs.join(lines, "order_sku_key", "left")


def _promise_rollup(lines: DataFrame) -> DataFrame:
    g = lines.groupBy("order_delivery_key", "order_fulfill_key").agg(
        F.min("promise_date").alias("promise_date"),
        F.min("start_promise_date").alias("raw_start_promise_date"),
        F.max(F.col("start_promise_date").isNull().cast("int")).alias("_any_open"),
        F.min("order_date").alias("order_date"),
    )
    range_type = F.when(F.col("_any_open") == 1, F.lit("no-range")).otherwise(F.lit("range"))
    return (g.withColumn("range_type", range_type)
             .withColumn("start_promise_date",
                         F.when(F.col("range_type") == "range", F.col("raw_start_promise_date")))
             .drop("_any_open"))


def package_delivery_class(t: Tables) -> DataFrame:
    """Delivery class and on-time counters per shipped (parcel, fulfilment)."""
    g = _promise_rollup(_parcel_fulfil_lines(t))
    parcels = t.parcel.select("order_delivery_key", "local_delivery_date")
    j = g.join(parcels, "order_delivery_key", "left")
    rc = range_columns()
    return j.select("order_delivery_key", "order_fulfill_key", "promise_date", "start_promise_date",
                    "range_type", *[c.alias(n) for n, c in rc.items()])


def delivery_speed_buckets(t: Tables) -> DataFrame:
    """Cumulative delivered-within-1/2/3-days flags per shipped (parcel, order).

    The gap is signed and ignores delivery status, so a delivery dated before
    the order counts as fast.
    """
    pairs = ship_rows(t).select("order_delivery_key", "order_header_key", "order_sku_key").distinct()
    lines = t.order_line.select("order_sku_key", "order_date")
    g = (pairs.join(lines, "order_sku_key", "left")
         .groupBy("order_delivery_key", "order_header_key").agg(F.min("order_date").alias("order_date")))
    j = g.join(t.parcel.select("order_delivery_key", "local_delivery_date"), "order_delivery_key", "left")
    gap = F.datediff("local_delivery_date", "order_date")
    out = j.select("order_delivery_key", "order_header_key", "order_date", gap.alias("gap_days"))
    for n in (1, 2, 3):
        out = out.withColumn(f"delivered_{n}_days",
                             F.when(F.col("gap_days") <= n, F.lit(1)).otherwise(F.lit(0)).cast("long"))
    return out


def _milestones(t: Tables) -> DataFrame:
    """Per shipped (parcel, fulfilment): every milestone date the lead times use."""
    pairs = ship_rows(t).select("order_delivery_key", "order_fulfill_key", "order_sku_key",
                                "order_header_key").distinct()
    lines = t.order_line.select("order_sku_key", "order_date", "promise_date", "start_promise_date")
    orders = t.order_header.select("order_header_key", "order_placed_dttm")
    per_pair = (pairs.join(lines, "order_sku_key", "left")
                .join(orders, "order_header_key", "left")
                .join(first_allocation_date(t), "order_sku_key", "left")
                .groupBy("order_delivery_key", "order_fulfill_key")
                .agg(F.min("order_date").alias("order_date"),
                     F.min("promise_date").alias("promise_date"),
                     F.min("start_promise_date").alias("start_promise_date"),
                     F.min("order_placed_dttm").alias("click_dttm"),
                     F.min("first_alloc_date").alias("alloc_date")))
    fulfil = t.fulfillment.select("order_fulfill_key", "distribution_create_dttm")
    parcels = t.parcel.select("order_delivery_key", "actual_shipped_date", "local_delivery_date")
    return (per_pair.join(fulfil, "order_fulfill_key", "left")
            .join(parcels, "order_delivery_key", "left")
            .join(carrier_pickup_dates(t), "order_delivery_key", "left"))


# (output name, earlier milestone, later milestone) of the calendar-day lead times.
LEAD_TIME_GAPS = (
    ("order_to_promise_days", "order_date", "promise_date"),
    ("order_to_start_promise_days", "order_date", "start_promise_date"),
    ("order_to_delivery_days", "order_date", "local_delivery_date"),
    ("order_to_pickup_days", "order_date", "pickup_date"),
    ("click_to_alloc_days", "click_dttm", "alloc_date"),
    ("click_to_ship_days", "click_dttm", "actual_shipped_date"),
    ("click_to_delivery_days", "click_dttm", "local_delivery_date"),
    ("alloc_to_create_days", "alloc_date", "distribution_create_dttm"),
    ("create_to_ship_days", "distribution_create_dttm", "actual_shipped_date"),
    ("create_to_delivery_days", "distribution_create_dttm", "local_delivery_date"),
    ("ship_to_pickup_days", "actual_shipped_date", "pickup_date"),
    ("ship_to_delivery_days", "actual_shipped_date", "local_delivery_date"),
    ("pickup_to_delivery_days", "pickup_date", "local_delivery_date"),
    ("promise_to_delivery_days", "promise_date", "local_delivery_date"),
)

# (output name, earlier milestone, later milestone) of the business-day lead times.
BUSINESS_DAY_GAPS = (
    ("click_to_alloc_bdays", "click_dttm", "alloc_date"),
    ("click_to_ship_bdays", "click_dttm", "actual_shipped_date"),
    ("click_to_delivery_bdays", "click_dttm", "local_delivery_date"),
    ("alloc_to_create_bdays", "alloc_date", "distribution_create_dttm"),
    ("create_to_ship_bdays", "distribution_create_dttm", "actual_shipped_date"),
    ("ship_to_pickup_bdays", "actual_shipped_date", "pickup_date"),
    ("pickup_to_delivery_bdays", "pickup_date", "local_delivery_date"),
)


def lead_time_columns(exclude: tuple[str, ...] = ()) -> list:
    cols = [D.abs_days(a, b).alias(n) for n, a, b in LEAD_TIME_GAPS if n not in exclude]
    cols.append(F.abs(D.minutes_between("click_dttm", "distribution_create_dttm")).alias("click_to_create_minutes"))
    return cols


def business_lead_time_columns() -> list:
    return [D.business_days_between(a, b).alias(n) for n, a, b in BUSINESS_DAY_GAPS]


def package_lead_times(t: Tables) -> DataFrame:
    """Absolute calendar-day gaps between milestones per shipped (parcel, fulfilment)."""
    return _milestones(t).select("order_delivery_key", "order_fulfill_key", *lead_time_columns())


def business_lead_times(t: Tables) -> DataFrame:
    """Business-day gaps between milestones per shipped (parcel, fulfilment)."""
    return _milestones(t).select("order_delivery_key", "order_fulfill_key", *business_lead_time_columns())


def missing_milestones(t: Tables) -> DataFrame:
    """1/0 data-quality counters for missing promise, start promise, pickup, delivery
    and estimated ship dates per shipped (parcel, fulfilment)."""
    base = _parcel_fulfil_lines(t)
    est = (t.line_txn.filter(F.col("txn_type") == "ALLOC")
           .groupBy("order_sku_key", "order_fulfill_key")
           .agg(F.min("estimated_ship_dttm").alias("est_ship_dttm")))
    g = (base.join(est, ["order_sku_key", "order_fulfill_key"], "left")
         .groupBy("order_delivery_key", "order_fulfill_key")
         .agg(F.min("promise_date").alias("promise_date"),
              F.min("start_promise_date").alias("start_promise_date"),
              F.min("est_ship_dttm").alias("est_ship_dttm")))
    parcels = t.parcel.select("order_delivery_key", "local_delivery_date")
    pick = carrier_pickup_dates(t).select("order_delivery_key", "carrier_pickup_dttm")
    j = g.join(parcels, "order_delivery_key", "left").join(pick, "order_delivery_key", "left")

    def missing(c):
        return F.col(c).isNull().cast("long")

    return j.select("order_delivery_key", "order_fulfill_key",
                    missing("promise_date").alias("missing_promise"),
                    missing("start_promise_date").alias("missing_start_promise"),
                    missing("carrier_pickup_dttm").alias("missing_pickup"),
                    missing("local_delivery_date").alias("missing_delivery"),
                    missing("est_ship_dttm").alias("missing_est_ship"))


def address_type_expr(po_box: str = "po_box_cd", state: str = "ship_state"):
    """PO-box code wins; then Alaska, Hawaii, Regular by state; NULL state is 'N/A'."""
    s = F.col(state)
    return (F.when(F.col(po_box).isin(*config.PO_BOX_CODES), F.col(po_box))
            .when(s == "AK", F.lit("Alaska"))
            .when(s == "HI", F.lit("Hawaii"))
            .when(s.isNotNull(), F.lit("Regular"))
            .otherwise(F.lit("N/A")))


def address_type(t: Tables) -> DataFrame:
    """Ship-to address class per (line, fulfilment) linked by the ledger."""
    pairs = (t.line_txn.filter(F.col("order_fulfill_key").isNotNull())
             .select("order_sku_key", "order_fulfill_key").distinct())
    j = (pairs.join(t.order_line.select("order_sku_key", "po_box_cd"), "order_sku_key", "left")
         .join(t.fulfillment.select("order_fulfill_key", "ship_state"), "order_fulfill_key", "left"))
    return j.select("order_sku_key", "order_fulfill_key", address_type_expr().alias("address_type"))


def line_flag_columns() -> dict:
    """1/0 per line: special order, hot market, presale, clearance."""
    def flag(c):
        return F.when(c, F.lit(1)).otherwise(F.lit(0)).cast("long")

    return {
        "special_order": flag(F.col("web_special_order_flg") == "Y"),
        "hot_market": flag(F.col("hot_market_flg") == "Y"),
        "presale": flag(F.col("presale_flg") == "Y"),
        "clearance": flag(F.col("clearance_type_key").isin(*config.CLEARANCE_TYPES)),
    }


def package_flags(t: Tables) -> DataFrame:
    """A parcel is special-order, hot-market, presale or clearance if any of its lines is."""
    pairs = ship_rows(t).select("order_delivery_key", "order_sku_key").distinct()
    lines = t.order_line.select("order_sku_key", *[c.alias(n) for n, c in line_flag_columns().items()])
    j = pairs.join(lines, "order_sku_key", "left")
    return j.groupBy("order_delivery_key").agg(
        *[F.coalesce(F.max(n), F.lit(0)).cast("long").alias(n) for n in line_flag_columns()])


def split_shipments(t: Tables, window: DateWindow) -> DataFrame:
    """Distinct parcels per order among its reportable shipments; 'Y' when more than one."""
    lines = t.order_line.filter(window.contains("order_date")).select("order_sku_key")
    ful = t.fulfillment.filter(F.col("fulfill_channel").isin(*config.SHIP_CHANNELS)).select("order_fulfill_key")
    rows = (ship_rows(t).select("order_header_key", "order_delivery_key", "order_sku_key", "order_fulfill_key")
            .join(lines, "order_sku_key", "left_semi").join(ful, "order_fulfill_key", "left_semi"))
    g = rows.groupBy("order_header_key").agg(F.count_distinct("order_delivery_key").alias("package_count"))
    return g.withColumn("split_shipment", F.when(F.col("package_count") > 1, "Y").otherwise("N"))


def package_margin(t: Tables, cost_units: str = "ordered") -> DataFrame:
    """Units, revenue, cost and margin per parcel.

    By default each line is costed at its full ordered units, so a line split
    over two parcels is costed in full in each; ``cost_units="shipped"`` costs
    the units the parcel carried instead.
    """
    per_line = (ship_rows(t, distinct=True)
                .groupBy("order_delivery_key", "order_sku_key")
                .agg(F.sum("units").alias("units"), F.sum("amount").alias("revenue"),
                     F.max("unit_cost").alias("unit_cost")))
    lines = t.order_line.select("order_sku_key", "orig_tot_units")
    basis = F.col("orig_tot_units") if cost_units == "ordered" else F.col("units")
    costed = (per_line.join(lines, "order_sku_key", "left")
              .withColumn("cost", F.round(F.col("unit_cost") * basis, 2).cast(MONEY)))
    g = costed.groupBy("order_delivery_key").agg(
        F.sum("units").alias("units"), F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("cost").cast(MONEY).alias("cost"))
    return g.withColumn("margin", (F.col("revenue") - F.col("cost")).cast(MONEY))


# ------------------------------------------------------------ executive summary

SUMMARY_KEYS = ("order_date", "webstore_key", "report_suite", "fulfill_channel", "parcel_zone",
                "shipping_definition", "service_level_desc", "carrier_code", "local_delivery_date",
                "presale_flg")


def otd_exec_summary(t: Tables, window: DateWindow) -> DataFrame:
    """Executive on-time delivery summary of demand parcels.

    A unit is a parcel of one order number within one report row; its promise
    is the earliest of its lines and its presale flag the greatest.  Counts
    and day totals are taken over units.
    """
    suites = (t.order_marketing.filter(F.col("order_header_key").isNotNull())
              .groupBy("order_header_key").agg(F.max("report_suite").alias("report_suite")))
    modes = t.shipping_mode.select("fulfillment_mode_key", "shipping_definition", "service_level_desc")
    orders = t.order_header.filter(F.col("demand_ind") == 1).join(suites, "order_header_key", "left")
    rows = shipped_lines(t, window, orders=orders).join(modes, "fulfillment_mode_key", "left")
    unit_keys = [*(c for c in SUMMARY_KEYS if c not in ("presale_flg", "local_delivery_date")),
                 "order_delivery_key", "delivery_status", "web_ord_num"]
    units = rows.groupBy(*unit_keys).agg(
        F.max("presale_flg").alias("presale_flg"),
        F.min("promise_date").alias("promise_date"),
        F.min(D.as_date("order_placed_dttm")).alias("click_date"),
        F.min("local_delivery_date").alias("local_delivery_date"))
    delivered = F.col("delivery_status") == "Delivered"
    with_promise = delivered & F.col("promise_date").isNotNull()
    gap = F.datediff("local_delivery_date", "order_date")

    def count_if(c):
        return F.sum(F.when(c, F.lit(1)).otherwise(F.lit(0))).cast("long")

    return units.groupBy(*SUMMARY_KEYS).agg(
        count_if(with_promise & (F.col("local_delivery_date") <= F.col("promise_date"))).alias("on_time_success"),
        count_if(delivered).alias("delivered_package_count"),
        count_if(with_promise).alias("delivered_package_count_promise_date"),
        F.sum(F.when(with_promise, D.abs_days("order_date", "promise_date")).otherwise(F.lit(0)))
         .cast("long").alias("order_date_to_promise_date_days"),
        F.sum(F.when(delivered, D.abs_days("click_date", "local_delivery_date")).otherwise(F.lit(0)))
         .cast("long").alias("click_to_deliver_days"),
        F.count_distinct("order_delivery_key").alias("total_packages"),
        count_if(gap <= 3).alias("delivered_3_days"),
        count_if(gap <= 2).alias("delivered_2_days"),
        count_if(gap <= 1).alias("delivered_1_days"),
    )


def otd_presale_channels(t: Tables, window: DateWindow) -> DataFrame:
    """Channel and presale flag of every executive summary row, repeats kept."""
    return otd_exec_summary(t, window).select("fulfill_channel", "presale_flg")


def shipped_parcels(t: Tables) -> DataFrame:
    """Distinct (order, line, parcel) of all shipments but store pickups, with the parcel's delivery date."""
    shipped = (t.line_txn.filter((F.col("txn_type") == "SHIP") & (F.col("order_delivery_key") != -1))
               .select("order_header_key", "order_sku_key", "order_delivery_key").distinct())
    return shipped.join(t.parcel.select("order_delivery_key", "local_delivery_date"), "order_delivery_key")


def shown_promise_accuracy(t: Tables) -> DataFrame:
    """Per order month and promise marker: shipped lines whose goods arrived by the date the site showed at purchase.

    The latest date shown counts, and the latest delivery of a line's parcels.
    """
    line = ["web_ord_num", "product_id", "webstore_key", "order_date"]
    shown = (t.site_hit.filter(F.col("shown_promise_date").isNotNull() & F.col("_order_id").isNotNull())
             .groupBy(*[F.col(hit).alias(name) for hit, name in zip(("_order_id", "_sku", "_webstore_key", "tran_date"), line)])
             .agg(F.max("shown_promise_date").alias("shown"), F.max("sa_shown").alias("sa_shown")))
    arrived = F.col("local_delivery_date")
    delivered = shipped_parcels(t).groupBy("order_sku_key").agg(
        F.when(F.count(arrived) == F.count(F.lit(1)), F.max(arrived)).alias("delivered"))
    rows = (t.order_line.select("order_sku_key", *line).join(shown, line).join(delivered, "order_sku_key")
            .withColumn("days_after", F.datediff("delivered", "shown")))
    kept = F.count(F.when(F.col("days_after") <= 0, F.lit(1)))
    return rows.groupBy(F.trunc("order_date", "month").alias("order_month"), "sa_shown").agg(
        F.count(F.lit(1)).alias("shipped_lines"), F.count("delivered").alias("delivered_lines"), kept.alias("kept_lines"),
        F.try_divide(kept, F.count("delivered")).alias("kept_share"), F.avg("days_after").alias("mean_days_after"))
