"""Margin monitoring: the catalog per banner, watchlists and alerts, and customers
affected by order lines sold below cost in the vendor-direct channel."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope import config
from orderscope.config import DateWindow
from orderscope.functions import dates as D
from orderscope.functions.money import MONEY
from orderscope.operators.reshape import pivot_renamed, unpivot_groups
from orderscope.operators.runs import with_positions, with_runs
from orderscope.sources.tables import Tables, snapshot_day

# Per-banner measures of the catalog snapshot and their types.
BANNER_MEASURES = {
    "banner_flag": "string",
    "clearance_type_flag": "string",
    "current_margin": MONEY,
    "web_eligibility": "string",
    "web_price": MONEY,
}
PRODUCT_ATTRIBUTES = ("product_number", "primary_vendor_number", "primary_vendor_name", "division", "department",
                      "style_desc", "color_desc", "size_code_desc", "primary_upc")
# Display labels of the banners in the watchlist; other banners read 'NONE'.
BANNER_LABELS = {6: "B6", 2: "B2", 7: "B7"}


def _banner_groups(banners) -> dict:
    groups = {}
    for b in banners:
        groups[b] = {
            "banner_flag": f"b{b}_flag",
            "clearance_type_flag": f"b{b}_clearance_type_flag",
            "current_margin": f"b{b}_current_margin",
            "web_eligibility": f"b{b}_web_eligibility" if b in config.WEB_BANNERS else None,
            "web_price": f"b{b}_web_price" if b in config.WEB_BANNERS else None,
        }
    return groups


def catalog_by_banner(t: Tables, day: dt.date | None, banners=config.BANNERS, extra=()) -> DataFrame:
    """One snapshot day (None: all) as one row per (product, banner); a banner with no values is skipped."""
    days = t.catalog_snapshot if day is None else snapshot_day(t.catalog_snapshot, day)
    snap = days.dropDuplicates(["inv_date", "product_id"])
    return unpivot_groups(snap, ["inv_date", "product_id", *extra], "banner_key", _banner_groups(banners),
                          BANNER_MEASURES).withColumn("banner_key", F.col("banner_key").cast("long"))


def watchlist_days(t: Tables, day: dt.date | None = None, banners=config.WEB_BANNERS) -> DataFrame:
    """Vendor- and web-eligible products selling at a loss or on clearance on each catalog day, or on ``day`` only."""
    rows = catalog_by_banner(t, day, banners, extra=("vdc_sku_eligible_flg", *PRODUCT_ATTRIBUTES))
    keep = ((F.col("vdc_sku_eligible_flg") == "Y") & (F.col("web_eligibility") == "Y")
            & ((F.col("current_margin") < 0) | (F.col("clearance_type_flag") == "Y")))
    label = F.lit("NONE")
    for b, name in reversed(list(BANNER_LABELS.items())):
        label = F.when(F.col("banner_key") == b, F.lit(name)).otherwise(label)
    return rows.filter(keep).select(
        "inv_date", "product_id", "product_number", "banner_key", label.alias("banner_label"), "current_margin", "clearance_type_flag",
        F.when(F.col("current_margin") < 0, 1).otherwise(0).cast("long").alias("negative_margin"), *PRODUCT_ATTRIBUTES[1:])


def margin_watchlist(t: Tables, as_of: dt.date, banners=config.WEB_BANNERS) -> DataFrame:
    """Yesterday's watchlist (see ``watchlist_days``)."""
    return watchlist_days(t, as_of - dt.timedelta(days=1), banners).drop("inv_date").orderBy("product_number")


def margin_alerts(t: Tables, day: dt.date, banners=config.WEB_BANNERS) -> DataFrame:
    """Catalog rows with a negative margin, or on clearance where the banner flag is set."""
    rows = catalog_by_banner(t, day, banners)
    keep = (F.col("current_margin") < 0) | ((F.col("clearance_type_flag") == "Y") & (F.col("banner_flag") == "Y"))
    return rows.filter(keep).select("inv_date", "product_id", "banner_key", "banner_flag", "clearance_type_flag",
                                    "current_margin")


def margin_loss_spells(t: Tables, banners=config.BANNERS) -> DataFrame:
    """Unbroken runs of catalog days on which a product sold at a loss for a banner.

    A day on which the product is missing from the catalog ends a run; a day on
    which there was no catalog at all doesn't.  ``still_open`` marks runs that
    last to the latest catalog.  Only loss-making rows are shuffled.
    """
    margins = [F.struct(F.lit(b).cast("long").alias("webstore_key"), F.col(f"b{b}_current_margin").alias("margin"))
               for b in banners]
    catalog = with_positions(t.catalog_snapshot, "inv_date", "day_number", "last_day")
    losses = (catalog.select("inv_date", "product_id", "day_number", "last_day", F.inline(F.array(*margins)))
              .filter(F.col("margin") < 0))
    keys = ["webstore_key", "product_id"]
    first, last = F.min("day_number"), F.max("day_number")
    return (with_runs(losses, keys, "day_number", "run").groupBy(*keys, "run")
            .agg(F.min("inv_date").alias("loss_start"), F.max("inv_date").alias("loss_end"),
                 (last - first + 1).cast("long").alias("loss_days"), F.min("margin").alias("worst_margin"),
                 (last == F.max("last_day")).cast("long").alias("still_open"))
            .drop("run"))


def negative_margin_lines(t: Tables, window: DateWindow) -> DataFrame:
    """Lines sold below cost, under the 'designated' basis (designated VDC) and the
    'fulfilled' basis (shipped by a VDC fulfilment); a line can appear under both."""
    margin = (F.col("orig_tot_extended_amt") - F.col("orig_tot_cost_amt")).cast(MONEY)
    lines = (t.order_line.filter(window.contains("order_date"))
             .select("order_sku_key", "order_header_key", "order_date", "webstore_key", "product_id",
                     "designated_ff_channel", margin.alias("margin"))
             .filter(F.col("margin") < 0))
    custs = t.order_header.select("order_header_key", "web_cust_num")
    lines = lines.join(custs, "order_header_key", "left")
    cols = ["order_sku_key", "order_date", "webstore_key", "product_id", "web_cust_num", "margin"]
    designated = (lines.filter(F.col("designated_ff_channel") == config.VENDOR_CHANNEL)
                  .select(F.lit("designated").alias("basis"), *cols))
    vdc_ship = (t.line_txn.filter(F.col("txn_type") == "SHIP").select("order_sku_key", "order_fulfill_key")
                .join(t.fulfillment.filter(F.col("fulfill_channel") == config.VENDOR_CHANNEL)
                      .select("order_fulfill_key"), "order_fulfill_key", "left_semi")
                .select("order_sku_key"))
    fulfilled = (lines.join(vdc_ship, "order_sku_key", "left_semi")
                 .select(F.lit("fulfilled").alias("basis"), *cols))
    return designated.unionByName(fulfilled)


def _lines(t: Tables, window: DateWindow, basis: str) -> DataFrame:
    return negative_margin_lines(t, window).filter(F.col("basis") == basis)


def _period_counts(t: Tables, window: DateWindow, products: Sequence[int] | None, *, null_when_empty: bool) -> DataFrame:
    """Distinct customers per (store, product, margin) on the last day, per fiscal
    quarter and over the window.

    Lines are first reduced to one row per customer with period flags, so each
    distinct count becomes a plain count and the shuffle carries one row per
    (group, customer) instead of one per line.
    """
    year_start = config.fiscal_start(window.start)
    q = D.fiscal_quarter("order_date", year_start)
    periods = {"day": F.col("order_date") == F.lit(window.end)}
    for i, name in enumerate(config.QUARTER_NAMES, start=1):
        periods[f"q{i}"] = q == name
    keys = ["webstore_key", "product_id", "margin"]
    lines = _lines(t, window, "designated")
    if products is not None:
        lines = lines.filter(F.col("product_id").isin(list(products)))
    per_customer = (lines.groupBy(*keys, "web_cust_num")
                    .agg(*[F.max(c.cast("int")).alias(f"in_{p}") for p, c in periods.items()]))
    cust = F.col("web_cust_num")
    aggs = []
    for p in periods:
        n = F.count(F.when(F.col(f"in_{p}") == 1, cust))
        if null_when_empty:
            n = F.when(F.max(f"in_{p}") == 1, n)
        aggs.append(n.alias(f"{p}_customers"))
    aggs.append(F.count(cust).alias("window_customers"))
    return per_customer.groupBy(*keys).agg(*aggs).orderBy(*keys)


def negative_margin_impact(t: Tables, window: DateWindow, products: Sequence[int] | None = None) -> DataFrame:
    """Customers hit by loss-making VDC-designated lines: last day, quarters, window (0 when none).

    ``products`` restricts the report to these product ids.
    """
    return _period_counts(t, window, products, null_when_empty=False)


def negative_margin_history(t: Tables, window: DateWindow, products: Sequence[int] | None = None) -> DataFrame:
    """As ``negative_margin_impact``, but a period without lines is NULL."""
    return _period_counts(t, window, products, null_when_empty=True)


def negative_margin_daily(t: Tables, window: DateWindow) -> DataFrame:
    """(store, day, product, margin) where VDC-fulfilled lines lost money for more than one customer."""
    return (_lines(t, window, "fulfilled")
            .groupBy("webstore_key", "order_date", "product_id", "margin")
            .agg(F.count_distinct("web_cust_num").alias("customers"))
            .filter(F.col("customers") > 1)
            .orderBy("webstore_key", "order_date", "product_id"))


def negative_margin_quarter_pivot(t: Tables, window: DateWindow) -> DataFrame:
    """Per (store, day, product): customers hit by VDC-fulfilled losses (summed over
    margins) and the worst margin, in the column of the day's fiscal quarter."""
    year_start = config.fiscal_start(window.start)
    per_margin = (_lines(t, window, "fulfilled")
                  .groupBy("webstore_key", "order_date", "product_id", "margin")
                  .agg(F.count_distinct("web_cust_num").alias("customers"))
                  .withColumn("quarter", D.fiscal_quarter("order_date", year_start)))
    grouped = per_margin.groupBy("webstore_key", "order_date", "product_id")
    p = pivot_renamed(grouped, "quarter", config.QUARTER_NAMES,
                      {"customers": F.sum("customers"), "min_margin": F.min("margin")})
    cols = []
    for i, name in enumerate(config.QUARTER_NAMES, start=1):
        cols += [F.col(f"customers_{name.lower()}").cast("long").alias(f"q{i}_customers"),
                 F.col(f"min_margin_{name.lower()}").alias(f"q{i}_min_margin")]
    return p.select("webstore_key", "order_date", "product_id", *cols).orderBy("webstore_key", "order_date",
                                                                               "product_id")


# Datasketches HLL size: 2^12 buckets, about 1.6% relative standard error; small
# sets are kept as exact coupon lists.
HLL_LG_K = 12


def approx_negative_margin_customers(t: Tables, window: DateWindow, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct customers per (store, product) for very long histories.

    Uses mergeable HLL sketches, so the shuffle carries one small sketch per
    group and partition instead of every distinct customer.
    """
    return (_lines(t, window, "designated")
            .groupBy("webstore_key", "product_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("web_cust_num", lg_k)).alias("approx_customers")))


def negative_margin_history_fulfilled(t: Tables, window: DateWindow, day: dt.date) -> DataFrame:
    """Today's loss-making or clearance catalog rows (all banners) with the number of
    VDC-fulfilled loss-making lines of that product and store per margin: on the
    last day, per fiscal quarter and over the window.  One row per catalog row and
    historical margin; a catalog row without such lines keeps NULL counts."""
    catalog = (catalog_by_banner(t, day, config.BANNERS)
               .filter((F.col("current_margin") < 0) | (F.col("clearance_type_flag") == "Y"))
               .select("inv_date", "product_id", F.col("banner_key").alias("webstore_key"), "banner_flag",
                       "clearance_type_flag", "current_margin"))
    year_start = config.fiscal_start(window.start)
    q = D.fiscal_quarter("order_date", year_start)
    counts = (_lines(t, window, "fulfilled")
              .groupBy("webstore_key", "product_id", F.col("margin").alias("line_margin"))
              .agg(F.count(F.when(F.col("order_date") == F.lit(window.end), 1)).alias("day_lines"),
                   *[F.count(F.when(q == name, 1)).alias(f"q{i}_lines")
                     for i, name in enumerate(config.QUARTER_NAMES, start=1)],
                   F.count(F.lit(1)).alias("window_lines")))
    return catalog.join(counts, ["webstore_key", "product_id"], "left")
