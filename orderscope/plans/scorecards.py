"""Weekly and monthly delivery scorecards per carrier and fulfilment channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions import dates as D
from orderscope.plans.delivery import ship_rows
from orderscope.sources.tables import Tables

# Relative rank accuracy of the approximate percentiles: 1 / 10,000 of the group size.
PERCENTILE_ACCURACY = 10_000


def carrier_otd_scorecard(t: Tables) -> DataFrame:
    """Per carrier and ship week: parcels shipped, delivered, delivered on time against
    the earliest line promise, and mean transit days."""
    pairs = ship_rows(t).select("order_delivery_key", "order_sku_key").distinct()
    promise = (pairs.join(t.order_line.select("order_sku_key", "promise_date"), "order_sku_key", "left")
               .groupBy("order_delivery_key").agg(F.min("promise_date").alias("promise_date")))
    parcels = (t.parcel.filter((F.col("order_delivery_key") != -1) & F.col("actual_shipped_date").isNotNull())
               .select("order_delivery_key", "carrier_code", "delivery_status", "actual_shipped_date",
                       "local_delivery_date")
               .join(promise, "order_delivery_key"))
    delivered = (F.col("delivery_status") == "Delivered") & F.col("local_delivery_date").isNotNull()
    on_time = delivered & F.col("promise_date").isNotNull() & (F.col("local_delivery_date") <= F.col("promise_date"))
    transit = F.datediff("local_delivery_date", "actual_shipped_date")
    return (parcels.groupBy("carrier_code", D.week_start("actual_shipped_date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("shipped"),
                 F.count(F.when(delivered, F.lit(1))).alias("delivered"),
                 F.count(F.when(on_time, F.lit(1))).alias("on_time"),
                 F.avg(F.when(delivered, transit)).cast("double").alias("mean_transit_days")))


def lead_time_quantiles_approx(t: Tables, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of ship-to-delivery days per channel and
    ship month, from mergeable quantile sketches (no sort of the whole group)."""
    channels = (ship_rows(t).select("order_delivery_key", "order_fulfill_key").distinct()
                .join(t.fulfillment.select("order_fulfill_key", "fulfill_channel"), "order_fulfill_key")
                .select("order_delivery_key", "fulfill_channel").distinct())
    parcels = (t.parcel.filter((F.col("order_delivery_key") != -1) & F.col("actual_shipped_date").isNotNull()
                               & F.col("local_delivery_date").isNotNull())
               .select("order_delivery_key", "actual_shipped_date",
                       F.datediff("local_delivery_date", "actual_shipped_date").alias("days")))
    j = channels.join(parcels, "order_delivery_key")
    return (j.groupBy("fulfill_channel", D.month_start("actual_shipped_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("parcels"),
                 F.percentile_approx("days", 0.5, accuracy).cast("int").alias("p50_days"),
                 F.percentile_approx("days", 0.9, accuracy).cast("int").alias("p90_days")))
