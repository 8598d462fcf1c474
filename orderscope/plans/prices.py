"""Order lines against the catalog price in force when they were ordered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope import config
from orderscope.functions.money import MONEY
from orderscope.operators.asof import join_latest
from orderscope.sources.tables import Tables


def of_store(column: str, banners: Sequence[int]) -> Column:
    """The catalog column of the row's store, e.g. ``b6_web_price`` for store 6; NULL for other stores."""
    value = F.lit(None)
    for banner in banners:
        value = F.when(F.col("webstore_key") == banner, F.col(f"b{banner}_{column}")).otherwise(value)
    return value


def order_price_check(t: Tables) -> DataFrame:
    """Every order line with the site price and listed margin of its day, and what it was charged above or below.

    The price comes from the product's latest catalog row on or before the
    order day.  That row may have none; then no older one fills in.
    """
    listed = [*[f"b{b}_web_price" for b in config.WEB_BANNERS], *[f"b{b}_current_margin" for b in config.BANNERS]]
    lines = t.order_line.select("order_sku_key", "order_date", "webstore_key", "product_id", "orig_tot_units",
                                "orig_tot_extended_amt")
    priced = (join_latest(lines, t.catalog_snapshot, ["product_id"], "order_date", "inv_date", listed)
              .withColumn("site_price", of_store("web_price", config.WEB_BANNERS))
              .withColumn("listed_margin", of_store("current_margin", config.BANNERS)))
    charged = F.col("orig_tot_extended_amt") - F.col("site_price") * F.col("orig_tot_units").cast("decimal(18,0)")
    difference = F.col("difference_amt")
    return (priced.withColumn("difference_amt", charged.cast(MONEY))
            .select("order_sku_key", "order_date", "webstore_key", "product_id", F.col("inv_date").alias("price_date"),
                    F.datediff("order_date", "inv_date").alias("price_age_days"), "site_price", "listed_margin",
                    "difference_amt",
                    F.when(difference > 0, "above").when(difference < 0, "below").when(difference == 0, "equal")
                    .otherwise("no price").alias("price_check"),
                    (F.col("listed_margin") < 0).cast("long").alias("known_loss")))
