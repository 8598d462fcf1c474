"""Freight charges: same-day versus shipping freight and tips, per fulfilment and per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope import config
from orderscope.config import DateWindow
from orderscope.functions.money import MONEY
from orderscope.sources.tables import Tables


def _ship_via_label() -> F.Column:
    v = F.col("ship_via")
    out = None
    for code, label in config.SHIP_VIA_LABELS.items():
        out = F.when(v == code, F.lit(label)) if out is None else out.when(v == code, F.lit(label))
    return out.otherwise(F.lit(config.DEFAULT_SHIP_VIA_LABEL))


def freight_split(t: Tables) -> DataFrame:
    """Per fulfilment: same-day freight, other freight, tips and a ship-via label.

    Every charge row counts as given.  The label is the alphabetical minimum,
    so 'Pickup' beats 'Same Day' beats 'Standard'.
    """
    carrier = F.col("carrier_code")
    amt = F.col("ship_freight_amt")
    return t.freight_charge.groupBy("order_fulfill_key").agg(
        F.sum(F.when(carrier == config.SAME_DAY_CARRIER, amt)).cast(MONEY).alias("same_day_freight"),
        F.sum(F.when(carrier.isNotNull() & (carrier != config.SAME_DAY_CARRIER), amt))
         .cast(MONEY).alias("shipping_freight"),
        F.sum("delivery_tip_amt").cast(MONEY).alias("tips"),
        F.min(_ship_via_label()).alias("ship_via_label"))


def delivery_cost_by_line(t: Tables, window: DateWindow) -> DataFrame:
    """Freight and tips attributed to every line shipped in a fulfilment.

    The fulfilment's freight is aggregated first and joined once per linked
    (line, fulfilment) pair, so ledger rows cannot multiply it.
    """
    orders = t.order_header.filter(window.contains("order_date")).select("order_header_key", "order_date")
    pairs = (t.line_txn.filter(F.col("txn_type") == "SHIP")
             .select("order_sku_key", "order_fulfill_key", "order_header_key").distinct()
             .join(orders, "order_header_key")
             .select("order_sku_key", "order_fulfill_key", "order_date").distinct())
    freight = freight_split(t).drop("ship_via_label")
    return pairs.join(freight, "order_fulfill_key").select(
        "order_sku_key", "order_fulfill_key", "order_date", "same_day_freight", "shipping_freight", "tips")
