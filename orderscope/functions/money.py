"""Money expressions on decimal(18,2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money(c: Column) -> Column:
    return c.cast(MONEY)


def unit_cost(average: Column | str = "sku_average_cost", current: Column | str = "sku_current_cost") -> Column:
    """Average cost, else current cost."""
    return F.coalesce(F.col(average) if isinstance(average, str) else average,
                      F.col(current) if isinstance(current, str) else current)


def cost_of(units: Column, cost: Column) -> Column:
    """units x cost of one, in cents."""
    return (units.cast("decimal(20,0)") * cost).cast(MONEY)


def capped(value: Column, cap: Column) -> Column:
    """value, but no more than cap; NULL value stays NULL and a NULL cap leaves value as is."""
    return F.when(value > cap, cap).otherwise(value)


def prorate(amount: Column, part: Column, whole: Column) -> Column:
    """amount x part / whole rounded to cents (halves away from zero).

    The full amount when part equals whole, NULL when part or whole is 0.
    Multiplying before dividing keeps the exact decimal.
    """
    share = F.round(amount * part.cast("decimal(20,0)") / F.nullif(whole, F.lit(0)).cast("decimal(20,0)"), 2)
    return (F.when((part == 0) | (whole == 0), F.lit(None).cast(MONEY))
            .when(part == whole, amount)
            .otherwise(share.cast(MONEY)))
