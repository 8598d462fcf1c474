"""Joining events to the latest earlier state of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest(events: DataFrame, states: DataFrame, keys: Sequence[str], event_day: str, state_day: str,
                columns: Sequence[str]) -> DataFrame:
    """``events``, each with ``state_day`` and ``columns`` of its key's latest state on or before its day.

    All of them come from that one state, NULLs included; without an earlier
    state they are NULL.  States that repeat a key and day must be copies.

    The state is looked up once per distinct key and day, not per event: the
    window over a key then holds at most two rows per day, however many events
    a hot key has.  The events join the result on equal keys and days, which
    Spark can split where one of them is frequent.
    """
    found = ["_found"]
    wanted = events.select(*keys, F.col(event_day).alias("_day")).where(F.col("_day").isNotNull()).distinct()
    known = states.select(*keys, F.col(state_day).alias("_day"), F.struct(state_day, *columns).alias("_state"))
    both = known.unionByName(wanted, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys).orderBy("_day", F.col("_state").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    looked_up = (both.select(*keys, "_day", "_state", F.last("_state", ignorenulls=True).over(so_far).alias("_found"))
                 .where(F.col("_state").isNull() & F.col("_found").isNotNull())
                 .select(*keys, F.col("_day").alias(event_day), *found))
    joined = events.join(looked_up, [*keys, event_day], "left")
    return joined.select(*[events[c] for c in events.columns], *[F.col(f"_found.{c}").alias(c) for c in (state_day, *columns)])
