"""Daily ledger totals kept current from the load times of the rows.

A run finds the transaction dates that newly loaded rows touch, however old
they are, and recomputes those dates only.  The load time it has reached is
remembered beside the table, so the next run starts there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.functions.money import MONEY
from orderscope.sources import sinks

TOTALS_SCHEMA = ("txn_date DATE, webstore_key BIGINT, txn_type STRING, transactions BIGINT, units BIGINT, "
                 "amount DECIMAL(18,2), last_load_dttm TIMESTAMP_NTZ, refreshed_run BIGINT")
RUNS_SCHEMA = "run BIGINT, loaded_before TIMESTAMP_NTZ, dates BIGINT"


def daily_totals(ledger: DataFrame) -> DataFrame:
    """Transactions, units, amount and latest load time per date, store and type.

    Rows that repeat a ``txn_id`` are copies, so distinct rows are
    transactions; unlike a first row per id, they collapse before the shuffle.
    """
    once = ledger.select("txn_id", "txn_date", "webstore_key", "txn_type", "units", "amount", "load_dttm").distinct()
    return once.groupBy("txn_date", "webstore_key", "txn_type").agg(
        F.count("txn_id").alias("transactions"), F.sum("units").alias("units"), F.sum("amount").cast(MONEY).alias("amount"),
        F.max("load_dttm").alias("last_load_dttm"))


def last_run(spark: SparkSession, target: str) -> tuple[int, dt.datetime | None]:
    """Number and load mark of the last run that changed ``target``; (0, None) before the first."""
    runs = f"{target}-runs"
    if not sinks.path_exists(spark, runs):
        return 0, None
    row = sinks.read_output(spark, runs, RUNS_SCHEMA).orderBy(F.desc("run")).first()
    return (row.run, row.loaded_before) if row else (0, None)


def refresh_daily_totals(spark: SparkSession, ledger: DataFrame, target: str,
                         loaded_before: dt.datetime | None = None) -> DataFrame:
    """Bring the totals in ``target`` up to the rows loaded before ``loaded_before`` (default: all) and return them.

    Load times must not run backwards: a row that arrives with a load time
    before a finished run's mark isn't seen.  The mark is written last, so a
    run that breaks off is repeated by the next one.  Without new rows nothing
    is written.
    """
    number, mark = last_run(spark, target)
    visible = ledger if loaded_before is None else ledger.filter(F.col("load_dttm") < F.lit(loaded_before))
    new = visible if mark is None else visible.filter(F.col("load_dttm") >= F.lit(mark))
    # One row per date, so the list is no longer than the history; as literals the dates prune the ledger's partitions.
    touched = new.groupBy("txn_date").agg(F.max("load_dttm").alias("latest")).collect()
    if touched:
        dates = [row.txn_date for row in touched]
        totals = daily_totals(visible.filter(F.col("txn_date").isin(dates))).withColumn("refreshed_run", F.lit(number + 1).cast("long"))
        sinks.replace_dates(sinks.stage(spark, totals, "ledger-totals"), target, "txn_date",
                            spark.createDataFrame([(day,) for day in dates], "txn_date date"))
        reached = loaded_before or max(row.latest for row in touched) + dt.timedelta(microseconds=1)
        sinks.append_rows(spark.createDataFrame([(number + 1, reached, len(dates))], RUNS_SCHEMA), f"{target}-runs")
    else:
        sinks.create_table(spark, target, TOTALS_SCHEMA, ["txn_date"])
    totals = sinks.read_output(spark, target, TOTALS_SCHEMA)
    return totals.select("txn_date", *[c for c in totals.columns if c != "txn_date"])
