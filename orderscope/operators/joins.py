"""The date-band full outer join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def date_band_condition(left_date: Column, right_date: Column, days: int) -> Column:
    """|left - right| <= days, written as a range so both sides stay sortable."""
    return (right_date >= F.date_sub(left_date, days)) & (right_date <= F.date_add(left_date, days))


def _keys_and_dates(df: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """Distinct (keys, date) of one side.  The distinct is a hash aggregate with
    map-side partial aggregation, so a hot key collapses to one row per date
    before it is shuffled."""
    return df.select(*keys, date).distinct()


def full_outer_band_join(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]],
                         left_date: str, right_date: str, days: int) -> DataFrame:
    """Full outer join on equal keys whose dates differ by at most ``days``.

    Every qualifying pair is kept; unpaired rows of either side come out with
    NULLs for the other side.  Column names of the two sides must differ.

    The join is planned as an inner join for the pairs plus one anti join per
    side for the leftovers, instead of one full outer join: Spark's adaptive
    skew handling can split a hot key's partition of an inner or anti join but
    not of a full outer join, so one busy (store, order) key would otherwise
    become one huge task.  Each anti join probes only the other side's
    distinct (keys, date), which is small even for a hot key.  Rows with a
    NULL key or date can never pair, so they bypass the shuffles and are
    appended as leftovers instead of piling up in the partition NULL hashes to.
    """
    lkeys = [lk for lk, _ in keys]
    rkeys = [rk for _, rk in keys]
    # The same not-NULL tests Spark infers for the inner join, so all three
    # joins read identical inputs and share one shuffle per side.
    lok = F.col(left_date).isNotNull()
    for c in lkeys:
        lok = lok & F.col(c).isNotNull()
    rok = F.col(right_date).isNotNull()
    for c in rkeys:
        rok = rok & F.col(c).isNotNull()
    lk_ok, lk_null = left.filter(lok), left.filter(~lok)
    rk_ok, rk_null = right.filter(rok), right.filter(~rok)

    def band(lt: DataFrame, rt: DataFrame) -> Column:
        cond = None
        for lk, rk in keys:
            c = lt[lk] == rt[rk]
            cond = c if cond is None else (cond & c)
        return cond & date_band_condition(lt[left_date], rt[right_date], days)

    paired = lk_ok.join(rk_ok, band(lk_ok, rk_ok), "inner")
    rdist = _keys_and_dates(rk_ok, rkeys, right_date)
    ldist = _keys_and_dates(lk_ok, lkeys, left_date)
    left_only = lk_ok.join(rdist, band(lk_ok, rdist), "left_anti")
    right_only = rk_ok.join(ldist, band(ldist, rk_ok), "left_anti")
    return (paired.unionByName(left_only, allowMissingColumns=True)
                  .unionByName(right_only, allowMissingColumns=True)
                  .unionByName(lk_null, allowMissingColumns=True)
                  .unionByName(rk_null, allowMissingColumns=True))
