"""The date-band full outer join against a brute-force pairing in Python.

All rows below are made up for the tests.
"""

import datetime as dt
import random
from collections import Counter

from orderscope.operators.joins import full_outer_band_join

d = dt.date


def brute_force(left, right, days):
    """Every (left, right) pair with equal non-NULL keys and dates at most ``days`` apart,
    plus each unpaired row with NULLs for the other side."""
    out = []
    lpaired = [False] * len(left)
    rpaired = [False] * len(right)
    for i, (lk1, lk2, ld, lv) in enumerate(left):
        for j, (rk1, rk2, rd, rv) in enumerate(right):
            if None in (lk1, lk2, rk1, rk2) or lk1 != rk1 or lk2 != rk2:
                continue
            if ld is None or rd is None or abs((ld - rd).days) > days:
                continue
            out.append((lk1, lk2, ld, lv, rk1, rk2, rd, rv))
            lpaired[i] = rpaired[j] = True
    out += [(*row, None, None, None, None) for row, p in zip(left, lpaired) if not p]
    out += [(None, None, None, None, *row) for row, p in zip(right, rpaired) if not p]
    return Counter(out)


def band_join(spark, left, right, days):
    ldf = spark.createDataFrame(left, "a1 long, a2 long, ad date, av string")
    rdf = spark.createDataFrame(right, "b1 long, b2 long, bd date, bv string")
    got = full_outer_band_join(ldf, rdf, [("a1", "b1"), ("a2", "b2")], "ad", "bd", days)
    return Counter(tuple(r) for r in got.select("a1", "a2", "ad", "av", "b1", "b2", "bd", "bv").collect())


def test_band_join_odd_rows(spark):
    base = d(2023, 5, 1)
    left = [(1, 10, base, "o1"), (1, 10, base, "o1"),             # repeated order row
            (1, 11, base, "o2"), (None, 10, base, "o3"), (2, None, base, "o4"),
            (3, 30, None, "o5"), (4, 40, base, "o6")]
    right = [(1, 10, base + dt.timedelta(days=1), "h1"), (1, 10, base - dt.timedelta(days=1), "h2"),
             (1, 10, base + dt.timedelta(days=2), "h3"),        # two days away: no pair
             (1, 11, base, "h4"), (1, 11, base, "h4"),          # repeated hit row
             (None, None, base, "h5"), (3, 30, base, "h6"), (5, 50, base, "h7")]
    assert band_join(spark, left, right, 1) == brute_force(left, right, 1)


def test_band_join_hot_key_random(spark):
    rng = random.Random(11)
    base = d(2023, 5, 1)

    def rows(n, tag):
        out = []
        for i in range(n):
            hot = rng.random() < 0.35                           # about a third of rows on one key
            k1 = 0 if hot else rng.choice([1, 2, 3, None])
            k2 = 0 if hot else rng.choice([7, 8, None])
            day = None if rng.random() < 0.05 else base + dt.timedelta(days=rng.randrange(6))
            out.append((k1, k2, day, f"{tag}{i}"))
        return out

    left, right = rows(60, "o"), rows(90, "h")
    assert band_join(spark, left, right, 1) == brute_force(left, right, 1)


def test_band_join_with_forced_skew_splits(spark):
    """Sort-merge joins with tiny skew thresholds, so AQE splits the hot key's partition."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k, None) for k in settings}
    rng = random.Random(5)
    base = d(2023, 5, 1)
    left = [(0 if rng.random() < 0.3 else rng.randrange(20), 1, base + dt.timedelta(days=rng.randrange(4)), f"o{i}")
            for i in range(300)]
    right = [(0 if rng.random() < 0.5 else rng.randrange(25), 1, base + dt.timedelta(days=rng.randrange(4)), f"h{i}")
             for i in range(600)]
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = band_join(spark, left, right, 1)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == brute_force(left, right, 1)
