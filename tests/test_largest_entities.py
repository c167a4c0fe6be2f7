"""Entities ranked by what they traded, against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from quotesight.operators.largest_entities import largest_entities, standing_volumes

DAY0 = dt.date(2023, 1, 1)


def _trades(spark, n=1500):
    """Made-up trades for the test: three years, few entities, some quantities zero or negative."""
    rnd = random.Random(5)
    rows = [
        (rnd.choice(["HOT", "HOT", "A"]), rnd.choice(["1", "2"]), rnd.randrange(6), DAY0 + dt.timedelta(days=rnd.randrange(1100)), rnd.choice([100, 200, 0, -150]))
        for _ in range(n)
    ]
    return spark.createDataFrame(rows, "SecurityID string, side string, EntityId long, TradeDate date, LastQty long"), rows


def test_largest_entities_match_brute_force(spark):
    trades, rows = _trades(spark)
    dates = [DAY0 + dt.timedelta(days=d) for d in range(0, 1100, 13)]
    asked = [(isin, side, day) for isin in ("HOT", "A", "NONE") for side in ("1", "2") for day in dates]
    found = largest_entities(spark.createDataFrame(asked + asked, "SecurityID string, side string, asOf date"), trades, 3, dates[0], dates[-1])
    expected = set()
    for isin, side, day in asked:
        inside = [r for r in rows if r[:2] == (isin, side) and day - dt.timedelta(days=365) <= r[3] <= day]
        volumes = [(-sum(r[4] for r in inside if r[2] == e), e, max(r[3] for r in inside if r[2] == e)) for e in {r[2] for r in inside}]
        best = sorted(v for v in volumes if v[0] < 0)[:3]
        expected |= {(isin, side, day, i, e, -v, latest) for i, (v, e, latest) in enumerate(best, 1)}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_volumes_are_kept_per_change_not_per_date(spark):
    """A trade gives at most two spans, however many dates lie in its year."""
    trades, rows = _trades(spark)
    daily = trades.groupBy("SecurityID", "side", "EntityId", "TradeDate").agg(F.sum("LastQty").alias("quantity"))
    assert standing_volumes(daily, DAY0, DAY0 + dt.timedelta(days=1500)).count() <= 2 * len(rows)
