"""Fill probabilities: held-out outcomes, what a value may depend on, and odd histories."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from quotesight.operators.fill_probability import ACTIVITY, fit_fill_model, recent_activity, score_fills
from quotesight.plans import desk, tables
from tests.fixture_trades import rfq_df, trade_row, trades_df


def test_later_rfqs_are_ranked_by_their_outcome(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    read = lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    reports = read("trade_reports").select(F.col("TradeReportId").alias("trade_report_id"))
    fills = read("rfq_executions").join(reports, "trade_report_id", "left_semi").select(F.col("rfq_id").alias("id")).distinct()
    rfqs = tables.rfqs(spark, folder).select("msg_offset", "asOf", "id").join(fills.withColumn("filled", F.lit(1.0)), "id", "left").fillna(0.0).toPandas()
    scored = desk.rfq_fill_probability(spark, folder).toPandas()
    later, before = rfqs[rfqs.asOf >= desk.SPLIT], rfqs[rfqs.asOf < desk.SPLIT]
    both = later.merge(scored, on="msg_offset", validate="one_to_one")
    assert len(both) == len(scored) == len(later) and both.fillProbability.between(0, 1).all()
    ranks, filled = both.fillProbability.rank().to_numpy(), both.filled.to_numpy() == 1
    n = filled.sum()
    pairs = (ranks[filled].sum() - n * (n + 1) / 2) / (n * (len(both) - n))
    assert pairs >= 0.65
    assert np.mean((both.fillProbability - both.filled) ** 2) < np.mean((before.filled.mean() - both.filled) ** 2)


def test_only_trades_before_the_arrival_date_count(spark):
    trades = trades_df(spark, [trade_row(1, "X", 1, 1.0, day, "1") for day in ("2024-03-10", "2025-02-20", "2025-03-02", "2025-03-09", "2025-03-10", "2025-03-11")])
    rfqs = rfq_df(spark, [(0, "r", "X", 1, 1, 1, 1.0, "B", dt.date(2025, 3, 10)), (1, "r", "NONE", 1, 1, 1, 1.0, "B", dt.date(2025, 3, 10))])
    for days in (None, (dt.date(2025, 3, 10), dt.date(2025, 3, 10))):
        found = recent_activity(rfqs, trades, days).orderBy("msg_offset").select(*[m.name for m in ACTIVITY]).collect()
        assert [tuple(r)[:3] for r in found] == [(1, 3, 4), (0, 0, 0)]


def test_histories_without_outcomes_give_a_model_too(spark, scratch):
    names = [m.name for m in ACTIVITY]
    schema = "filled boolean, " + ", ".join(f"{n} long" for n in names)
    asked = spark.createDataFrame([(None, 0, 0, 0, 0), (None, 5, 20, 200, 3)], schema)
    for case, history in enumerate(([], [(True, 1, 4, 40, 1)] * 20, [(False, 1, 4, 40, 1)] * 20)):
        fit_fill_model(spark.createDataFrame(history, schema), f"{scratch}/{case}")
        chances = [r["fillProbability"] for r in score_fills(asked, f"{scratch}/{case}").orderBy(names[0]).collect()]
        assert all(0 < c < 1 for c in chances)
        assert case or chances == [0.5, 0.5]
