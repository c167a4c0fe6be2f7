"""Steps over the whole archive hold no groups while they read it."""

from __future__ import annotations

from quotesight.operators.rollup import daily_rollup
from quotesight.operators.versions import current_reports
from tests.fixture_trades import trades_df


def _plan(frame, capsys) -> str:
    capsys.readouterr()
    frame.explain()
    return capsys.readouterr().out


def test_versions_are_compared_after_the_shuffle(spark, capsys):
    plan = _plan(current_reports(trades_df(spark, [])), capsys)
    assert plan.rindex("SortAggregate") < plan.index("REPARTITION_BY_COL")


def test_days_are_rolled_up_after_the_shuffle(spark, capsys):
    plan = _plan(daily_rollup(trades_df(spark, [])), capsys)
    assert plan.rindex("Aggregate") < plan.index("REPARTITION_BY_COL")
