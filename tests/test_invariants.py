"""Plan-wide invariants: partitioning does not change results, and every
plan stays on the JVM (no Python UDF operators)."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from quotesight.operators.enrich import decorate
from quotesight.plans import archive, enrichment, intake
from tests.test_custom_and_approx import _random_archive, _rfqs


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(True)
    return buf.getvalue()


def test_results_do_not_depend_on_partitioning_or_order(spark):
    trades, _ = _random_archive(spark, seed=11)
    rfqs, _ = _rfqs(spark)
    base = sorted(tuple(r) for r in decorate(rfqs, trades).collect())
    shuffled = decorate(rfqs.repartition(7).orderBy("price", "msg_offset"), trades.repartition(5, "LastPx").sortWithinPartitions("LastQty"))
    assert sorted(tuple(r) for r in shuffled.collect()) == base
    compat = sorted(tuple(r) for r in decorate(rfqs, trades, compat=True).collect())
    compat2 = sorted(tuple(r) for r in decorate(rfqs.coalesce(1), trades.repartition(3), compat=True).collect())
    assert compat == compat2


def test_no_python_udf_in_any_plan(spark, small_dir):
    jobs = [
        enrichment.decorate_rfqs_compat,
        enrichment.median_traded_price_week,
        enrichment.compat_differences,
        intake.load_trades,
        intake.rfq_unknown_counterparty,
        archive.trade_quality_counts,
        archive.side_bias_snapshot,
    ]
    for job in jobs:
        plan = _plan(job(spark, small_dir))
        for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
            assert op not in plan, (job.__name__, op)
