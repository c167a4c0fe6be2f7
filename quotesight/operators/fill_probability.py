"""How likely RFQs are to be filled, learned from the outcome of earlier ones.

An RFQ tends to be filled where its instrument trades often, so its chances are
read from how many trades the archive holds in the weeks before it came in. The
fitted model is stored in a folder: later RFQs are scored from there.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotesight.operators.enrich import decorate
from quotesight.operators.metrics import DAYS_365_AGO, ENTITY_INSTRUMENT, INSTRUMENT, MONTH_AGO, WEEK_AGO, Bound, Metric, Scope

# Trades of the arrival date itself may be made after the RFQ, so they don't count.
DAY_BEFORE = Bound("dayBefore", lambda d: F.date_sub(d, 1), 1)


def _trades_before(name: str, scope: Scope, start: Bound) -> Metric:
    return Metric(name, scope, start, ("tradeCount",), lambda totals: totals["tradeCount"], 0, "long", DAY_BEFORE)


ACTIVITY = (
    _trades_before("tradesWeekBefore", INSTRUMENT, WEEK_AGO),
    _trades_before("tradesMonthBefore", INSTRUMENT, MONTH_AGO),
    _trades_before("tradesYearBefore", INSTRUMENT, DAYS_365_AGO),
    _trades_before("entityTradesYearBefore", ENTITY_INSTRUMENT, DAYS_365_AGO),
)


def recent_activity(rfqs: DataFrame, trades: DataFrame, as_of_range: tuple | None = None) -> DataFrame:
    """Add to every RFQ how often its instrument traded before its arrival date."""
    return decorate(rfqs, trades, as_of_range=as_of_range, metrics=ACTIVITY)


def _features(rfqs: DataFrame) -> DataFrame:
    return rfqs.select("*", *[F.log1p(m.name).alias(f"_{m.name}") for m in ACTIVITY])


def fit_fill_model(rfqs: DataFrame, path: str, filled: str = "filled") -> None:
    """Learn from RFQs with their activity and whether they were ``filled``, and store the model in ``path``.

    One filled and one unfilled RFQ of an instrument that never traded are added,
    so that a history with one kind of outcome, or none at all, gives a model too.
    """
    names = [m.name for m in ACTIVITY]
    outcomes = rfqs.select(F.col(filled).cast("double").alias("_filled"), *names)
    added = rfqs.sparkSession.range(2).select(F.col("id").cast("double").alias("_filled"), *[F.lit(0).cast("long").alias(n) for n in names])
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_{n}" for n in names], outputCol="_activity"),
        LogisticRegression(featuresCol="_activity", labelCol="_filled", probabilityCol="_chances", regParam=1e-3),
    ]).fit(_features(outcomes.unionByName(added)))
    model.write().save(path)


def score_fills(rfqs: DataFrame, path: str) -> DataFrame:
    """Add ``fillProbability``, from 0 to 1, to RFQs with their activity, by the model stored in ``path``."""
    scored = PipelineModel.load(path).transform(_features(rfqs))
    return scored.select(*rfqs.columns, vector_to_array("_chances")[1].alias("fillProbability"))
