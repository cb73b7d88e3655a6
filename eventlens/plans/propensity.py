"""How likely each shopper is to buy on the coming day, learned from the days before it.

Every earlier day serves as an example of a coming day: what shoppers did before it,
and whether they bought on it. A logistic regression over these examples scores what
shoppers did before the day in question.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timecols import floor_div
from eventlens.plans.behavior import PAGE_VIEW
from eventlens.plans.shoppers import BUY, SAVES
from eventlens.session import ensure_utc
from eventlens.sources.tables import read_table
from eventlens.storage import store

DAY_S = 86_400
MEMORY_DAYS = 28   # of behaviour that a prediction looks back on
EXAMPLE_DAYS = 7   # latest days to learn from
_SIGNALS = ("events", "views", "saves", "purchases", "latest_events")


def _examples(daily: DataFrame, days: list[int], first_day: int) -> DataFrame:
    """What each shopper did before each of ``days``, and whether they bought on it.

    Counts are daily means over the remembered days that the log covers, so that days
    with a shorter past compare with later ones. Who comes later is no example.
    """
    coming = daily.withColumn("target", F.explode(F.filter(F.lit(days), lambda d: d >= F.col("day"))))
    back = F.col("target") - F.col("day")
    covered = F.least(F.lit(MEMORY_DAYS), F.greatest(F.lit(1), F.col("target") - F.lit(first_day)))

    def mean(name: str):
        return F.log1p(F.coalesce(F.sum(F.when(back.between(1, MEMORY_DAYS), F.col(name))), F.lit(0)) / covered)

    return (coming.groupBy("user_id", "target")
            .agg(*[mean(name).alias(name) for name in _SIGNALS[:-1]],
                 F.log1p(F.coalesce(F.sum(F.when(back == 1, F.col("events"))), F.lit(0))).alias("latest_events"),
                 F.max(((back == 0) & (F.col("purchases") > 0)).cast("double")).alias("label"),
                 F.max(back).alias("back"))
            .filter("back > 0").drop("back"))


def purchase_propensity_of(behavior: DataFrame, day: int | None = None) -> DataFrame:
    """``probability`` to buy on ``day`` for every shopper seen before it.

    ``day`` counts from 1970-01-01 in UTC and is the log's last one by default. Rows on
    it or later are never read for a score. Where all examples ended alike, or there
    are none, everyone gets the share of buyers among them (0 without any).
    """
    log = behavior.withColumn("day", floor_div(F.col("epoch_s"), DAY_S))
    if day is None:
        day = log.agg(F.max("day")).first()[0] or 0
    daily = store(log.filter(F.col("day") < day).groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("behavior") == PAGE_VIEW).alias("views"),
        F.count_if(F.col("behavior").isin(*SAVES)).alias("saves"),
        F.count_if(F.col("behavior") == BUY).alias("purchases")), "shopper-days")
    recent = daily.filter(F.col("day") >= day - MEMORY_DAYS).select("day").distinct()
    seen = sorted(r.day for r in recent.collect())  # at most MEMORY_DAYS
    first_day = seen[0] if seen else day

    signals = VectorAssembler(inputCols=list(_SIGNALS), outputCol="features")
    coming = signals.transform(_examples(daily, [day], first_day))
    # The first day has no past to learn from.
    targets = seen[1:][-EXAMPLE_DAYS:]
    share = 0.0
    if targets:
        past = store(_examples(daily, targets, first_day), "propensity-examples")
        share = past.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return coming.select("user_id", F.lit(share).alias("probability"))
    model = LogisticRegression(regParam=1e-4).fit(signals.transform(past))
    return model.transform(coming).select("user_id", vector_to_array("probability")[1].alias("probability"))


def propensity_quality(scores: DataFrame, behavior: DataFrame, day: int) -> dict[str, float]:
    """Hold ``scores`` against the purchases of ``day``.

    ``ranking`` is the chance that a buyer scores above another shopper, and
    ``activity_ranking`` the same for scores by number of earlier events alone.
    ``predicted`` and ``bought`` are the expected and the true share of buyers.
    """
    at = floor_div(F.col("epoch_s"), DAY_S)
    truth = behavior.groupBy("user_id").agg(
        F.max(((at == day) & F.col("behavior").eqNullSafe(BUY)).cast("double")).alias("label"),
        F.count_if(at < day).cast("double").alias("events"))
    judged = store(scores.join(truth, "user_id"), "judged-scores")
    means = judged.agg(F.avg("probability").alias("predicted"), F.avg("label").alias("bought")).first()

    def ranking(column: str) -> float:
        return BinaryClassificationEvaluator(rawPredictionCol=column, labelCol="label", numBins=0).evaluate(judged)

    return {"ranking": ranking("probability"), "activity_ranking": ranking("events"), **means.asDict()}


def purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of every shopper to buy on the log's last day, from the days before it."""
    ensure_utc(spark)
    return purchase_propensity_of(read_table(spark, tables_dir, "behavior_log"))
