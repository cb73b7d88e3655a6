"""Purchase chances: quality on the purchases of the day in question, and small made-up logs."""

import pytest
from pyspark.sql import functions as F

from eventlens.plans.propensity import DAY_S, propensity_quality, purchase_propensity_of
from eventlens.sources.tables import read_table

SCHEMA = "user_id long, item_id long, category_id int, behavior string, epoch_s long"


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_predicts_the_last_day(spark, request, which):
    behavior = read_table(spark, request.getfixturevalue(which), "behavior_log")
    day = behavior.agg(F.max("epoch_s")).first()[0] // DAY_S
    scores = purchase_propensity_of(behavior)
    assert scores.count() == behavior.filter(F.col("epoch_s") < day * DAY_S).select("user_id").distinct().count()
    quality = propensity_quality(scores, behavior, day)
    assert quality["ranking"] >= quality["activity_ranking"] - 0.02 and quality["ranking"] > 0.6, quality
    assert abs(quality["predicted"] - quality["bought"]) <= 0.3 * quality["bought"], quality


def test_the_day_itself_changes_nothing(spark, sf_tiny):
    behavior = read_table(spark, sf_tiny, "behavior_log")
    day = behavior.agg(F.max("epoch_s")).first()[0] // DAY_S
    before = behavior.filter(F.col("epoch_s") < day * DAY_S)
    a, b = (dict(map(tuple, purchase_propensity_of(rows, day).collect())) for rows in (behavior, before))
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_logs_without_examples(spark):
    # Made-up rows: a single earlier day, then days on which nobody or everybody buys.
    def chances(*rows):
        behavior = spark.createDataFrame([(u, 1, 1, kind, day * DAY_S) for u, kind, day in rows], SCHEMA)
        return sorted(map(tuple, purchase_propensity_of(behavior).collect()))

    assert chances() == []
    assert chances((1, "buy", 5)) == []
    assert chances((1, "buy", 5), (2, None, 5), (3, "pv", 6)) == [(1, 0.0), (2, 0.0)]
    assert chances((1, "pv", 5), (1, "pv", 6), (2, "buy", 6), (1, "pv", 7)) == [(1, 0.0), (2, 0.0)]
    assert chances((1, "pv", 5), (1, "buy", 6), (1, "pv", 7)) == [(1, 1.0)]
