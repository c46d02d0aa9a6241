"""Values reach the rows of busy keys without one task holding all of them."""

import pytest
from pyspark.sql import functions as F

from learnflow.operators import features
from learnflow.operators.joins import attach
from tests import logs


@pytest.fixture(scope="module")
def busy_log(spark):
    # Learner 0 has half of the rows, 1,500 others share the rest; some rows have no learner. All are made up.
    rows = [(0 if i % 2 else i % 3_000 + 1 if i % 101 else None, i % 7, i, "viewed") for i in range(12_000)]
    return logs.events(spark, rows)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_same_rows_as_a_plain_join(busy_log, how):
    values = busy_log.groupBy("user_id").agg(F.min("timestamp").alias("start"), F.count("*").alias("n")).where("user_id % 5 = 0")
    want = busy_log.join(values.drop("n"), "user_id", how).select("user_id", "step_id", "timestamp", "action", "start")
    for limit in (0, 100_000):
        got = attach(busy_log, values, ["user_id"], "n", how, max_rows=limit).select(want.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_a_busy_learner_is_spread(spark, busy_log):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = attach(busy_log, features.anchor_table(busy_log), ["user_id"], "log_rows", "inner", max_rows=0)
        sizes = [r["count"] for r in joined.where("user_id = 0").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 6_000 and max(sizes) < 1_500
