"""Results do not depend on row order, partitioning or the session time zone."""

from pyspark.sql import functions as F

from learnflow.operators import activity, features
from learnflow.plans.tables import load


def test_training_set_invariant(spark, sf0001):
    t = load(spark, sf0001)
    base = sorted(tuple(r) for r in features.training_set(t.events, t.submissions).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        ev = t.events.repartition(13).orderBy(F.rand(1))
        sub = t.submissions.repartition(3).orderBy(F.rand(2))
        moved = sorted(tuple(r) for r in features.training_set(ev, sub).collect())
        days = activity.daily_active_users(ev).agg(F.min("day")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert moved == base
    assert str(days) == str(activity.daily_active_users(t.events).agg(F.min("day")).first()[0])
