"""Active learners over the last days from one small summary per day, kept current without old log rows.

A summary is a sketch of the learners active on a day (HyperLogLog, about
one percent off). Sketches merge, so late rows only add another sketch of
their day, and a window of days is the union of its sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnflow.functions import epoch_day

#: Two to this power registers per sketch: 16 KiB, and a standard error below 1%.
REGISTERS = 14


def add_day_summaries(events: DataFrame, store: str) -> None:
    """Append summaries of newly arrived ``events`` to ``store``; what is stored is not read."""
    per_day = events.groupBy(epoch_day("timestamp").alias("day")).agg(F.hll_sketch_agg("user_id", REGISTERS).alias("learners"))
    per_day.write.mode("append").parquet(store)


def rolling_active_users(spark: SparkSession, store: str, short: int = 7, long: int = 28) -> DataFrame:
    """Per day: about how many learners were active on it or the days before, ``short`` and ``long`` days in all.

    Days without events have a row, too, as long as the longer window has any.
    """
    stored = spark.read.parquet(store).groupBy("day").agg(F.hll_union_agg("learners").alias("learners"))
    last = stored.select(F.max("day")).scalar()
    ahead = F.sequence("day", F.least(F.date_add("day", long - 1), last))
    counted = stored.select("learners", F.col("day").alias("_from"), F.explode(ahead).alias("day"))
    near = F.when(F.date_diff("day", "_from") < short, F.col("learners"))
    estimate = lambda sketch: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch)), F.lit(0).cast("long"))
    return counted.groupBy("day").agg(estimate(near).alias(f"active_{short}"), estimate(F.col("learners")).alias(f"active_{long}"))
