"""Join helpers: broadcast a side only after checking its size, and keep busy keys out of single tasks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension table with at most this many rows is shipped to every task.
BROADCAST_ROW_LIMIT = 200_000
# A key is busy when it holds more than one in this many rows, so there are fewer busy keys than this.
BUSY_SHARE = 1_000
# Shuffle keys that the rows of busy keys are dealt over once they have their values.
_SPREAD = 10_007


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else unchanged.

    Beyond the limit the planner keeps a shuffle join, so a table that grows
    with the data never has to fit in every task.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def attach(
    rows: DataFrame, values: DataFrame, on: list[str], weight: str, how: str = "left", max_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Join ``values`` (one row per key ``on``) to ``rows`` without sending a busy key's rows to one task.

    ``weight`` names the column of ``values`` with the number of ``rows`` of
    that key; it is not returned. A ``values`` table of at most ``max_rows``
    rows is broadcast whole. Beyond that only the busy keys are, of which
    there are fewer than ``BUSY_SHARE`` by definition; their rows get their
    values before the shuffle and are dealt evenly over it, and all other
    rows join by shuffle. ``how`` is ``left`` or ``inner``. Keys that are
    NULL match nothing. ``values`` is read several times: pass a written table.
    """
    head = values.limit(max_rows + 1).count()
    if head <= max_rows:
        return rows.join(F.broadcast(values.drop(weight)), on, how)
    tag = uuid.uuid4().hex[:6]
    total = values.agg(F.sum(weight)).first()[0] or 0
    busy = F.col(weight) * BUSY_SHARE > F.lit(total)
    new = [c for c in values.columns if c not in on and c != weight]
    hot = values.where(busy).select(*on, F.struct(*new).alias(f"_hot_{tag}"), F.lit(True).alias(f"_is_hot_{tag}"))
    # Always 0, but worked out from a column: the optimizer would take a literal out of the join keys, and the rows of busy keys back together.
    deal = F.when(F.col(weight) < 0, 1).otherwise(0).alias(f"_deal_{tag}")
    cold = values.where(~busy).select(*on, F.struct(*new).alias(f"_cold_{tag}"), deal)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns if c not in on]), F.lit(_SPREAD)) + 1
    unmatched = F.col(f"_is_hot_{tag}").isNull() & F.lit(True)
    for c in on:
        unmatched = unmatched & F.col(c).isNotNull()
    dealt = rows.join(F.broadcast(hot), on, "left").withColumn(f"_deal_{tag}", F.when(unmatched, 0).otherwise(spread).cast("int"))
    joined = dealt.join(cold, [*on, f"_deal_{tag}"], "left")
    if how == "inner":
        joined = joined.where(F.col(f"_is_hot_{tag}") | F.col(f"_cold_{tag}").isNotNull())
    both = F.coalesce(F.col(f"_hot_{tag}"), F.col(f"_cold_{tag}"))
    return joined.select(*on, *[c for c in rows.columns if c not in on], *[both[c].alias(c) for c in new])
