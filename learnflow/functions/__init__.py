"""Column-level helpers built from Spark's built-in functions."""

from learnflow.functions.columns import (
    epoch_day,
    epoch_to_ntz,
    ratio_or,
    share,
    user_time_key,
)

__all__ = ["epoch_day", "epoch_to_ntz", "ratio_or", "share", "user_time_key"]
