"""Pipeline settings.

Defaults: a learner idle for more than 30 days is gone, more than 170
``passed`` actions complete the course, features come from the first 72
hours, and the data is split 80/20 with seed 42 and tuned over 10 folds.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Config:
    dropout_seconds: int = 30 * 24 * 60 * 60
    now: int | None = None
    pass_threshold: int = 170
    window_seconds: int = 3 * 24 * 60 * 60
    test_fraction: float = 0.2
    seed: int = 42
    folds: int = 10
    # Distinct labelled rows that a boosted model is fitted on, at most; scoring has no limit.
    fit_rows: int = 200_000
    # Action and status values the features and profile count; matching is exact.
    actions: tuple[str, ...] = ("discovered", "viewed", "passed")
    statuses: tuple[str, ...] = ("correct", "wrong")

    def with_(self, **changes) -> "Config":
        return replace(self, **changes)


DEFAULT = Config()
