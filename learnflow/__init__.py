"""learnflow: learner-activity analytics and course-completion forecasting on Spark.

The library turns an online course's raw action log and answer log into daily
activity, visit gaps, per-learner profiles and early-window features, then
trains, tunes and compares classifiers that forecast who will finish the
course. Every step is a DataFrame-to-DataFrame function, so Catalyst plans the
whole pipeline and the work scales with the cluster.
"""

from learnflow.config import Config

__all__ = ["Config"]
