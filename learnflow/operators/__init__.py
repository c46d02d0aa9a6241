"""DataFrame-to-DataFrame operators of the learner-analytics pipeline."""
