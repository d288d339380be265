"""strainscope: burnout-risk analytics on longitudinal self-report data, built on Spark.

The library turns per-student answer streams about stress, sleep and activity into
weekly panels with causal within-student z-scores, lags and rolling statistics,
derives a forward-looking burnout label, scores and explains lifestyle profiles
and student-weeks with saved linear models, and evaluates logged predictions.

Every operator is a ``DataFrame -> DataFrame`` function (or a small fitted
parameter object) so that Catalyst sees one lazy plan per job.
"""

__version__ = "0.1.0"
