"""Churn analytics on Spark: from a raw event log to features, models, scores and drift checks."""

__version__ = "0.1.0"
