"""Subscription churn analytics on Spark: from raw billing records to a weekly call list."""

__version__ = "0.1.0"
