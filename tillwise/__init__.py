"""Spark jobs for an online shop's revenue, customer and churn analytics."""

__version__ = "0.1.0"
