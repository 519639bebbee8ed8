"""Fraud screening and analytics for an online shop's orders, on Apache Spark."""

__version__ = "0.1.0"
