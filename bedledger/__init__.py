"""Allocation and property reporting for a rental-housing operator, on Apache Spark."""

__version__ = "0.1.0"
