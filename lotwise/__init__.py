"""Lotwise: mass appraisal of property on Apache Spark."""

__version__ = "0.1.0"
