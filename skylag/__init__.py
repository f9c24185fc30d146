"""Predict flight arrival delays from data available at take-off, using Apache Spark."""

__version__ = "0.1.0"
