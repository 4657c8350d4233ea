"""Batch and streaming pipelines for ATM, taxi ride and retail data on Apache Spark."""

__version__ = "0.1.0"
