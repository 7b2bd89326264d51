"""Incremental bronze-to-silver pipelines for point-of-sale invoices and stock trades, on
Spark's DataFrame, SQL and Structured Streaming APIs."""

__version__ = "0.1.0"
