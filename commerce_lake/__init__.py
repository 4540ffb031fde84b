"""Spark pipelines for client and purchase data, from raw CSV files to marts, streams and models."""

__version__ = "0.1.0"
