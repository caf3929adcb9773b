"""Spark pipelines for property listings and economic indicators, from raw files to validated data marts."""

__version__ = "0.2.0"
