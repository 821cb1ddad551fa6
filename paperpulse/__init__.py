"""Trend analytics over scholarly-paper metadata, built on Spark DataFrames."""

__version__ = "0.1.0"
