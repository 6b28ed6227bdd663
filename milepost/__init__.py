"""Spark pipelines for road-accident data: ingestion, cleaning, features, reports, streaming alerts and models."""

__version__ = "0.1.0"
