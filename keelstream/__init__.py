"""Reliable log ingestion and per-device install history on Apache Spark."""

__version__ = "0.1.0"
