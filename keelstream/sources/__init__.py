"""Readers for Parquet tables, live and recorded message logs, and SQL databases."""
