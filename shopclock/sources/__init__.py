"""Readers for the Parquet tables and the raw JSON-lines exports."""
