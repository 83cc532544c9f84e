"""Ingest downloaded archives and CSV files into a typed flight table."""
