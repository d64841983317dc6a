"""Readers for Parquet tables, the water-data service, and per-gage JSON, CSV and text files."""
