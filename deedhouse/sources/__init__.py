"""Readers for Parquet tables, CSV extracts and the landing folder."""
