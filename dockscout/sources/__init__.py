"""Readers for the Parquet tables and for raw CSV, GeoJSON and saved-ranking files."""
