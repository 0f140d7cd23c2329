"""Readers and writers for Parquet, CSV and incrementally updated tables."""
