"""Readers and writers for Parquet, CSV, published results and the shared scratch directory."""
