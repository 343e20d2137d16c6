"""Readers for the grid tables (Parquet) and the raw CSV feed."""
