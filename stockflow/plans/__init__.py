"""Whole jobs: reconciliation runs, maintenance and cross-listing, writing Parquet state."""
