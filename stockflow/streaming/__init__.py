"""Structured Streaming jobs: running totals, hourly failure counts, snapshot landing,
and applying the sync to each complete catalogue run as it lands."""
