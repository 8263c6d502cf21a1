"""stockflow: keep one seller's stock counts equal across sales channels, on Spark.

The library turns landed catalogue pages into a flat listings snapshot, differences each
channel against its last known counts, merges concurrent sales and restocks into one
agreed count per SKU, and produces the stock writes, journal, audit rows and reports that
a reconciliation run needs. Every operator is a function from DataFrames to a DataFrame;
jobs in :mod:`stockflow.jobs` wire them to Parquet tables.
"""

__version__ = "0.1.0"
