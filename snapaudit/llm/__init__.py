"""Preparing training text at scale: quality filters, deduplication, tokenisation and packing.

Each module holds one operator on DataFrames and the query that applies it
to stored tables. Python runs inside tasks, on Arrow batches; partitioning,
shuffles and stores are Spark's. Intermediate results are Parquet tables in
the folder that ``spark.checkpoint.dir`` names, so a lost executor costs a
re-read.
"""

from snapaudit.sources import ship_package

ship_package()
