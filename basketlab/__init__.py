"""basketlab: grocery basket analytics on Spark.

Operators are plain functions from DataFrames to a DataFrame. Jobs in
``basketlab.plans`` read a folder of Parquet tables, run operators and, where a
job publishes results, write them under a folder named by the caller or by the
session's ``spark.checkpoint.dir``.
"""

__version__ = "0.1.0"
