"""Named queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write data use a new warehouse under `spark.checkpoint.dir`; the input tables are never modified.
"""
