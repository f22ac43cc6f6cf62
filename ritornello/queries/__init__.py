"""Predefined reports and jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

All other parameters are keyword arguments with defaults. Jobs write their output under `out_dir`, or to a new
directory under `spark.checkpoint.dir` if it is omitted.

Each module has a matching `_sql` module with DuckDB reference queries for the default arguments. These use range
joins, self joins and recursion that would be too expensive in Spark. The tests compare the two implementations.
"""
