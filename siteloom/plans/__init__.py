"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write their results also take ``out_dir``. They write their tables to that directory, overwriting or updating
the output of previous runs, and return the written data. Without ``out_dir``, tables are written to scratch space.
"""
