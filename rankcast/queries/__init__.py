"""Predefined queries that run the jobs and reports over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Output is written to a new
workspace in the session's shared scratch directory, so runs are isolated from each other.
"""
