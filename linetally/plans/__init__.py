"""End-to-end jobs over the input tables, one function per job.

Every job comes in two layers: a DataFrame-level operator that takes input
DataFrames and parameters, and a ``(spark, data_dir, ...)`` job that reads the
tables from a folder and calls it.
"""
