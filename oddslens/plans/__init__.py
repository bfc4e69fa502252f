"""Runnable jobs.

Every job takes a SparkSession and the input data directory and returns its result as a DataFrame.
Jobs that write output also take `output_dir`, which defaults to a temporary directory that lasts
for the lifetime of the Spark application. Each `*_sql` module holds the DuckDB reference queries
for the corresponding job module, and the tests compare their results.
"""
