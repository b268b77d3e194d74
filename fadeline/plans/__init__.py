"""Predefined jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write data take an `output` directory, which defaults to a new one in shared storage.
The `sql` directory has plain SQL reference queries for most jobs, used to verify them in tests.
"""
