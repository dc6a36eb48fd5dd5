"""Prebuilt jobs for the tables of a hospital's risk-scoring team.

Each job takes a SparkSession and the folder containing the input tables, and returns a DataFrame. Jobs that write
files also take an `output` folder, which defaults to a new folder in the cluster's shared storage. Each module has a
companion `*_sql` module with DuckDB reference queries, which the tests compare against the job results.
"""
