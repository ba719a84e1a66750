"""Batch jobs. Each takes a SparkSession and the directory containing the tables, and returns a DataFrame."""
