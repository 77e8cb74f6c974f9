"""Batch jobs. Each takes a SparkSession and a catalog path, and returns a DataFrame."""
