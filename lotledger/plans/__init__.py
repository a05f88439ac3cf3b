"""Batch jobs. Each takes a SparkSession and the ledger directory, and returns a DataFrame."""
