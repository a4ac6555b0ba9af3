"""Storage layer for job outputs: Parquet folders and catalog tables, all written by Spark."""
