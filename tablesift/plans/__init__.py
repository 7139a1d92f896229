"""Ready-made jobs.  Each takes a SparkSession and the folder holding the
named Parquet tables, and returns a DataFrame."""
