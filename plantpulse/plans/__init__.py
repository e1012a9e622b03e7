"""End-to-end batch jobs. Each job takes a SparkSession and the folder that
holds the raw tables (``<folder>/<table>.parquet``) and returns a DataFrame."""
