"""End-to-end jobs. Each takes a SparkSession and the folder holding the input tables
(one Parquet dataset per table, named ``<table>.parquet``) and returns a DataFrame."""
