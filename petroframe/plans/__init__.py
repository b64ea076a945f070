"""End-to-end jobs. Each takes a SparkSession and the folder holding the input
tables (one Parquet file or folder per table) and returns its result as a
lazy DataFrame; jobs that store a table also write it."""
