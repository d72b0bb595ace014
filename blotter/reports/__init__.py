"""The four standard reports, built from DataFrames, Parquet files or raw CSV files."""
