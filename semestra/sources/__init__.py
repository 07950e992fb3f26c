"""Table sources and sinks: Parquet folders, CSV files and databases."""
