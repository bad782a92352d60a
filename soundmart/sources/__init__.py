"""Data sources and sinks: Parquet snapshots, the table store, CSV files and databases."""
