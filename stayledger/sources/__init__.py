"""Data sources and storage: Parquet exports, CSV files and warehouse tables."""
