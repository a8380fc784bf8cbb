"""Source file readers and Parquet warehouse tables."""
