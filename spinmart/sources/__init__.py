"""Data sources and sinks: raw JSON files, Parquet exports and warehouse tables."""
