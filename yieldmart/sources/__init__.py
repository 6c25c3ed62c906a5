"""Data sources and sinks: raw feeds, the Parquet warehouse and databases."""
