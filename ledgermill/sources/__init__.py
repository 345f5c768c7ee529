"""Data sources and sinks: feed files, Parquet extracts and the warehouse."""
