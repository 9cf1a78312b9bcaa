"""Data sources and sinks: paginated feeds, JSON files and Parquet tables."""
