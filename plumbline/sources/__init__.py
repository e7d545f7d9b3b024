"""Data sources and sinks: read exports, and write versioned Parquet and JSON extracts."""
