"""Data sources: database tables, CSV and JSON files, topics and Parquet tables."""
