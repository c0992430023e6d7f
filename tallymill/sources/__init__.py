"""Readers and writers for Parquet, CSV, JSON, databases, directories of files and stored tables."""
