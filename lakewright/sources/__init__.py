"""Readers and writers: Parquet layers, CSV and JSON exports, documents, JDBC."""
