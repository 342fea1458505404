"""Streaming ingestion of rows that the legacy system writes during cutover."""
