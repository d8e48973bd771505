"""Streaming stages for app logs: ingestion, daily active devices and sessionization."""
