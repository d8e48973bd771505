"""Streaming stages for orders and order lines, from enrichment to the wide sales table."""
