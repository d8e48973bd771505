"""Analyses of sales by SKU, category and trademark."""
