"""Analyses of orders by buyer."""
